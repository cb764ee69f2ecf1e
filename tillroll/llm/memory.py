"""Memory tuning that keeps an executor's usage stable across successive operators."""

import ctypes
import gc
import sys

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

# Tasks allocate buffers of the same sizes for every batch slice. By default each would be released
# to the kernel and page-faulted in again, which on a VM can cost more than processing it.
_ALLOCATOR_ENV = {
    "MALLOC_MMAP_THRESHOLD_": str(2**25),
    "MALLOC_TRIM_THRESHOLD_": str(2**28),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "NUMPY_MADVISE_HUGEPAGE": "0",
}
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def apply_memory_defaults(spark: SparkSession) -> None:
    """Configure small Arrow batches and buffer reuse, without overriding user settings.

    Several copies of each batch are held off-heap by the JVM, and one more by the Python worker.
    """
    for name, value in _ALLOCATOR_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def register_memory_trim() -> None:
    """Register a GC callback that releases this worker's freed memory to the OS.

    It fires after each full garbage collection, which a worker runs at the end of a task, so an
    idle worker does not stay at its peak memory usage.
    """
    if _malloc_trim and _trim_after_gc not in gc.callbacks:
        gc.callbacks.append(_trim_after_gc)


def _trim_after_gc(phase: str, collection: dict) -> None:
    if phase == "stop" and collection["generation"] == 2:
        _malloc_trim(0)
