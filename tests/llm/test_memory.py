"""Test that Arrow batch sizes are bounded and workers release memory after a task."""

import gc
import mmap
import platform
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import memory
from tillroll.llm.corpus import document_bytes
from tillroll.llm.texts import slices


def make_long_documents(spark, count: int):
    docs = spark.range(0, count, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 100000) AS text"
    )
    return document_bytes(docs)


def test_all_rows_arrive_in_size_limited_batches(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(b)], "bytes": [b.nbytes]}) for b in batches
        )

    batch_sizes = (
        make_long_documents(spark, 200)
        .mapInArrow(measure_batches, "rows long, bytes long")
        .collect()
    )
    assert sum(batch.rows for batch in batch_sizes) == 200
    assert max(batch.bytes for batch in batch_sizes) < 1.1 * memory.BATCH_BYTES


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(memory.BATCH_BYTES_SETTING, "12345")
    memory.apply_memory_defaults(session)
    assert session.conf.get(memory.BATCH_BYTES_SETTING) == "12345"


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc can be asked to shrink"
)
def test_worker_releases_freed_memory_to_os(spark):
    def measure_released_bytes(batches):
        def get_rss_bytes() -> int:
            return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

        for _ in slices(batches):
            buffers = [np.ones(2**20, np.uint8) for _ in range(100)]
            buffers.clear()
            rss_before = get_rss_bytes()
            gc.collect()
            yield pa.record_batch({"bytes": [rss_before - get_rss_bytes()]})

    (released,) = (
        make_long_documents(spark, 1)
        .mapInArrow(measure_released_bytes, "bytes long")
        .collect()
    )
    assert released.bytes > 80 * 2**20
