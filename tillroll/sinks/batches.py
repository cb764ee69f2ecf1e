"""Retry-safe, append-only writes: each batch is written to a new numbered folder.

A batch is committed once Spark writes its ``_SUCCESS`` marker. Nothing is modified in place, so
an interrupted write leaves the table unchanged. Each table supports one writer at a time.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sinks.files import PERIOD_COLUMN, folder_label, glob, label_of

MAX_BATCHES_SETTING = "spark.tillroll.maxLiveBatches"
DEFAULT_MAX_BATCHES = 256

UNPARTITIONED_LABEL = "whole"

_SUCCESS_SUFFIX = "/_SUCCESS"
_PADDING_WIDTH = 9
_BATCHES_PER_BUCKET = 500

_logger = logging.getLogger(__name__)


class RecentBatch(str):
    """The name of a batch that can only be offered again before the next one, as a stream's can."""


@dataclass(frozen=True)
class BatchLog:
    """A table stored in ``<path>/shelf=<n>/batch=<number>-<name>/`` folders.

    Each ``shelf`` is a bucket of 500 batches. Buckets are listed lazily, newest first, so listing
    cost does not grow with table history. Batches are partitioned by ``period`` if it is set;
    otherwise rows within each file are sorted by ``order``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: Column | str | None = None
    order: Sequence[str] = ()

    def newest_first(self) -> Iterator[str]:
        """Lazily list committed batch folders, newest first."""
        return self._matching("*", _SUCCESS_SUFFIX)

    def is_begun(self) -> bool:
        """Return whether any batch has been committed."""
        return any(self.newest_first())

    def live_folders(self, before: str | None = None) -> list[str]:
        """List the batch folders that make up the table now, or just prior to folder ``before``."""
        return list(self.live_newest_first(before))[::-1]

    def live_newest_first(self, before: str | None = None) -> Iterator[str]:
        """Lazily yield :meth:`live_folders`, newest first."""
        for folder in dropwhile(
            lambda path: before and path >= before, self.newest_first()
        ):
            yield folder
            if batch_name(folder) == UNPARTITIONED_LABEL:
                return

    def names(self) -> list[str]:
        """Return the path-encoded names of all committed batches, oldest first."""
        return list(map(batch_name, self.newest_first()))[::-1]

    def folder_of(self, batch: str) -> str | None:
        """Return the folder of the named batch, or ``None`` if it has not been committed."""
        if batch == UNPARTITIONED_LABEL:
            raise ValueError(f"the batch name {UNPARTITIONED_LABEL!r} is reserved")
        max_buckets = 2 if isinstance(batch, RecentBatch) else None
        return next(
            self._matching(
                f"{'?' * _PADDING_WIDTH}-{label_of(batch)}",
                _SUCCESS_SUFFIX,
                max_buckets,
            ),
            None,
        )

    def append(self, batch: str, df: DataFrame) -> str:
        """Write a batch unless it is already committed, and return its folder."""
        return self.folder_of(batch) or self.write(batch, df)

    def write(self, batch: str, df: DataFrame) -> str:
        """Write a batch numbered after all others, committed or not, and return its folder."""
        batch_number = 1 + next(map(_batch_number, self._matching("*")), 0)
        bucket_path = f"{self.path}/shelf={batch_number // _BATCHES_PER_BUCKET:06d}"
        folder = (
            f"{bucket_path}/batch={batch_number:0{_PADDING_WIDTH}d}-{label_of(batch)}"
        )
        df = df.select(*[df[f.name].cast(f.dataType) for f in self.schema])
        if self.period is None:
            writer = (df.sortWithinPartitions(*self.order) if self.order else df).write
        else:
            labelled_df = df.withColumn(PERIOD_COLUMN, folder_label(self.period))
            writer = labelled_df.hint("rebalance", PERIOD_COLUMN).write.partitionBy(
                PERIOD_COLUMN
            )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        if _logger.isEnabledFor(logging.INFO):
            _logger.info("wrote %d rows to %s", self.read([folder]).count(), folder)
        return folder

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as a full snapshot that supersedes all earlier batches."""
        return self.write(UNPARTITIONED_LABEL, df)

    def compact_if_due(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Compact the table into a snapshot if the number of live batches exceeds the limit."""
        max_batches = int(
            self.spark.conf.get(MAX_BATCHES_SETTING, str(DEFAULT_MAX_BATCHES))
        )
        if len(self.live_folders()) > max_batches:
            self.replace(build_snapshot())

    def period_folders(self, folder: str) -> dict[str, str]:
        """Return a batch's partition folders, keyed by label."""
        paths = glob(self.spark, f"{folder}/{PERIOD_COLUMN}=*")
        return {path.rpartition("=")[2]: path for path in paths}

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read ``folders``, or all live batches by default."""
        reader = self.spark.read.format("parquet").schema(self.schema)
        paths = self.live_folders() if folders is None else list(folders)
        return reader.option("recursiveFileLookup", "true").load(paths)

    def _matching(
        self, pattern: str, marker: str = "", max_buckets: int | None = None
    ) -> Iterator[str]:
        for bucket_path in glob(self.spark, f"{self.path}/shelf=*")[::-1][:max_buckets]:
            for path in reversed(
                glob(self.spark, f"{bucket_path}/batch={pattern}{marker}")
            ):
                yield path.removesuffix(marker)


def batch_name(folder: str) -> str:
    """Extract the path-encoded batch name from a batch folder."""
    return folder.rpartition("/batch=")[2].partition("-")[2]


def _batch_number(folder: str) -> int:
    return int(folder.rpartition("/batch=")[2].partition("-")[0])
