"""Partition naming, listing and overwrite helpers for any Hadoop-compatible file system."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, substr, unhex, when

from tillroll.functions import ColumnOrName, as_column

PERIOD_COLUMN = "period"

_SAFE_LABEL_PATTERN = "[0-9a-z-]+"
_HEX_PREFIX = "hex_"


def folder_label(period: ColumnOrName) -> Column:
    """Encode a period as a path-safe partition label.

    Periods are extracted from client-supplied text and may be empty or contain slashes, dots or
    any other character. Safe values are used as is; all others are hex-encoded.
    """
    period = as_column(period).cast("string")
    encoded = concat(lit(_HEX_PREFIX), F.hex(period))
    return when(period.rlike(rf"\A{_SAFE_LABEL_PATTERN}\z"), period).otherwise(encoded)


def decode_partition_label(label: ColumnOrName) -> Column:
    """Decode a label produced by :func:`folder_label` back to its period."""
    label = as_column(label)
    decoded = unhex(substr(label, lit(len(_HEX_PREFIX) + 1))).cast("string")
    return when(label.startswith(_HEX_PREFIX), decoded).otherwise(label)


def label_of(period: str) -> str:
    """Encode a Python string as a partition label, matching :func:`folder_label`."""
    return (
        period
        if re.fullmatch(_SAFE_LABEL_PATTERN, period)
        else _HEX_PREFIX + period.encode().hex().upper()
    )


def collect_partition_labels(df: DataFrame, period: ColumnOrName) -> set[str]:
    """Collect the labels of the non-null periods in ``df``, one value per partition."""
    labels = (
        df.select(period)
        .dropna()
        .distinct()
        .toDF("period")
        .select(folder_label("period"))
    )
    return {row[0] for row in labels.collect()}


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob(spark: SparkSession, pattern: str, limit: int | None = None) -> list[str]:
    """Return the sorted paths matching ``pattern``; ``limit`` is applied before sorting."""
    file_system, hadoop_path = get_fs_and_path(spark, pattern)
    matches = islice(file_system.globStatus(hadoop_path) or (), limit)
    return sorted(status.getPath().toString() for status in matches)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, using the default file system if it has no scheme."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


@dataclass(frozen=True)
class PartitionedFolder:
    """A dataset partitioned as ``<path>/<column>=<label>/``. Other files are never modified."""

    spark: SparkSession
    path: str
    column: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def of(self, label: str) -> str:
        """Return the path of the partition with this label."""
        return f"{self.path}/{self.column}={label}"

    def labels(self) -> set[str]:
        """Return the labels of all existing partitions."""
        return {folder.rpartition("=")[2] for folder in glob(self.spark, self.of("*"))}

    def replace(self, df: DataFrame, covering: Collection[str] = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate other existing ones in ``covering``."""
        existing_labels = set(covering) & self.labels() if covering else ()
        old_files = {
            label: glob(self.spark, f"{self.of(label)}/part-*", 1)
            for label in existing_labels
        }
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.column).save(self.path)
        for label, files in old_files.items():
            # File names are unique per write, so an old file remains only if no rows were written.
            if any(glob(self.spark, file) for file in files):
                self.empty(label, df)

    def empty(self, label: str, template_df: DataFrame) -> None:
        """Overwrite a partition with zero rows, using the schema of ``template_df``."""
        self._writer(template_df.limit(0).drop(self.column)).save(self.of(label))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format).options(**self.options).mode("overwrite")
        )
