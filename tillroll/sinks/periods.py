"""Published reports, partitioned by day or month."""

import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, array, ceil, col, count
from pyspark.sql.types import StructField, StructType

from tillroll.operators.ordered import OrderedGroups, row_number
from tillroll.schemas import TEXT, column_name
from tillroll.sinks.files import (
    PartitionedFolder,
    folder_label,
    glob,
    decode_partition_label,
)
from tillroll.workspace import materialize_with_metric, temporary_results

LINES_PER_FILE = 1_000_000

# Pipe-delimited CSV with a header. Quotes are doubled and whitespace is preserved, so any name
# round-trips. Null is written as an empty field and an empty string as "".
PIPE_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PeriodReport:
    """The layout of a report stored in ``<out>/<folder>/<period>=<label>/``.

    ``schema`` defines the columns in the files; DataFrames use their snake_case names plus a
    period column. If ``line_order`` is set, rows are sorted across each period's files, and every
    file except the last has ``LINES_PER_FILE`` rows.
    """

    folder: str
    period: str
    schema: StructType
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    line_order: Sequence[str] = ()

    def publish(self, df: DataFrame, out: str, covering: Collection[str] = ()) -> None:
        """Overwrite the period partitions in ``df`` in one job, preserving all others.

        ``covering`` lists the labels of periods for which ``df`` is known to be complete. If one
        of them no longer has any rows, its existing report is replaced with an empty one.
        """
        label = folder_label(self.period).alias(self.period)
        columns = [col(column_name(name)).alias(name) for name in self.schema.names]
        output_df = df.where(col(self.period).isNotNull()).select(label, *columns)
        with temporary_results(df.sparkSession):
            self._folder(df.sparkSession, out).replace(
                self._arranged(output_df), covering
            )
        _logger.info("published %s/%s", out, self.folder)

    def labels(self, spark: SparkSession, out: str) -> set[str]:
        """Return the labels of all existing period partitions."""
        return self._folder(spark, out).labels()

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        """Read all published rows, decoding each period from its partition label."""
        schema = StructType([*self.schema, StructField(self.period, TEXT)])
        reader = (
            spark.read.format(self.file_format).schema(schema).options(**self.options)
        )
        if self.file_format == "csv":
            # Spark reads "" as null by default; a unique null sentinel keeps the two distinct.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        return reader.load(glob(spark, f"{out}/{self.folder}")).select(
            decode_partition_label(self.period).alias(self.period),
            *[col(name).alias(column_name(name)) for name in self.schema.names],
        )

    def _folder(self, spark: SparkSession, out: str) -> PartitionedFolder:
        options = {
            "maxRecordsPerFile": LINES_PER_FILE if self.line_order else 0,
            **self.options,
        }
        path = f"{out}/{self.folder}"
        return PartitionedFolder(spark, path, self.period, self.file_format, options)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition to avoid small files while spreading large periods across tasks."""
        if not self.line_order:
            return df.hint("rebalance", self.period)
        size_metric = array(count("*"), approx_count_distinct(self.period))
        df, (row_count, period_count) = materialize_with_metric(
            df, "lines", size_metric
        )
        num_partitions = min(
            period_count + 1, df.sparkSession.sparkContext.defaultParallelism
        )
        if row_count <= LINES_PER_FILE:
            # Every period fits in one file, so skipping row numbering gives the same layout.
            partitioned_df = df.repartition(num_partitions, self.period)
        else:
            ordered_groups = OrderedGroups.of(df, [self.period], self.line_order)
            numbered_df = ordered_groups.with_columns(_line=row_number()).rows
            file_number = ceil(col("_line") / LINES_PER_FILE)
            partitioned_df = numbered_df.repartitionByRange(
                num_partitions + row_count // LINES_PER_FILE, self.period, file_number
            )
        return partitioned_df.drop("_line").sortWithinPartitions(
            self.period, *self.line_order
        )
