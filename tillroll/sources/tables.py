"""Readers for the input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TABLE_SCHEMAS

MAX_BATCH_BYTES_SETTING = "spark.tillroll.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``."""
    return read_with_schema(spark, f"{tables_dir}/{name}.parquet", name)


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` using the schema of the table ``name``."""
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(path)
        .select(TABLE_SCHEMAS[name].names)
    )


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir`` as a file stream."""
    return stream_with_schema(spark, f"{tables_dir}/{name}.parquet", name)


def stream_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream Parquet from ``path``, processing any backlog in size-limited micro-batches."""
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")
