"""Corpus table schemas and helpers that prepare documents for operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.memory import apply_memory_defaults
from tillroll.operators.sizing import fits_broadcast
from tillroll.workers import add_library_to_worker_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir}/{name}.parquet")


def distinct_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``columns``, drop null ids and deduplicate by id.

    Only the ids are shuffled unless there are duplicates.
    """
    df = docs.select(col("doc_id").cast("long"), col("text").cast("string"), *columns)
    df = df.where(col("doc_id").isNotNull())
    if not df.groupBy("doc_id").count().where(col("count") > 1).count():
        return df
    max_row = F.max(struct("text", *columns)).alias("row")
    return df.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")


def document_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """Prepare :func:`distinct_documents` for Python workers, with ``text`` as non-null UTF-8 bytes."""
    add_library_to_worker_path(docs.sparkSession)
    apply_memory_defaults(docs.sparkSession)
    return distinct_documents(docs, *columns).withColumn("text", to_utf8_bytes("text"))


def to_utf8_bytes(column_name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(column_name).cast("binary"), lit(b""))


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def join_by_id(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join a materialized table on ``doc_id``, broadcasting it if it fits to avoid shuffling text."""
    return docs.join(
        broadcast(results) if fits_broadcast(results) else results, "doc_id", how
    )


def labelled_sample(labels: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` labelled ids, with a broadcast hint.

    Labels are binarized to 0 or 1. Conflicting labels for an id become null.
    """
    flags = {name: (col(name).cast("int") > 0).cast("int") for name in columns}
    label_aggs = [
        when(F.min(flag) == F.max(flag), F.min(flag)).alias(name)
        for name, flag in flags.items()
    ]
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        *label_aggs
    )
    doc_labels = doc_labels.dropna(subset="doc_id").dropna(how="all", subset=columns)
    return broadcast(bounded_sample(doc_labels, ["doc_id"], max_rows))


def bounded_sample(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes, prefiltering to limit the shuffle."""
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(deterministic_uniform(*keys) < fraction)
        .orderBy(deterministic_uniform(*keys), *keys)
        .limit(max_rows)
    )


def deterministic_uniform(*keys: str | Column) -> Column:
    """Hash ``keys`` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2**53


@contextmanager
def without_leftover_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each query in the block as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
