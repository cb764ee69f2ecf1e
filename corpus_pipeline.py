"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Results are materialized to the shared
directory, so losing an executor requires recomputing at most part of one stage. All stages handle
edge cases as described in :mod:`tillroll.llm` and propagate only the documents table's columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillroll.llm.corpus import distinct_documents, join_by_id, read_corpus
from tillroll.llm.decontamination import find_benchmark_matches
from tillroll.llm.near_duplicates import cluster_near_duplicates
from tillroll.llm.packing import compute_packing_checksums
from tillroll.llm.personal_data import find_personal_data, redact
from tillroll.llm.quality import classify_quality
from tillroll.workspace import materialize, materialize_with_cleanup, release


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using a classifier trained on the labels table."""
    docs = _select_documents(docs)
    predictions = classify_quality(docs, read_corpus(spark, sf_dir, "labels"))
    return _without(docs, predictions.where(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Documents with no words are all kept."""
    docs = _select_documents(docs)
    clusters = cluster_near_duplicates(docs)
    return _without(docs, clusters.where(col("doc_id") != col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    docs = _select_documents(docs)
    return _without(
        docs, find_benchmark_matches(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``, keeping all documents."""
    docs = _select_documents(docs)
    redacted = redact(docs, find_personal_data(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a training sequence and offset to each document chunk."""
    return compute_packing_checksums(docs)


STAGES = [
    ("quality_classifier", drop_rejected),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
        release(previous_docs)
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return distinct_documents(docs, "lang", "source", "n_chars")


def _without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return join_by_id(
        docs, materialize(excluded_docs.select("doc_id"), "unwanted"), "left_anti"
    )
