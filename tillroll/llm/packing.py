"""Best-fit packing of documents into training sequences, planned from a histogram of lengths.

The plan uses only the number of chunks of each length, so its cost and size depend on the sequence
capacity rather than the corpus size. Chunks are then assigned to slots by joining on their rank
among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm import arrays
from tillroll.llm.corpus import document_bytes, read_corpus
from tillroll.llm.encoding import broadcast_encoder, tokenizer_path
from tillroll.operators.sizing import shuffle_partitions
from tillroll.workspace import materialize

CAPACITY = 2048

_SALTS_PER_PARTITION = 8


class Slots(NamedTuple):
    """Slots for ``count`` chunks of one length, in consecutive sequences with the same layout."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan slots by best-fit decreasing, batching sequences with the same remaining capacity."""
    plan, n_sequences = [], 0
    groups: list[tuple[int, int, int]] = (
        []
    )  # Sorted (free space, first sequence id, count)
    for length, total in sorted(histogram.items(), reverse=True):
        placed = 0
        while remaining := total - placed:
            best_fit_index = bisect_left(groups, (length,))
            is_new = best_fit_index == len(groups)
            free_space, first_sequence, available = (
                (capacity, n_sequences, remaining)
                if is_new
                else groups.pop(best_fit_index)
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    placed,
                    used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            placed += used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, used))
            if is_new:
                n_sequences += used
            elif used < available:
                insort(groups, (free_space, first_sequence + used, available - used))
    return plan


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into chunks.

    Each chunk has ``doc_id``, ``piece``, ``start``, ``length`` and little-endian 32-bit ``ids``.
    Every document ends with token id 0, so null or empty text yields a single one-token chunk. Rows
    with a null id are dropped, and documents are deduplicated by id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    return document_bytes(docs).mapInArrow(
        partial(_chunk_batches, encoder=encoder, capacity=capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``chunks`` must have a ``length`` from 1 to ``capacity`` and be unique on ``doc_id`` and
    ``piece``, which break ties. Other columns are passed through.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plan = _broadcast_table(spark, plan_slots(histogram, capacity), Slots._fields)
    slot = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", slot, col("per_sequence")
    )
    offset = col("first_offset") + slot % col("per_sequence") * col("length")
    return (
        _rank_within_length(chunks, histogram)
        .join(plan, "length")
        .where(slot.between(0, col("count") - 1))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def compute_packing_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's sequence and offset, with a CRC32 checksum in place of its token ids."""
    chunks = chunk_documents(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of at most 2,048 tokens."""
    return compute_packing_checksums(read_corpus(spark, tables_dir))


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each chunk as a ``row`` struct, with its ``length`` and ``rank`` within that length.

    Frequent lengths are salted to avoid skew. Rows are numbered within each salt bucket, then
    offset by the total size of the preceding buckets.
    """
    spark = chunks.sparkSession
    total = sum(histogram.values())
    rows_per_salt = 1 + total // (_SALTS_PER_PARTITION * shuffle_partitions(spark))
    salts_per_length = [
        (length, -(-count // rows_per_salt)) for length, count in histogram.items()
    ]
    salted = (
        chunks.select("length", struct("*").alias("row"))
        .join(
            _broadcast_table(spark, salts_per_length, ("length", "stripes")), "length"
        )
        .withColumn("stripe", pmod(xxhash64("row.doc_id", "row.piece"), col("stripes")))
    )
    # The collect is bounded: at most eight salt buckets per shuffle partition, plus one per length.
    bucket_sizes = salted.groupBy("length", "stripe").count().collect()
    rank_offsets = []
    running_counts = dict.fromkeys(histogram, 0)
    for length, salt, count in sorted(bucket_sizes):
        rank_offsets.append((length, salt, running_counts[length]))
        running_counts[length] += count
    salt_window = Window.partitionBy("length", "stripe").orderBy(
        "row.doc_id", "row.piece"
    )
    return salted.join(
        _broadcast_table(spark, rank_offsets, ("length", "stripe", "before")),
        ["length", "stripe"],
    ).select(
        "length",
        "row",
        (col("before") + row_number().over(salt_window) - 1).alias("rank"),
    )


def _broadcast_table(
    spark: SparkSession, rows: list[tuple], column_names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(column_names, columns)))))


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, capacity: int
) -> Iterator[pa.RecordBatch]:
    for encoded in encoder.value.encode(batches):
        rows, chunk_indices = arrays.segment_indices(
            -(-np.diff(encoded.offsets) // capacity)
        )
        chunk_offsets = np.append(
            encoded.offsets[rows] + chunk_indices * capacity, len(encoded.tokens)
        )
        yield pa.record_batch(
            {
                "doc_id": encoded.ids[rows],
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": arrays.to_binary(
                    encoded.tokens.astype("<u4", copy=False), chunk_offsets
                ),
            }
        )
