"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

The items are indexed (see :mod:`tillroll.llm.cgk`) and broadcast to the executors to avoid
shuffling document text. Every candidate is verified by its exact edit distance.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, length, min_by, struct, xxhash64

from tillroll.llm.cgk import CgkIndex
from tillroll.llm.corpus import (
    distinct_documents,
    document_bytes,
    join_by_id,
    read_corpus,
    to_utf8_bytes,
)
from tillroll.llm.texts import ALPHANUMERIC, slices
from tillroll.operators.ordered import OrderedGroups, running_sum
from tillroll.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metric,
)

MAX_EDIT_SHARE = 0.05
TARGET_RECALL = 0.9
MIN_ITEM_BYTES = 20
BLOCK_BYTES = 2**19

_SLICE_BYTES = 2**22
_SEGMENT_BYTES = 6
_IGNORED_BYTES = bytes(byte for byte in range(256) if not ALPHANUMERIC[byte])
_MATCHES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "item_id", "distance")]
)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    max_edit_share: float = MAX_EDIT_SHARE,
    target_recall: float = TARGET_RECALL,
    min_item_bytes: int = MIN_ITEM_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and edit ``distance`` for each item found in a document.

    Texts are compared as UTF-8, ignoring case and ASCII whitespace and punctuation. An item matches
    a passage if their edit distance is at most ``max_edit_share`` of the item's length. There are
    no false positives and exact copies are always found; recall at the maximum allowed distance is
    ``target_recall``.

    ``items`` has ``item_id`` and ``text``. Items with a null id are skipped, as are those under
    ``min_item_bytes`` after normalization, which are indistinguishable from ordinary text. Items
    are indexed in blocks of ``block_bytes`` to bound memory; the corpus is scanned once per block.
    Null texts are treated as empty, documents with a null id are dropped, and ids are deduplicated.
    """
    if not (0 <= max_edit_share < 0.5 and 0 < target_recall < 1):
        raise ValueError(
            "max_edit_share must be in [0, 0.5) and target_recall in (0, 1)"
        )
    spark, docs = docs.sparkSession, document_bytes(docs)

    def match_block(block: DataFrame) -> DataFrame:
        rows = sorted(
            (_normalize_text(text), item_id) for item_id, text in block.collect()
        )
        rows = [row for row in rows if len(row[0]) >= max(min_item_bytes, 1)]
        index = CgkIndex([text for text, _ in rows], max_edit_share, target_recall)
        index_broadcast = spark.sparkContext.broadcast((rows, index))
        match_batches = partial(
            _find_verified_matches, shared=index_broadcast, edit_share=max_edit_share
        )
        matches = docs.mapInArrow(
            match_batches, "doc_id long, item_id long, distance long"
        )
        matches = materialize(matches, "matches")
        index_broadcast.unpersist()
        return matches

    def match_all_blocks() -> DataFrame:
        matches = reduce(
            DataFrame.union, map(match_block, _split_into_blocks(items, block_bytes))
        )
        return matches.groupBy("doc_id", "item_id").agg(
            F.min("distance").alias("distance")
        )

    return materialize_with_cleanup(spark, "matches", match_all_blocks)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, match count, closest item and edit distance."""
    docs = read_corpus(spark, tables_dir)
    matches = find_benchmark_matches(docs, read_corpus(spark, tables_dir, "benchmark"))
    return (
        join_by_id(distinct_documents(docs).select("doc_id"), matches, "left")
        .groupBy("doc_id")
        .agg(
            (count("item_id") > 0).alias("contaminated"),
            count("item_id").alias("n_items"),
            min_by("item_id", struct("distance", "item_id")).alias("closest_item"),
            F.min("distance").alias("distance"),
        )
    )


def substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm.
    """
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = distance
    for byte in text:
        match_or_neg = match_masks[byte] | vert_neg
        diag_zero = (
            (match_or_neg & vert_pos) + vert_pos ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


def _split_into_blocks(items: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield one or more blocks of items, each limited to ``size`` bytes plus at most one item."""
    items = items.select(
        col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).dropna()
    items = items.distinct().withColumn("digest", xxhash64("text"))
    ordered = OrderedGroups.of(items, [], ["item_id", "digest"])
    block_items = ordered.with_columns(end=running_sum(length("text"))).rows
    block_items = block_items.withColumn("block", floor(col("end") / size))
    block_items, max_block_id = materialize_with_metric(
        block_items, "items", F.max("block")
    )
    for block_id in range((max_block_id or 0) + 1):
        yield block_items.where(col("block") == block_id).select("item_id", "text")


def _normalize_text(text: bytes) -> bytes:
    casefolded = (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").casefold().encode()
    )
    return bytes(casefolded.translate(None, _IGNORED_BYTES))


def _find_verified_matches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, edit_share: float
) -> Iterator[pa.RecordBatch]:
    items, index = shared.value
    for batch in slices(batches, _SLICE_BYTES):
        doc_ids = batch["doc_id"].to_pylist()
        texts = list(map(_normalize_text, batch["text"].to_pylist()))
        min_distances: dict[tuple[int, int], int] = {}
        for row, item_idx, offset in index.candidates(texts):
            pattern, item_id = items[item_idx]
            max_edits = int(edit_share * len(pattern))
            radius = len(pattern) + max_edits
            passage = texts[row][max(offset - radius, 0) : offset + radius]
            max_distance = min(
                max_edits, min_distances.get((doc_ids[row], item_id), max_edits + 1) - 1
            )
            if (
                max_distance >= 0
                and (
                    distance := _bounded_substring_distance(
                        pattern, passage, max_distance
                    )
                )
                is not None
            ):
                min_distances[doc_ids[row], item_id] = distance
        if min_distances:
            yield pa.record_batch(
                [*map(list, zip(*min_distances)), list(min_distances.values())],
                _MATCHES_SCHEMA,
            )


def _bounded_substring_distance(
    pattern: bytes, text: bytes, max_distance: int
) -> int | None:
    """Return :func:`substring_distance`, or None if it exceeds ``max_distance``.

    An edit affects at most one pattern segment, so the number of missing segments is a lower bound
    on the distance.
    """
    if pattern in text:
        return 0
    missing_segments = 0
    for start in range(0, len(pattern), _SEGMENT_BYTES):
        missing_segments += pattern[start : start + _SEGMENT_BYTES] not in text
        if missing_segments > max_distance:
            return None
    distance = substring_distance(pattern, text)
    return distance if distance <= max_distance else None
