"""Exact substring deduplication across documents, using a partitioned suffix array.

Suffixes are partitioned by their *anchor* (a minimizer): the minimum hash among the half-length
substrings of their prefix. Equal prefixes have equal anchors, and adjacent suffixes usually share
one, so they are shuffled together as a short *fragment* of text. The job has three steps:

1. Shuffle only the anchors. An anchor found in a single document cannot be part of a duplicate.
2. Shuffle the fragments of the remaining anchors and sort their suffixes. Equality is checked on
   the bytes, so hash collisions affect only performance.
3. Join the duplicate spans back to their documents and remove them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, sha2

from tillroll.llm import arrays
from tillroll.llm.corpus import document_bytes, read_corpus, without_leftover_shuffles
from tillroll.llm.postings import (
    Buckets,
    Columns,
    coalesce_parts,
    packed_schema,
    take,
    unpack,
)
from tillroll.llm.suffix_sort import suffix_ranks
from tillroll.llm.texts import Texts, slices
from tillroll.workspace import materialize

MIN_REPEAT_BYTES = 50

_FRAGMENT_SUFFIXES = 27
_FRAGMENTS_PER_SORT = 8192
_ANCHOR_DTYPES = {"key": np.uint32, "doc_id": np.int64, "start": np.int32}


def remove_duplicate_passages(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs in a document with a lower ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``end`` UTF-8
    byte offsets, and the ``kept`` bytes, which may contain partial characters. Duplicates are
    detected on the original input. Repeats within a single document and texts shorter than
    ``min_bytes`` are retained. Null texts are treated as empty, rows with a null id are dropped,
    and rows are deduplicated by id.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    docs = document_bytes(docs)
    buckets = Buckets.of(docs)
    hot_keys = buckets.heavy_keys(docs, partial(_anchor_occurrences, width=min_bytes))
    search = _DuplicatePassageSearch(min_bytes, buckets, hot_keys)
    shared_anchors = (
        buckets.deal(docs, search.light_anchors, _ANCHOR_DTYPES)
        .applyInArrow(_find_shared_anchors, "doc_id long, start int")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("shared"))
    )
    with without_leftover_shuffles(docs.sparkSession):
        shared_anchors = materialize(shared_anchors, "anchors")
    duplicate_spans = (
        docs.join(shared_anchors, "doc_id", "left")
        .mapInArrow(search.fragments, packed_schema(search.layout))
        .groupBy("bucket")
        .applyInArrow(lambda bucket: search.repeats(bucket), "doc_id long, span long")
        .groupBy("doc_id")
        .agg(collect_list("span").alias("spans"))
    )
    # Both joins reuse the same shuffle of the texts.
    return docs.join(duplicate_spans, "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary",
    )


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return deduplication statistics and a digest of the remaining text for each document."""
    return remove_duplicate_passages(read_corpus(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _anchored_runs(texts: Texts, width: int) -> Columns:
    """Return ``key``, ``row``, ``place`` and ``size`` for each run of suffixes sharing an anchor."""
    anchor_bytes = max(8, width // 16 * 8)
    windows = arrays.uint64_windows(texts.data).copy()
    hashes = windows[: max(len(texts.data) - anchor_bytes + 1, 0)].copy()
    for offset in range(8, anchor_bytes, 8):
        hashes *= arrays.HASH_MULTIPLIER
        hashes ^= hashes >> 29
        hashes += windows[offset : offset + len(hashes)]
    hashes *= arrays.HASH_MULTIPLIER
    window_size = 1
    n_candidates = width - anchor_bytes + 1
    while window_size < n_candidates:
        step = min(window_size, n_candidates - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size = window_size + step

    limits = np.maximum(texts.ends - width + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[
        np.concatenate([arrays.find_runs(hashes)[0], texts.offsets, limits])
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = texts.rows_at(boundaries[:-1])
    sizes = np.diff(boundaries)
    sizes[boundaries[:-1] >= limits[rows]] = 0
    run_idx, fragment_idx = arrays.segment_indices(-(-sizes // _FRAGMENT_SUFFIXES))
    positions = boundaries[run_idx] + fragment_idx * _FRAGMENT_SUFFIXES
    sizes = np.minimum(boundaries[run_idx + 1] - positions, _FRAGMENT_SUFFIXES)
    return {
        "key": arrays.mix64(hashes[positions]),
        "row": rows[run_idx],
        "place": positions,
        "size": sizes,
    }


def _anchor_occurrences(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    runs = _anchored_runs(texts, width)
    return runs["row"], runs["key"]


def _anchor_locations(texts: Texts, runs: Columns) -> Columns:
    starts = (runs["place"] - texts.offsets[runs["row"]]).astype(np.int32)
    return {"key": runs["key"], "doc_id": texts.ids[runs["row"]], "start": starts}


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    records = unpack(bucket, _ANCHOR_DTYPES)
    order = np.argsort(records["key"])
    run_starts, run_lengths = arrays.find_runs(records["key"][order])
    doc_ids = records["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, run_starts) != np.maximum.reduceat(
        doc_ids, run_starts
    )
    shared_idx = np.sort(order[np.repeat(is_shared, run_lengths)])
    return pa.table({name: records[name][shared_idx] for name in ("doc_id", "start")})


@dataclass(frozen=True)
class _DuplicatePassageSearch:
    """Executor-side logic for finding duplicate passages of ``width`` bytes."""

    width: int
    buckets: Buckets
    heavy: Broadcast

    @property
    def layout(self) -> dict:
        """Fragment dtypes: ``size`` counts suffixes; ``settled`` means all are known duplicates."""
        return _ANCHOR_DTYPES | {
            "size": np.uint8,
            "settled": bool,
            "bytes": f"V{self._row_bytes}",
        }

    @property
    def _row_bytes(self) -> int:
        return self.width + _FRAGMENT_SUFFIXES

    def light_anchors(self, texts: Texts) -> Columns:
        """Return all anchors except hot keys, which are assumed to be shared."""
        runs = _anchored_runs(texts, self.width)
        return _anchor_locations(texts, take(runs, ~self._is_heavy(runs)))

    def fragments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the packed fragments of shared anchors, omitting the bytes of duplicates."""
        for records in coalesce_parts(self._candidates(batches)):
            yield self.buckets.pack(_resolve_duplicate_fragments(records))

    def repeats(self, bucket: pa.Table) -> pa.Table:
        """Return a bucket's duplicate spans, with start and end packed into one integer."""
        records = unpack(bucket, self.layout)
        is_duplicate = np.arange(_FRAGMENT_SUFFIXES + 1) < records["size"][:, None]
        unresolved = np.flatnonzero(~records["settled"])
        chunk_ids = records["key"][unresolved] % (
            1 + len(unresolved) // _FRAGMENTS_PER_SORT
        )
        order = np.argsort(chunk_ids)
        for start, size in zip(*arrays.find_runs(chunk_ids[order])):
            chunk = unresolved[order[start : start + size]]
            is_duplicate[chunk] = (
                self._first_ids(take(records, chunk)) < records["doc_id"][chunk, None]
            )
        run_starts, run_ends = arrays.stretches(is_duplicate.ravel())
        fragment_idx, suffix_offsets = np.divmod(run_starts, is_duplicate.shape[1])
        starts = records["start"][fragment_idx] + suffix_offsets
        spans = starts << 32 | (starts + run_ends - run_starts + self.width - 1)
        return pa.table({"doc_id": records["doc_id"][fragment_idx], "span": spans})

    def _first_ids(self, records: Columns) -> np.ndarray:
        """For each suffix of each fragment, return the lowest ``doc_id`` with the same prefix."""
        codes, unique_idx, min_ids = _distinct_fragments(records)
        suffix_codes, suffix_offsets = arrays.segment_indices(
            records["size"][unique_idx]
        )
        anchors = np.unique(records["key"][unique_idx], return_inverse=True)[1]
        data = records["bytes"][unique_idx].view(np.uint8)
        starts = suffix_codes * self._row_bytes + suffix_offsets
        ranks = suffix_ranks(data, starts, anchors[suffix_codes], self.width)
        first_ids = np.full(
            (len(unique_idx), _FRAGMENT_SUFFIXES + 1), np.iinfo(np.int64).max
        )
        first_ids[suffix_codes, suffix_offsets] = _min_id_per_group(
            ranks, min_ids[suffix_codes]
        )[ranks]
        return first_ids[codes]

    def _candidates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches):
            texts = Texts.of(batch)
            runs = _anchored_runs(texts, self.width)
            rows, starts = arrays.from_lists(batch["shared"])
            shared_idx = np.searchsorted(runs["place"], texts.offsets[rows] + starts)
            yield self._with_bytes(texts, take(runs, np.sort(shared_idx)))

            # To avoid skew, re-key each suffix of a hot anchor by the hash of its full prefix.
            hot_runs = take(runs, self._is_heavy(runs))
            records = _resolve_duplicate_fragments(self._with_bytes(texts, hot_runs))
            yield take(records, records["settled"])
            run_idx, suffix_offsets = arrays.segment_indices(
                hot_runs["size"] * ~records["settled"]
            )
            positions = hot_runs["place"][run_idx] + suffix_offsets
            keys = arrays.span_hashes(texts.data, positions, positions + self.width)
            suffixes = {
                "key": keys,
                "row": hot_runs["row"][run_idx],
                "place": positions,
            }
            yield self._with_bytes(texts, suffixes | {"size": np.ones_like(positions)})

    def _with_bytes(self, texts: Texts, runs: Columns) -> Columns:
        """Build fragment records with zero-padded text and the suffix count in the last byte."""
        padded = np.concatenate([texts.data, np.zeros(self._row_bytes, np.uint8)])
        rows = sliding_window_view(padded, self._row_bytes)[runs["place"]]
        rows *= np.arange(self._row_bytes) < (runs["size"] + self.width - 1)[:, None]
        rows[:, -1] = runs["size"]
        return _anchor_locations(texts, runs) | {
            "size": runs["size"].astype(np.uint8),
            "settled": np.zeros(len(rows), bool),
            "bytes": rows.ravel().view(self.layout["bytes"]),
        }

    def _is_heavy(self, runs: Columns) -> np.ndarray:
        return arrays.lookup_sorted(self.heavy.value["key"], runs["key"]) >= 0


def _distinct_fragments(records: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's dictionary code, plus a representative index and lowest id per code."""
    n_fragments = len(records["bytes"])
    encoded = arrays.to_binary(
        records["bytes"], np.arange(n_fragments + 1)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(n_fragments)
    return codes, unique_idx, _min_id_per_group(codes, records["doc_id"])


def _min_id_per_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _resolve_duplicate_fragments(records: Columns) -> Columns:
    """Mark fragments that duplicate one with a lower ``doc_id`` as ``settled``.

    They need no further comparison, so their bytes are cleared and they are re-keyed by id hash.
    """
    codes, _, min_ids = _distinct_fragments(records)
    is_resolved = records["settled"] | (records["doc_id"] > min_ids[codes])
    records["bytes"][is_resolved] = b""
    keys = np.where(is_resolved, arrays.mix64(records["doc_id"]), records["key"])
    return records | {"key": keys, "settled": is_resolved}


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts.of(batch)
        rows, spans = arrays.from_lists(batch["spans"])
        coverage_deltas = np.zeros(len(texts.data), np.int32)
        np.add.at(coverage_deltas, texts.offsets[rows] + (spans >> 32), np.int32(1))
        np.add.at(
            coverage_deltas, texts.offsets[rows] + (spans & 0xFFFFFFFF), np.int32(-1)
        )
        is_removed = np.cumsum(coverage_deltas, dtype=np.int32) > 0
        starts, ends = arrays.stretches(is_removed)
        rows = texts.rows_at(starts)
        sizes = np.diff(texts.offsets) - 1
        removed_spans = pa.StructArray.from_arrays(
            [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
        )
        remaining_sizes = sizes - np.bincount(rows, ends - starts, len(texts)).astype(
            np.int64
        )
        is_removed[texts.ends] = True
        yield pa.record_batch(
            {
                "doc_id": texts.ids,
                "n_bytes": sizes,
                "removed": arrays.to_lists(rows, removed_spans, len(texts)),
                "kept": arrays.to_binary(
                    texts.data[~is_removed], arrays.sizes_to_offsets(remaining_sizes)
                ),
            }
        )
