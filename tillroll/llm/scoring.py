"""Document scoring with byte-level and word-level language models trained on the corpus itself.

The models grow with the corpus, so no task loads a full model. Documents are partitioned into
blocks; each block emits its distinct words and byte contexts with their counts, and later receives
the model values for only those keys. Even the most frequent word thus has one entry per block.

Both entry types use a 64-bit key: byte n-grams are non-negative, and words are negative hashes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from tillroll.llm import arrays
from tillroll.llm.context_tree import (
    COUNTS_LAYOUT,
    MAX_DEPTH,
    MIN_DEPTH,
    VALUES_LAYOUT,
    gram_probabilities,
    assign_shards,
)
from tillroll.llm.corpus import (
    document_bytes,
    read_corpus,
    total_bytes,
    without_leftover_shuffles,
)
from tillroll.llm.postings import Columns, pack, packed_schema, take, unpack
from tillroll.llm.texts import Texts, slices
from tillroll.operators.sizing import shuffle_partitions
from tillroll.workspace import materialize, materialize_with_cleanup

DEPTH = 4
BLOCK_BYTES = 32 * 2**20

_MIN_BLOCK_BYTES = 2**19
_SLICE_BYTES = 2**20
# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
_BOUNDARY = 0xFF
_END_OF_TEXT = -1
_BLOCK_COUNT_DTYPES = COUNTS_LAYOUT | {"block": np.int32}
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, bits_per_byte double"
)


def score_documents(docs: DataFrame, held_out: Column, depth: int = DEPTH) -> DataFrame:
    """Train on documents that are not ``held_out``, then score all. Text is ASCII-lowercased.

    ``score`` is the log10 probability of a text and its end-of-text marker under context-tree
    weighting over the last ``depth`` bytes, and ``bits_per_byte`` is its code length.
    ``base_score`` is the log10 probability under a word unigram model with add-one smoothing.
    ``n_tokens`` counts the words and the end-of-text marker, of which ``n_known`` occur among the
    ``train_tokens``. Models are not updated during scoring.

    A null or empty text contains only the end-of-text marker. A null ``held_out`` is treated as
    false, and with no training data every byte costs eight bits. Rows with a null id are dropped,
    and rows are deduplicated by id.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {MIN_DEPTH} to {MAX_DEPTH}")
    spark = docs.sparkSession
    docs = document_bytes(
        docs.withColumn("held_out", held_out.eqNullSafe(True)), "held_out"
    )
    n_bytes = total_bytes(docs)
    n_partitions = (
        max(
            n_bytes // BLOCK_BYTES,
            min(n_bytes // _MIN_BLOCK_BYTES, shuffle_partitions(spark)),
        )
        + 1
    )
    docs_with_block = docs.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(n_partitions))
    )
    blocks = _group_by_partition_id(docs_with_block, "block", n_partitions)

    def build_scores() -> DataFrame:
        block_counts = blocks.applyInArrow(
            lambda b: _count_block_ngrams(b, depth, n_partitions),
            packed_schema(_BLOCK_COUNT_DTYPES),
        )
        block_counts = materialize(block_counts, "tallies").groupBy("bucket")
        totals = f"{packed_schema(COUNTS_LAYOUT)}, tokens long, words long"
        totals = materialize(
            block_counts.applyInArrow(lambda b: _totals(b, n_partitions), totals),
            "totals",
        )
        train_tokens, vocab_size = totals.groupBy().sum("tokens", "words").first()
        model = gram_probabilities(
            totals.select("bucket", *COUNTS_LAYOUT).dropna(), depth, n_partitions
        )
        model_values = block_counts.cogroup(model.groupBy("bucket")).applyInArrow(
            _answers, packed_schema(VALUES_LAYOUT)
        )
        return blocks.cogroup(
            _group_by_partition_id(model_values, "bucket", n_partitions)
        ).applyInArrow(
            lambda block, values: _score_block(
                block, values, depth, train_tokens, vocab_size
            ),
            _SCORES_SCHEMA,
        )

    with without_leftover_shuffles(spark):
        return materialize_with_cleanup(spark, "scores", build_scores)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, holding about one seventh of them out of training."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_corpus(spark, tables_dir), held_out)


def _group_by_partition_id(
    df: DataFrame, id_col: str, n_partitions: int
) -> GroupedData:
    """Group by an id below ``n_partitions``. Hashing would give some tasks several large groups."""
    df = df.withColumn(id_col, col(id_col).cast("int"))
    return df.repartitionById(n_partitions, id_col).groupBy(id_col)


def _iter_text_slices(block: pa.Table) -> Iterator[tuple[Texts, np.ndarray]]:
    for batch in slices(block.to_batches(), _SLICE_BYTES):
        yield Texts.of(batch).lowered(), batch["held_out"].to_numpy(
            zero_copy_only=False
        )


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and key of each word, followed by those of each end-of-text marker."""
    words = texts.words()
    keys = texts.hashes(words).view(np.int64) | -(2**63), np.full(
        len(texts), _END_OF_TEXT
    )
    return np.concatenate([words.rows, np.arange(len(texts))]), np.concatenate(keys)


def _encode_ngrams(texts: Texts, depth: int) -> np.ndarray:
    """Return the n-gram key for each byte and each end-of-text marker."""
    data = np.concatenate([np.full(7, _BOUNDARY, np.uint8), texts.data])
    data[texts.ends + 7] = _BOUNDARY
    ngrams = arrays.uint64_windows(data)[: len(texts.data)].byteswap().view(np.int64)
    for context_length in range(depth):
        positions = texts.offsets[:-1] + context_length
        ngrams[positions[positions <= texts.ends]] |= -1 << 8 * (context_length + 1)
    ngrams &= 256 ** (depth + 1) - 1
    return ngrams


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[Columns, np.ndarray]:
    """Return the summed counts per distinct key, and each input key's index into that result."""
    inverse, unique_keys = pd.factorize(keys)
    return {
        "key": unique_keys,
        "count": np.bincount(inverse, counts).astype(np.int64),
    }, inverse


def _count_block_ngrams(block: pa.Table, depth: int, n_buckets: int) -> pa.Table:
    """Return a block's distinct keys and their training counts, packed into hash buckets."""
    keys, counts = [], []
    for is_training in (True, False):
        for texts, _ in _iter_text_slices(
            block.filter(block["held_out"].to_numpy() != is_training)
        ):
            for slice_keys in (_tokens(texts)[1], _encode_ngrams(texts, depth)):
                slice_keys.sort()
                run_starts, run_lengths = arrays.find_runs(slice_keys)
                keys.append(slice_keys[run_starts])
                counts.append(run_lengths * is_training)
    block_counts, _ = _sum_by_key(np.concatenate(keys), np.concatenate(counts))
    block_counts["block"] = np.full(
        len(block_counts["key"]), block["block"][0].as_py(), np.int32
    )
    return pa.table(pack(block_counts, arrays.mix64(block_counts["key"]) % n_buckets))


def _totals(bucket: pa.Table, n_shards: int) -> pa.Table:
    """Return a bucket's n-gram counts packed by shard, plus a ``tokens``/``words`` summary row."""
    totals, _ = _sum_by_key(*unpack(bucket, COUNTS_LAYOUT).values())
    ngrams = take(totals, totals["key"] >= 0)
    word_counts = totals["count"][totals["key"] < 0]
    summary = pa.table(
        {"tokens": [word_counts.sum()], "words": [np.count_nonzero(word_counts)]}
    )
    packed = pa.table(pack(ngrams, assign_shards(ngrams["key"], n_shards)))
    return pa.concat_tables([packed, summary], promote_options="default")


def _answers(bucket: pa.Table, model: pa.Table) -> pa.Table:
    """Look up word counts and n-gram probabilities, and pack them by requesting block."""
    requests = unpack(bucket, _BLOCK_COUNT_DTYPES)
    probabilities = unpack(model, VALUES_LAYOUT)
    totals, inverse = _sum_by_key(requests["key"], requests["count"])
    values = totals["count"].astype(np.float64)
    values[pd.Index(totals["key"]).get_indexer(probabilities["key"])] = probabilities[
        "value"
    ]
    return pa.table(
        pack({"key": requests["key"], "value": values[inverse]}, requests["block"])
    )


def _score_block(
    block: pa.Table,
    model_values: pa.Table,
    depth: int,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    keys, values = unpack(model_values, VALUES_LAYOUT).values()
    index = pd.Index(keys.view(np.uint64) * arrays.HASH_MULTIPLIER)
    score_tables = []

    def lookup_values(query_keys: np.ndarray) -> np.ndarray:
        return values[
            index.get_indexer(query_keys.view(np.uint64) * arrays.HASH_MULTIPLIER)
        ]

    for texts, held_out in _iter_text_slices(block):
        rows, word_keys = _tokens(texts)
        counts = lookup_values(word_keys)
        score = np.add.reduceat(
            lookup_values(_encode_ngrams(texts, depth)), texts.offsets[:-1]
        )
        columns = {
            "doc_id": texts.ids,
            "held_out": held_out,
            "n_tokens": np.bincount(rows),
            "n_known": np.bincount(rows[counts > 0], minlength=len(texts)),
            "train_tokens": np.full(len(texts), train_tokens),
            "base_score": np.bincount(
                rows, np.log10((counts + 1) / (train_tokens + vocab_size + 1))
            ),
            "score": score,
            "bits_per_byte": -score / np.log10(2) / np.diff(texts.offsets),
        }
        score_tables.append(pa.table(columns))
    return pa.concat_tables(score_tables)
