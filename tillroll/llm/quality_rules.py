"""Document filtering based on count heuristics and the share of non-boilerplate content.

A conditional random field jointly labels the lines of each document using their length, style
and position. It can be trained on hand-labelled lines, or on the weak labels that
:func:`weakly_labelled_lines` derives from the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    collect_list,
    count_distinct,
    explode,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillroll.llm import arrays
from tillroll.llm.corpus import (
    bounded_sample,
    distinct_documents,
    document_bytes,
    labelled_sample,
    read_corpus,
)
from tillroll.llm.line_crf import ChainModel
from tillroll.llm.style import compute_style_features
from tillroll.llm.texts import NOT_SPACE, Spans, Texts, byte_set, ngrams, slices
from tillroll.operators.joins import lookup
from tillroll.workspace import materialize, temporary_results

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
MAX_LABELLED = 5_000

_CHAIN_LINES = 64
_NUM_FEATURES = 21
_SYMBOLS = byte_set(b"#*$%&|<>")
_SENTENCE_ENDS = byte_set(b".?!\"'")
# Each character in a word has exactly one byte that is not a UTF-8 continuation byte.
_CHARACTER_STARTS = NOT_SPACE & ~byte_set(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, content_share double, is_content array<boolean>"
)


def weakly_labelled_lines(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    min_recurrence: int = 5,
    max_line_bytes: int = 200,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and per-line ``is_content`` for up to ``max_labelled`` documents.

    A line is boilerplate if its document has ``quality`` 0, or if it is at most ``max_line_bytes``
    long and occurs in at least ``min_recurrence`` unrelated documents across the corpus. Documents
    with the same longest line count as related. All other lines are content.
    """
    docs = (
        distinct_documents(docs)
        .fillna({"text": ""})
        .withColumn("lines", split("text", "\n"))
    )
    line_signatures = transform(
        "lines", lambda line: struct(octet_length(line), xxhash64(line))
    )
    recurring_lines = (
        docs.select(xxhash64(array_max(line_signatures)).alias("body"), "lines")
        .select("body", explode("lines").alias("line"))
        .where(octet_length("line") <= max_line_bytes)
        .groupBy(xxhash64("line").alias("line"))
        .agg(count_distinct("body").alias("bodies"))
        .where(col("bodies") >= min_recurrence)
    )
    sample = docs.join(labelled_sample(labels, ["quality"], max_labelled), "doc_id")
    sample = sample.withColumn("lines", transform("lines", lambda line: xxhash64(line)))
    sample = materialize(sample, "sample")
    lines = sample.select(
        "doc_id", "quality", posexplode("lines").alias("place", "line")
    )
    is_content = ((col("quality") == 1) & col("bodies").isNull()).alias("is_content")
    line_labels = (
        lookup(lines, materialize(recurring_lines, "recurring"), ["line"])
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("place", is_content))).alias("flags"))
    )
    return sample.join(line_labels, "doc_id").select(
        "doc_id", "text", "flags.is_content"
    )


def fit_line_model(
    labelled: DataFrame, max_chains: int = 2 * MAX_LABELLED
) -> ChainModel:
    """Train the line CRF on ``doc_id``, ``text`` and ``is_content`` (one flag per line).

    Samples at most ``max_chains`` sequences of up to 64 lines. With no training data, the model
    labels every line as content.
    """
    chains = document_bytes(labelled, "is_content").mapInArrow(
        _build_line_chains, "doc_id long, chain long, features binary, labels binary"
    )
    chains = materialize(chains, "chains")
    sample = bounded_sample(chains, ["doc_id", "chain"], max_chains).toArrow()
    features = (
        arrays.from_binary(sample["features"])[0]
        .view(np.float64)
        .reshape(-1, _NUM_FEATURES)
    )
    labels, offsets = arrays.from_binary(sample["labels"])
    return ChainModel.fit(features, labels.astype(np.int64), np.diff(offsets))


def apply_quality_rules(
    docs: DataFrame, model: ChainModel, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return each document's quality metrics, per-line ``is_content`` labels and ``kept`` flag.

    ``word_chars`` counts code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in trigrams that repeat within the text. ``base_failed`` means fewer than 50 words,
    or more than half in repeated trigrams. Other documents are kept if content lines hold at least
    ``min_content_share`` of their word characters. Null or empty text has zero counts and fails.
    Rows with a null id are dropped, and documents are deduplicated by id.
    """
    metrics = document_bytes(docs).mapInArrow(
        partial(_compute_metrics, model=model), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    passes_rules = ~base_failed & (col("content_share") >= min_content_share)
    *count_cols, share_col, labels_col = metrics.columns
    return metrics.select(
        *count_cols,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        share_col,
        labels_col,
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a line model on the corpus and return every document's metrics and filter flags."""
    docs = read_corpus(spark, tables_dir)
    labels = read_corpus(spark, tables_dir, "labels")
    with temporary_results(spark):
        model = fit_line_model(weakly_labelled_lines(docs, labels))
    line_counts = {
        "n_lines": size("is_content"),
        "n_content_lines": size(array_remove("is_content", False)),
    }
    return apply_quality_rules(docs, model).withColumns(line_counts).drop("is_content")


def _line_features(texts: Texts, lines: Spans) -> np.ndarray:
    sizes = lines.ends - lines.starts
    style = compute_style_features(texts, lines.starts)
    is_first = lines.starts == texts.offsets[lines.rows]
    is_last = lines.ends == texts.ends[lines.rows]
    is_short = sizes < 100
    ends_sentence = _SENTENCE_ENDS[texts.data[lines.ends - 1]]
    flags = [
        np.ones(len(sizes)),
        ends_sentence,
        sizes < 20,
        is_short,
        is_short & is_first,
        is_short & is_last,
    ]
    return np.column_stack(
        [*flags, np.log1p(sizes.clip(max=1000)) / 5, style, np.sqrt(style)]
    )


def _build_line_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts.of(batch)
        lines, (rows, labels) = texts.lines(), arrays.from_lists(batch["is_content"])
        if not np.array_equal(rows, lines.rows):
            raise ValueError("is_content must have one flag per line")
        chain_ids = arrays.segment_indices(np.bincount(rows))[1] // _CHAIN_LINES
        chain_starts, sizes = arrays.find_runs(rows, chain_ids)
        features = _line_features(texts, lines).ravel()
        offsets = arrays.sizes_to_offsets(sizes)
        yield pa.record_batch(
            {
                "doc_id": texts.ids[rows[chain_starts]],
                "chain": chain_ids[chain_starts],
                "features": arrays.to_binary(features, offsets * _NUM_FEATURES),
                "labels": arrays.to_binary(labels.astype(np.uint8), offsets),
            }
        )


def _compute_metrics(
    batches: Iterator[pa.RecordBatch], model: ChainModel
) -> Iterator[pa.RecordBatch]:
    for texts in map(Texts.of, slices(batches)):
        words, lines = texts.words(), texts.lines()
        count_per_doc = partial(np.bincount, minlength=len(texts))
        is_content = model.decode(
            _line_features(texts, lines), count_per_doc(lines.rows)
        )
        line_chars = texts.count(_CHARACTER_STARTS, lines.starts)
        has_words = line_chars > 0
        doc_chars = count_per_doc(lines.rows, line_chars)
        distinct_line_rows = arrays.distinct_per_row(
            lines.rows[has_words], texts.hashes(lines)[has_words]
        )[0]
        yield pa.record_batch(
            {
                "doc_id": texts.ids,
                "n_words": count_per_doc(words.rows),
                "word_chars": doc_chars.astype(np.int64),
                "n_symbols": texts.count(_SYMBOLS, texts.offsets[:-1]),
                "n_dup_lines": count_per_doc(lines.rows[has_words])
                - count_per_doc(distinct_line_rows),
                "n_repeat_words": count_per_doc(
                    words.rows[_in_repeated_windows(texts, words)]
                ),
                "content_share": count_per_doc(lines.rows, line_chars * is_content)
                / doc_chars.clip(1),
                "is_content": arrays.to_lists(lines.rows, is_content, len(texts)),
            }
        )


def _in_repeated_windows(texts: Texts, words: Spans) -> np.ndarray:
    trigram_starts, keys = ngrams(texts.hashes(words), words.rows, 3)
    keys += arrays.mix64(texts.ids)[words.rows[trigram_starts]]
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    in_repeated_trigram = np.zeros(len(words.rows), bool)
    in_repeated_trigram[
        trigram_starts[np.bincount(codes)[codes] > 1, None] + np.arange(3)
    ] = True
    return in_repeated_trigram
