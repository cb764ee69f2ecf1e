"""Test the context tree and unigram language models against naive reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, median, when

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    lowered,
    make_edge_case_corpus,
    generate_text,
    collect_texts,
    split_words,
)
from tillroll.llm.corpus import read_corpus
from tillroll.llm.scoring import language_model_scores, score_documents

BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def reference_word_scores(texts: dict, is_held_out) -> list[tuple]:
    tokens = {
        doc_id: [*split_words(lowered(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if not is_held_out(doc_id)
        for token in tokens[doc_id]
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            score,
        )
        for doc_id, doc_tokens in tokens.items()
        for score in [
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in doc_tokens
            )
        ]
    ]


def bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, context, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + lowered(text).encode() + b"\xff"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from ((bits[:n], data[i - depth : i][::-1], bits[n]) for n in range(8))


def weighted(seen: list[tuple[bytes, str]]) -> Fraction:
    """Return the exact context tree weighting (CTW) probability of (remaining context, bit) pairs."""
    estimate = Fraction(1)
    counts = Counter()
    children = defaultdict(list)
    for context, bit in seen:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else estimate
    )


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_ctw_conditional_probabilities(spark, depth):
    texts = {
        1: "abra cadabra abra",
        2: "Abracadabra é",
        3: None,
        4: "cabra",
        5: "zü",
        6: "",
    }
    trees = defaultdict(list)
    for doc_id in (1, 2, 3):
        for bit_prefix, *observation in bit_contexts(texts[doc_id], depth):
            trees[bit_prefix].append(observation)

    def score_text(text: str | None) -> float:
        ratios = (
            weighted([*trees[prefix], obs]) / weighted(trees[prefix])
            for prefix, *obs in bit_contexts(text, depth)
        )
        return sum(map(math.log10, ratios))

    scores = score_documents(make_corpus(spark, texts), col("doc_id") > 3, depth)
    assert_rows(
        scores.select("doc_id", "score"),
        [(doc_id, score_text(texts[doc_id])) for doc_id in texts],
    )


def test_sample_corpus_scores_match_reference(spark, tables):
    scores = language_model_scores(spark, tables)
    texts = collect_texts(read_corpus(spark, tables))
    expected = reference_word_scores(
        texts, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert_rows(scores.select(BASE_COLUMNS), expected)
    assert 1 < scores.where("held_out").agg(median("bits_per_byte")).first()[0] < 3


def test_handles_edge_cases_and_out_of_distribution_text(spark):
    texts = EDGE_CASE_TEXTS | {
        20: generate_text(9, 200),
        21: generate_text(9, 200)[::-1],
    }
    held_out = when(col("doc_id").isin(5, 20, 21), True)
    scores = score_documents(make_edge_case_corpus(spark, texts), held_out, depth=6)
    assert_rows(
        scores.select(BASE_COLUMNS),
        reference_word_scores(texts, lambda doc_id: doc_id in (5, 20, 21)),
    )
    bits_per_byte = dict(scores.select("doc_id", "bits_per_byte").collect())
    assert (
        all(0 < value < 100 for value in bits_per_byte.values())
        and bits_per_byte[21] > 3 * bits_per_byte[20]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scores = score_documents(make_corpus(spark, {1: "ab c"}), lit(True))
    assert_rows(scores, [(1, True, 3, 0, 0, 0.0, -40 * math.log10(2), 8.0)])
    assert not score_documents(make_corpus(spark, {}), lit(False)).collect()
