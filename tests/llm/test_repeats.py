"""Test suffix sorting against Python's sort, and passage deduplication against brute force."""

import hashlib
import re
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    collect_texts,
)
from tillroll.llm.corpus import read_corpus
from tillroll.llm.repeats import remove_duplicate_passages, repeated_passage_removal
from tillroll.llm.suffix_sort import suffix_ranks

BYTE_FRAGMENTS = [b"a" * 19, b"ab", b"\0", b"\xff", b"b" * 7]


def brute_force_repeats(texts: dict, width: int = 50) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        substrings = [data[i : i + width] for i in range(len(data) - width + 1)]
        duplicate_mask = bytearray(len(data))
        for i, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[i : i + width] = b"\1" * width
        seen.update(substrings)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [m.span() for m in re.finditer(b"\1+", duplicate_mask)],
            kept_bytes,
        )
    return results


def collect_results(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=60),
    st.sampled_from([3, 8, 16, 21, 50]),
)
def test_suffixes_are_ranked_in_order(fragments, depth):
    data = b"".join(fragments) + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    ranks = suffix_ranks(np.frombuffer(data, np.uint8), starts, starts % 2, depth)
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def test_sample_corpus_matches_brute_force(spark, tables):
    expected = brute_force_repeats(collect_texts(read_corpus(spark, tables)))
    assert_rows(
        repeated_passage_removal(spark, tables),
        [
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
            for doc_id, (size, spans, kept_bytes) in expected.items()
        ],
    )


def test_duplicate_requires_fifty_bytes_in_single_earlier_document(spark):
    passage = "".join(map(chr, range(40, 90)))
    texts = {
        1: passage[:25],
        2: passage[25:],
        3: passage * 2,
        4: f"!{passage}!",
        5: passage[:49],
    }
    results = collect_results(remove_duplicate_passages(make_corpus(spark, texts)))
    assert {doc_id: row[1:] for doc_id, row in results.items() if row[1]} == {
        4: ([(1, 51)], b"!!")
    }


@pytest.mark.parametrize("width", [13, 50])
def test_deduplicates_high_frequency_passages(spark, width):
    shared_line = generate_text(0, 14)
    texts = {
        i: f"{generate_text(i % 400, 4)} {shared_line} {generate_text(i % 7, i % 20)}"
        for i in range(900)
    }
    texts |= {i: generate_text(5, 60) for i in range(900, 1400)}
    assert collect_results(
        remove_duplicate_passages(make_corpus(spark, texts), width)
    ) == brute_force_repeats(texts, width)


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_results(
        remove_duplicate_passages(make_edge_case_corpus(spark))
    ) == brute_force_repeats(EDGE_CASE_TEXTS)
    assert collect_results(
        remove_duplicate_passages(make_corpus(spark, {1: None}))
    ) == {1: (0, [], b"")}
    assert not remove_duplicate_passages(make_corpus(spark, {})).collect()
