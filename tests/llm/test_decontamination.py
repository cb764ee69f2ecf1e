"""Test benchmark matching against injected copies and a reference edit distance."""

import random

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
from tillroll.llm.corpus import TABLES, read_corpus
from tillroll.llm.decontamination import (
    benchmark_contamination,
    find_benchmark_matches,
    substring_distance,
)


def normalize_text(text: str) -> bytes:
    return "".join(
        c for c in text.casefold() if c.isalnum() or not c.isascii()
    ).encode()


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), TABLES["benchmark"])


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (pattern_char != text_char),
                )
            )
    assert substring_distance(pattern.encode(), text.encode()) == min(row)


def test_detects_contamination_in_sample_corpus(spark, tables):
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in collect_texts(read_corpus(spark, tables)).items()
    }
    items = {
        item_id: normalize_text(text)
        for item_id, text in read_corpus(spark, tables, "benchmark").collect()
    }
    rows = benchmark_contamination(spark, tables).collect()
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    assert len(rows) == len(texts) and exact_match_ids
    assert {row.doc_id for row in rows if row.distance == 0} == exact_match_ids
    for row in rows:
        if row.contaminated:
            assert row.distance == substring_distance(
                items[row.closest_item], texts[row.doc_id]
            )


def test_meets_recall_target_at_max_edit_rate(spark):
    rng = random.Random(0)
    items = [
        normalize_text(generate_text(i, 15 + i)).decode("ascii", "ignore")
        for i in range(80)
    ]

    # The copies are intentionally corrupted with random edits.
    def embed_corrupted_copy(item: str, edit_rate: float) -> str:
        for _ in range(int(edit_rate * len(item))):
            pos = rng.randrange(len(item))
            item = item[:pos] + rng.choice(["", "q", "q" + item[pos]]) + item[pos + 1 :]
        return f"{generate_text(999, rng.randrange(30))} {item} {generate_text(998, rng.randrange(30))}"

    texts = {i: embed_corrupted_copy(items[i % 80], 0.05) for i in range(640)}
    texts |= {i: embed_corrupted_copy(items[i % 80], 0.2) for i in range(640, 800)}
    matches = find_benchmark_matches(
        make_corpus(spark, texts), make_benchmark_df(spark, enumerate(items))
    ).collect()
    assert len(matches) >= 0.9 * 640
    for doc_id, item_id, distance in matches:
        assert doc_id < 640 and item_id == doc_id % 80
        assert distance == substring_distance(
            items[item_id].encode(), normalize_text(texts[doc_id])
        )


def test_handles_edge_case_documents_and_items_across_blocks(spark):
    item = generate_text(7, 25)
    tail = EDGE_CASE_TEXTS[8][-150:]
    texts = EDGE_CASE_TEXTS | {
        20: item.upper().replace(" ", "!! |\n"),
        21: item[:70],
        22: item[70:],
    }
    rows = [(1, item), (1, item), (2, item), (3, tail), (4, "x" * 99), (5, "one")]
    items = make_benchmark_df(
        spark, [*rows, (6, None), (7, ""), (None, EDGE_CASE_TEXTS[4])]
    )
    matches = find_benchmark_matches(
        make_edge_case_corpus(spark, texts), items, block_bytes=250
    )
    assert_rows(matches, [(20, 1, 0), (20, 2, 0), (8, 3, 0), (6, 4, 0)])


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert not find_benchmark_matches(
        make_corpus(spark, {}), make_benchmark_df(spark, [(1, generate_text(1, 20))])
    ).collect()
    assert not find_benchmark_matches(
        make_corpus(spark, {1: generate_text(1, 20)}), make_benchmark_df(spark, [])
    ).collect()
