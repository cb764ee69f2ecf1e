"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tillroll.llm.near_duplicates import (
    near_duplicate_components,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tillroll.llm.signature_tree import SignatureTree


def shingles(text: str | None) -> frozenset:
    words = split_words(lowered(text))
    return frozenset(
        " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def all_links(sets: dict, threshold_pct: int = 80) -> list[tuple]:
    return [
        (low_id, high_id)
        for (low_id, left), (high_id, right) in combinations(sorted(sets.items()), 2)
        if 0
        < threshold_pct * max(len(left), len(right))
        <= 100 * min(len(left), len(right))
        and 100 * (overlap := len(left & right))
        >= threshold_pct * (len(left) + len(right) - overlap)
    ]


def reference_components(doc_ids, edges) -> dict:
    components = {doc_id: doc_id for doc_id in doc_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def brute_force_components(texts: dict) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = reference_components(shingle_sets, all_links(shingle_sets))
    return [(doc_id, len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts]


def make_near_duplicate_texts() -> dict:
    """Generate near duplicates above and below the similarity threshold.

    Also includes many exact duplicates, a chain of overlapping texts and texts with a shared prefix.
    """
    rng = random.Random(0)
    base_words = generate_text(3, 120).split()
    texts = []
    for _ in range(150):
        words = list(base_words)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(words))
    chain_words = generate_text(4, 300).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 200, 8)]
    texts += [generate_text(5, 40)] * 120 + [
        f"{generate_text(6, 12)} {generate_text(i, i % 5)}" for i in range(100)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=30),
    st.sampled_from([30, 80, 100]),
)
def test_signature_tree_matches_brute_force(sets, threshold_pct):
    tokens = [np.array(sorted(members), np.uint64) for members in sets]
    edges = all_links(dict(enumerate(sets)), threshold_pct)
    assert (
        sorted(
            tuple(sorted(edge)) for edge in SignatureTree(tokens, threshold_pct).links()
        )
        == edges
    )
    expected = reference_components(range(len(sets)), edges)
    assert SignatureTree(tokens, threshold_pct).components() == list(expected.values())


def test_signature_tree_prunes_dissimilar_and_already_connected_pairs():
    sets = [np.append(np.arange(50) + 100 * (i % 20), 10_000 + i) for i in range(2000)]
    tree = SignatureTree(sets, 80)
    assert tree.components() == [i % 20 for i in range(2000)]
    assert tree.comparisons < 3 * len(sets)


def test_sample_corpus_matches_brute_force(spark, tables):
    expected = brute_force_components(collect_texts(read_corpus(spark, tables)))
    assert_rows(near_duplicate_components(spark, tables), expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d e f g h i", 2: "A b c d e\tf g h"}
    texts |= {3: "p q r s t u v w", 4: "p q r s t u v"}
    expected = [(1, 5, 1), (2, 4, 1), (3, 4, 3), (4, 3, 4)]
    assert_rows(cluster_near_duplicates(make_corpus(spark, texts)), expected)


def test_tiling_blocks_preserves_components(spark, as_if_huge):
    texts = make_near_duplicate_texts()
    assert_rows(
        cluster_near_duplicates(make_corpus(spark, texts), tile_shingles=2000),
        brute_force_components(texts),
    )


def test_similar_pairs_include_all_edges_between_distinct_sets(spark):
    texts = make_near_duplicate_texts()
    first_id_by_shingles = {}
    canonical_ids = {
        doc_id: first_id_by_shingles.setdefault(shingles(text), doc_id)
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, canonical_id, True)
        for doc_id, canonical_id in canonical_ids.items()
        if doc_id != canonical_id
    ]
    edges = all_links(
        {doc_id: shingle_set for shingle_set, doc_id in first_id_by_shingles.items()}
    )
    expected += [(high_id, low_id, False) for low_id, high_id in edges]
    assert_rows(
        find_similar_pairs(make_corpus(spark, texts), tile_shingles=4000), expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_rows(
        cluster_near_duplicates(make_edge_case_corpus(spark)),
        brute_force_components(EDGE_CASE_TEXTS),
    )
    assert not cluster_near_duplicates(make_corpus(spark, {})).collect()
