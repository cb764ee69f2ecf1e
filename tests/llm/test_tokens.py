"""Test the token store and sequence packing against full-text encoding by the tokenizers library."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    collect_texts,
    token_ids,
)
from tillroll.llm import elias_fano
from tillroll.llm.corpus import read_corpus
from tillroll.llm.encoding import Encoder, tokenizer_path
from tillroll.llm.packing import (
    best_fit_packing,
    chunk_documents,
    pack,
    plan_slots,
    assemble_sequences,
)
from tillroll.llm.token_store import (
    read_token_store,
    token_store_digests,
    write_token_store,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    column = pa.array([text.encode() for text in texts], pa.binary())
    (encoded,) = encoder.encode(
        [pa.record_batch({"doc_id": range(len(texts)), "text": column})]
    )
    return [part.tolist() for part in np.split(encoded.tokens, encoded.offsets[1:-1])]


def stored(texts: dict) -> list[tuple]:
    rows, start = [], 0
    for doc_id, ids in sorted(token_ids(BYTE_BPE, texts).items()):
        rows.append((doc_id, start, len(ids), pack_token_ids(ids)))
        start += len(ids)
    return rows


def reference_chunks(texts: dict, capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(chunk), pack_token_ids(chunk))
        for doc_id, ids in token_ids(WORD_BPE, texts).items()
        for start in range(0, len(ids), capacity)
        if (chunk := ids[start : start + capacity])
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


def assert_best_fit(placements: list[tuple[int, int, int]], capacity: int) -> None:
    """Assert (sequence, offset, length) placements are gapless with best-fit decreasing loads."""
    loads = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads.values()) == best_fit_decreasing(
        [p[2] for p in placements], capacity
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    alphabet = [*"  \n\n\ta1.,é漢Σ\x00\x1c\x85\xa0 　́﻿", "'s", "the"]
    alphabet += ["<|endoftext|>", "\ufdd0"]

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(alphabet)).map("".join), min_size=1))
    @example(["a\n\n<|endoftext|>  <|endoftext|>.\n"])
    def check(texts):
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    check()


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    model = models.BPE({"a": 1, " ": 2, "a ": 3, "?": 4}, [("a", " ")], unk_token="?")
    assert encode_texts(Encoder(Tokenizer(model).to_str()), ["a a"]) == [[3, 1, 0]]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 99), min_size=1),
    st.integers(1, 90),
)
def test_elias_fano_round_trip(values, repeats):
    values = sorted(values * repeats)
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert encoded[np.arange(len(encoded))[::-1]].tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 10_000))
    assert 8 * len(elias_fano.encode(offsets)) / len(offsets) < np.log2(1024) + 2.6


def test_token_store_matches_reference_on_sample_corpus(spark, tables):
    expected = stored(collect_texts(read_corpus(spark, tables)))
    assert_rows(
        token_store_digests(spark, tables),
        [(*r[:3], zlib.crc32(r[3])) for r in expected],
    )


def test_token_store_full_scan_and_id_lookup_on_edge_cases(spark, out, as_if_huge):
    texts = EDGE_CASE_TEXTS | {100 + 7 * i: generate_text(i, 9) for i in range(300)}
    write_token_store(
        make_edge_case_corpus(spark, texts),
        out,
        tokenizer_path(BYTE_BPE),
        segment_tokens=100,
    )
    expected = stored(texts)
    doc_ids = [-5, 107, 108, 2**63 - 1]
    assert_rows(read_token_store(spark, out), expected)
    assert_rows(
        read_token_store(spark, out, doc_ids), [r for r in expected if r[0] in doc_ids]
    )


def test_empty_token_store_is_readable_and_not_overwritten(spark, out):
    write_token_store(make_corpus(spark, {}), out, tokenizer_path(BYTE_BPE))
    assert not read_token_store(spark, out).collect()
    with pytest.raises(AnalysisException):
        write_token_store(make_corpus(spark, {1: "a"}), out, tokenizer_path(BYTE_BPE))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 20)))
def test_plan_slots_matches_best_fit_decreasing(histogram):
    ranks, placements = [], []
    for slots in plan_slots(histogram, 24):
        for slot in range(slots.count):
            sequence, position = divmod(slot, slots.per_sequence)
            offset = slots.first_offset + position * slots.length
            placements.append((slots.first_sequence + sequence, offset, slots.length))
            ranks.append((slots.length, slots.first_rank + slot))
    assert sorted(ranks) == sorted(
        (n, rank) for n in histogram for rank in range(histogram[n])
    )
    assert_best_fit(placements, 24)


def test_packing_matches_reference_on_sample_corpus(spark, tables):
    result = best_fit_packing(spark, tables)
    expected = reference_chunks(collect_texts(read_corpus(spark, tables)), 2048)
    assert (
        result.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert_rows(
        result.select(result.columns[:5]),
        [(*r[:4], zlib.crc32(r[4])) for r in expected],
    )
    assert_best_fit(result.select("sequence_id", "offset", "length").collect(), 2048)


def test_packs_and_assembles_edge_cases_with_skewed_lengths(spark):
    texts = (
        EDGE_CASE_TEXTS
        | dict.fromkeys(range(100, 700), generate_text(0, 9))
        | {50: "a " * 511}
    )
    result = pack(
        chunk_documents(
            make_edge_case_corpus(spark, texts), tokenizer_path(WORD_BPE), 512
        ),
        512,
    )
    assert_rows(result.drop("sequence_id", "offset"), reference_chunks(texts, 512))
    rows = result.collect()
    sequences = dict(assemble_sequences(result).select("sequence_id", "ids").collect())
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in rows], 512)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_pack_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert not pack(
        chunk_documents(make_corpus(spark, {}), tokenizer_path(WORD_BPE))
    ).collect()
    with pytest.raises(ValueError):
        pack(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
