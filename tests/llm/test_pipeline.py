"""Test that each pipeline stage takes effect and the stages work together end to end."""

import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    collect_texts,
    token_ids,
)
from tillroll.llm.corpus import TABLES, read_corpus

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_TEXTS = {i: generate_text(i, 80) for i in range(100, 160)}
# The low-quality texts are intentionally corrupted, and the email address is synthetic.
LOW_QUALITY_TEXTS = {
    i: generate_text(i, 80).replace(" ", "### ") for i in range(200, 240)
}
INJECTED_TEXTS = {
    1: CLEAN_TEXTS[100] + " more",
    300: CLEAN_TEXTS[101],
    301: f"{generate_text(301, 60)} {BENCHMARK_ITEM}",
    302: f"{generate_text(302, 80)} jo@example.com",
}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("planted")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS), 0)
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
        if doc_id % 4
    ]
    make_corpus(spark, CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    for name, rows in (("labels", labels), ("benchmark", [(1, BENCHMARK_ITEM)])):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


def test_only_clean_redacted_documents_are_packed(spark, planted):
    texts = CLEAN_TEXTS | {
        1: INJECTED_TEXTS[1],
        302: re.sub(r"\S+$", "<EMAIL>", INJECTED_TEXTS[302]),
    }
    del texts[100]
    tokens = token_ids("word_bpe_49k.json", texts)
    checksums = (
        corpus_pipeline.run(spark, planted).select("doc_id", "ids_crc32").collect()
    )
    assert sorted(checksums) == sorted(
        (doc_id, zlib.crc32(np.array(tokens[doc_id], "<u4"))) for doc_id in tokens
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_output_matches_documents_schema(spark, planted, name, stage):
    result = stage(spark, make_edge_case_corpus(spark), planted)
    assert result.dtypes == read_corpus(spark, planted).dtypes
    texts = collect_texts(result)
    assert (
        result.count() == len(texts)
        and texts.items() <= EDGE_CASE_TEXTS.items()
        and -(2**63) in texts
    )


def test_handles_empty_input(spark, planted):
    docs = make_corpus(spark, {})
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, planted)
    assert not docs.collect()
