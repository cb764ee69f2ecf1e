"""Test the co-trained classifier and line rules against held-out labels and reference counts."""

import math
from collections import Counter
from itertools import pairwise, product, starmap

import numpy as np
from pyspark.sql.functions import avg, col

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    collect_texts,
    split_words,
)
from tillroll.llm.corpus import TABLES, read_corpus
from tillroll.llm.line_crf import ChainModel
from tillroll.llm.quality import score_with_co_training, classify_quality
from tillroll.llm.quality_rules import (
    apply_quality_rules,
    fit_line_model,
    quality_rule_verdicts,
    weakly_labelled_lines,
)

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), TABLES["labels"])


def plain_counts(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, n_dup_lines = sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_classifier_accuracy_on_held_out_labels(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    labels = read_corpus(spark, tables_dir, "labels")
    predictions = classify_quality(
        read_corpus(spark, tables_dir), labels.where("doc_id % 2 = 0")
    )
    metrics = predictions.join(labels.where("doc_id % 2 = 1"), "doc_id").selectExpr(
        "avg(int(int(is_good) = quality))",
        "avg(int(int(is_toxic) = toxic))",
        "avg(pow(quality_score - quality, 2))",
    )
    quality_accuracy, toxicity_accuracy, mse = metrics.first()
    assert quality_accuracy > 0.99 and mse < 0.01
    # Baselines: 0.89 for always predicting non-toxic, 0.97 for whole words without recurring stems.
    assert toxicity_accuracy > 0.98


def test_co_training_propagates_labels_between_views(spark):
    """Labels propagate from "casino" spam to "lottery" via a shared source, then to an unlabelled source."""
    words = ["science", "casino", "lottery", "science", "lottery"]
    word_source_pairs = list(zip(words, ["news", "ads", "ads", "blog", "new"]))
    rows = [
        (
            i,
            f"{generate_text(i, 30)} {word_source_pairs[i % 5][0]}",
            "en",
            word_source_pairs[i % 5][1],
            0,
        )
        for i in range(2000)
    ]
    docs = spark.createDataFrame(rows, TABLES["documents"])
    labels = make_labels_df(
        spark, [(i, 1 - i % 5, 0) for i in range(1000) if i % 5 < 2]
    )

    def score_new_source(rounds: int) -> tuple[float, float]:
        scores = score_with_co_training(docs, labels, rounds=rounds).where(
            "doc_id % 5 = 4"
        )
        return scores.agg(avg("quality_content"), avg("quality_metadata")).first()

    assert min(score_new_source(0)) > 0.3 and max(score_new_source(3)) < 0.2


def test_classifier_handles_edge_cases_and_empty_input(spark):
    rows = [
        (None, 1, 0),
        (4, 1, None),
        (4, 1, None),
        (6, 0, 0),
        (6, 1, 0),
        (7, 0, 1),
        (99, 1, 0),
    ]
    predictions = classify_quality(
        make_edge_case_corpus(spark), make_labels_df(spark, rows)
    ).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(EDGE_CASE_TEXTS)
    assert all(0 <= row.quality_score <= 1 for row in predictions)
    unlabelled = classify_quality(
        make_corpus(spark, {1: None}), make_labels_df(spark, [])
    )
    assert_rows(unlabelled.select("doc_id", "quality_score", "kept"), [(1, 0.5, True)])
    assert not classify_quality(
        make_corpus(spark, {}), make_labels_df(spark, rows)
    ).collect()


def test_chain_model_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 5, 2, 7, 6])
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))
    best_labels = []
    log_normalizer = 0.0
    for emissions in np.split(features @ model.weights, np.cumsum(lengths)[:-1]):
        scores = {
            labels: emissions @ labels
            + sum(model.transitions[step] for step in pairwise(labels))
            for labels in product((0, 1), repeat=len(emissions))
        }
        best_labels += max(scores, key=scores.get)
        log_normalizer += math.log(sum(map(math.exp, scores.values())))
    assert model.decode(features, lengths).tolist() == best_labels
    assert math.isclose(model.expectations(features, lengths)[0], log_normalizer)


def test_chain_model_learns_label_transitions():
    """Each sequence has a single label, and only its first element has an informative feature."""
    labels = np.repeat(np.arange(40) % 2, 4)
    lengths = np.full(40, 4)
    features = ((2.0 * labels - 1) * (np.arange(160) % 4 == 0))[:, None]
    assert ChainModel.fit(features, labels, lengths).decode(
        features, lengths
    ).tolist() == [*labels]


def test_sample_corpus_counts_match_reference(spark, tables):
    texts = collect_texts(read_corpus(spark, tables))
    results = quality_rule_verdicts(spark, tables)
    assert_rows(results.select(COUNT_COLUMNS), starmap(plain_counts, texts.items()))
    assert results.where("base_failed AND kept").isEmpty()


def test_line_model_generalizes_to_held_out_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    docs = read_corpus(spark, tables_dir)
    labels = read_corpus(spark, tables_dir, "labels")
    model = fit_line_model(weakly_labelled_lines(docs, labels.where("doc_id % 2 = 0")))
    predictions = apply_quality_rules(docs, model).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        predictions.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
    page = "\n".join(
        [
            "Home | Shop | Help | Log in",
            generate_text(1, 60),
            generate_text(2, 50),
            "Follow us here.",
        ]
    )
    (row,) = apply_quality_rules(make_corpus(spark, {1: page}), model).collect()
    assert row.is_content == [False, True, True, False] and row.kept


def test_rules_handle_edge_cases_and_empty_input(spark):
    docs = make_edge_case_corpus(spark)
    empty_docs = make_corpus(spark, {})
    labels = make_labels_df(
        spark,
        [(doc_id, doc_id % 2, None) for doc_id in EDGE_CASE_TEXTS] + [(None, 1, 1)],
    )
    results = apply_quality_rules(
        docs, fit_line_model(weakly_labelled_lines(docs, labels))
    )
    assert_rows(
        results.select(COUNT_COLUMNS), starmap(plain_counts, EDGE_CASE_TEXTS.items())
    )
    untrained_model = fit_line_model(weakly_labelled_lines(empty_docs, labels))
    assert (
        apply_quality_rules(
            make_corpus(spark, {1: generate_text(1, 50)}), untrained_model
        )
        .first()
        .kept
    )
    assert not apply_quality_rules(empty_docs, untrained_model).collect()
