"""Licence notice detection with a paragraph classifier, verified by template matching.

The classifier is a logistic regression on word unigrams and bigrams. It is trained on variations
of the text in :mod:`tillroll.llm.license_texts`, embedded in corpus paragraphs that also serve as
negative examples. Its confidence is calibrated on held-out examples.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    get,
    left,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tillroll.llm import arrays, license_texts
from tillroll.llm.corpus import bounded_sample, document_bytes, read_corpus
from tillroll.llm.learning import Features, LogisticModel, log_softmax, minimize
from tillroll.llm.texts import ALPHANUMERIC, Spans, Texts, byte_set, ngrams, slices

NO_LICENSE, UNKNOWN = "none", "unknown"
FAMILIES = tuple(license_texts.NAMES | license_texts.CLAUSES)
CLASSES = (NO_LICENSE, UNKNOWN, *FAMILIES)
MAX_BACKGROUND = 2_000
MIN_CONFIDENCE = 0.6
MIN_SIMILARITY = 0.8

_EXAMPLES_PER_CLASS = 300
_BACKGROUND_WORDS = 60
_WRAP_BYTES = 100
_CONTINUATION_BYTES = ALPHANUMERIC | byte_set(b",")
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_LEGAL_TERMS = re.compile(r"licen[sc]|copyright|©", re.IGNORECASE)
_FINDING_FIELDS = (
    "family:string,start:long,end:long,confidence:double,similarity:double"
)


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier with its calibration factor and the templates of each family."""

    classifier: LogisticModel
    sharpness: float
    templates: dict[str, list[frozenset]]

    @classmethod
    def fit(cls, background: Sequence[str]) -> "LicenseModel":
        """Train with corpus paragraphs as background text, excluding any that may be notices."""
        templates = {
            family: list(map(_extract_terms, _get_templates(family)))
            for family in FAMILIES
        }
        all_templates = [
            template for family in FAMILIES for template in templates[family]
        ]
        background = [
            text
            for text in background
            if not _LEGAL_TERMS.search(text)
            and _template_similarity(_extract_terms(text), all_templates)
            < MIN_SIMILARITY
        ]
        texts, labels = zip(*_generate_training_examples(background, random.Random(0)))
        features, labels = _featurize_paragraphs(texts), np.array(
            [CLASSES.index(name) for name in labels]
        )
        notice_texts = [
            text
            for text, name in _generate_training_examples([], random.Random(0))
            if name != NO_LICENSE
        ]
        vocabulary = np.unique(
            _featurize_paragraphs(
                [*notice_texts, *license_texts.NON_LICENSE_TEXTS]
            ).keys
        )
        held_out = np.random.default_rng(0).random(len(labels)) < 0.2
        training_data = features.of_rows(~held_out), labels[~held_out]
        classifier = LogisticModel.fit(*training_data, len(CLASSES), vocabulary, l2=0.3)
        scores = classifier.scores(features.of_rows(held_out))
        y_true = labels[held_out]
        smoothed_targets = np.eye(len(CLASSES))[y_true] * (
            1 - 1 / len(y_true)
        ) + 1 / len(y_true) / len(CLASSES)

        def objective(inverse_temperature: np.ndarray) -> tuple[float, np.ndarray]:
            log_probs = log_softmax(inverse_temperature * scores)
            return -np.sum(smoothed_targets * log_probs), np.sum(
                (np.exp(log_probs) - smoothed_targets) * scores
            ).reshape(1)

        return cls(classifier, minimize(objective, np.ones(1)).item(), templates)

    def chances(self, features: Features) -> np.ndarray:
        """Return each paragraph's calibrated probabilities over :data:`CLASSES`."""
        return np.exp(log_softmax(self.sharpness * self.classifier.scores(features)))

    def verdict(self, paragraph: bytes, probs: np.ndarray) -> tuple[str, float, float]:
        """Return the family, confidence and template similarity of a likely notice."""
        best_class = 1 + probs[1:].argmax()
        similarity = _template_similarity(
            _extract_terms(paragraph), self.templates.get(CLASSES[best_class], [])
        )
        if probs[best_class] >= MIN_CONFIDENCE and similarity >= MIN_SIMILARITY:
            return CLASSES[best_class], probs[best_class], similarity
        return UNKNOWN, 1 - probs[0], similarity


def fit_license_model(
    docs: DataFrame, max_background: int = MAX_BACKGROUND
) -> LicenseModel:
    """Train the classifier, using a sample of the corpus as background text.

    The sample takes one line, truncated to 2,000 characters, from each of up to ``max_background``
    documents.
    """
    lines = split(make_valid_utf8("text"), "\n")
    line = get(lines, pmod(F.hash("doc_id"), size(lines)))
    candidate_lines = docs.select("doc_id", left(line, lit(2000)).alias("line"))
    sample = bounded_sample(candidate_lines, ["doc_id"], max_background).collect()
    return LicenseModel.fit(sorted(row.line for row in sample if row.line))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Scan every paragraph and return the ``findings`` for each ``doc_id``, in document order.

    A finding has a ``family``, ``start`` and ``end`` offsets in UTF-8 bytes, the classifier's
    ``confidence``, and a ``similarity``: the fraction of the family's closest template that it
    contains. A notice is ``unknown`` unless the classifier and template agree on its family. A
    paragraph is one line, or several short lines wrapped mid-sentence. Null or empty text has no
    findings. Rows with a null id are dropped, and documents are deduplicated by id.
    """
    return document_bytes(docs).mapInArrow(
        partial(_detect_licenses, model=model),
        f"doc_id long, findings array<struct<{_FINDING_FIELDS}>>",
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's top ``license``, or ``none``, and all detected ``families``.

    Findings are ranked by confidence, with known families ahead of ``unknown``.
    """
    docs = read_corpus(spark, tables_dir)
    ranked = transform(
        "findings",
        lambda f: struct(f.family != UNKNOWN, f.confidence, f.alias("finding")),
    )
    top_finding = array_max(ranked).finding
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id",
        coalesce(top_finding.family, lit(NO_LICENSE)).alias("license"),
        top_finding.confidence.alias("confidence"),
        top_finding.similarity.alias("similarity"),
        array_join(sort_array(array_distinct("findings.family")), ",").alias(
            "families"
        ),
        size("findings").alias("n_notices"),
    )


def _get_templates(family: str) -> list[str]:
    tags = [
        f"SPDX-License-Identifier: {tag}"
        for tag in license_texts.IDENTIFIERS.get(family, [])
    ]
    return [
        *license_texts.NAMES.get(family, []),
        *license_texts.CLAUSES.get(family, []),
        *tags,
    ]


def _extract_terms(text: str | bytes) -> frozenset:
    """Return the lowercased word unigrams and bigrams, normalizing "licence" to "license"."""
    data = text.encode() if isinstance(text, str) else text
    words = _WORD.findall(data.lower().replace(b"licence", b"license"))
    return frozenset([*words, *zip(words, words[1:])])


def _template_similarity(terms: frozenset, templates: Sequence[frozenset]) -> float:
    return max(
        (len(template & terms) / len(template) for template in templates), default=0.0
    )


def _generate_training_examples(
    background: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield labelled paragraphs: notices of every class, hard negatives and background text."""

    def embed_in_background(text: str) -> str:
        words = (
            rng.choice(background).split() if background and rng.random() < 0.5 else []
        )
        words = words[: rng.randrange(_BACKGROUND_WORDS)]
        words.insert(rng.randint(0, len(words)), text)
        return " ".join(words)

    def generate_notice(
        names: Sequence[str],
        grant_templates: Sequence[str] = license_texts.GRANT_TEMPLATES,
    ) -> str:
        name = rng.choice(names) + rng.choice(license_texts.VERSIONS)
        notice = rng.choice(grant_templates).format(name)
        return notice.replace("icense", "icence") if rng.random() < 0.1 else notice

    all_names = [name for names in license_texts.NAMES.values() for name in names]
    full_names, notice_words = [
        name for name in all_names if name.endswith(" License")
    ], []
    for _ in range(_EXAMPLES_PER_CLASS):
        for family in FAMILIES:
            names, notice = license_texts.NAMES.get(family), rng.choice(
                _get_templates(family)
            )
            notice = generate_notice(names) if names and rng.random() < 0.6 else notice
            notice_words += [
                word for word in notice.split() if not _LEGAL_TERMS.search(word)
            ]
            # A licence grant takes precedence over the "All rights reserved" that often precedes it.
            copyright_prefix = rng.choice(
                [""] * 3 + ["Copyright (c) ", "Copyright. All rights reserved. "]
            )
            yield embed_in_background(copyright_prefix + notice), family
        yield embed_in_background(
            generate_notice(
                license_texts.UNLISTED_NAMES, license_texts.GRANT_TEMPLATES[1:]
            )
        ), UNKNOWN
        yield embed_in_background(
            rng.choice(license_texts.NON_LICENSE_TEXTS)
        ), NO_LICENSE
        # The words of a licence name should only match when they are adjacent.
        separated_name = " x ".join(rng.choice(full_names).split())
        yield f"{separated_name} x {rng.choice(license_texts.NON_LICENSE_TEXTS)}", NO_LICENSE
    lowercase_words = [word for word in notice_words if word.lower() == word]
    for _ in range(2 * _EXAMPLES_PER_CLASS):
        yield " x ".join(rng.sample(lowercase_words, rng.randrange(40))), NO_LICENSE
    for text in [*background, *[""] * _EXAMPLES_PER_CLASS]:
        yield text, NO_LICENSE


def _split_paragraphs(texts: Texts) -> Spans:
    lines = texts.lines()
    is_wrapped = (lines.ends - lines.starts <= _WRAP_BYTES) & _CONTINUATION_BYTES[
        texts.data[lines.ends - 1]
    ]
    ends_paragraph = ~is_wrapped | (lines.ends == texts.ends[lines.rows])
    return Spans(
        lines.rows[ends_paragraph],
        lines.starts[np.roll(ends_paragraph, 1)],
        lines.ends[ends_paragraph],
    )


def _extract_features(texts: Texts, starts: np.ndarray) -> Features:
    """Return the distinct unigram and bigram hashes of each segment delimited by ``starts``."""
    words = texts.words(ALPHANUMERIC)
    counts = np.diff(np.searchsorted(words.starts, starts), append=len(words.starts))
    segment_ids = np.repeat(np.arange(len(starts)), counts)
    hashes = texts.lowered().hashes(words)
    keys, (bigram_starts, bigram_hashes) = np.repeat(hashes, 2), ngrams(
        hashes, segment_ids, 2
    )
    keys[2 * bigram_starts] = bigram_hashes
    return Features(
        *arrays.distinct_per_row(np.repeat(segment_ids, 2), keys), len(starts)
    )


def _featurize_paragraphs(paragraphs: Sequence[str]) -> Features:
    column = pa.array([text.encode() for text in paragraphs], pa.binary())
    texts = Texts.of(
        pa.record_batch({"doc_id": np.arange(len(column)), "text": column})
    )
    return _extract_features(texts, texts.offsets[:-1])


def _detect_licenses(
    batches: Iterator[pa.RecordBatch], model: LicenseModel
) -> Iterator[pa.RecordBatch]:
    for texts in map(Texts.of, slices(batches)):
        paragraphs = _split_paragraphs(texts)
        probs = model.chances(_extract_features(texts, paragraphs.starts))
        is_notice = probs[:, 0] < 0.5
        rows, starts, ends = (column[is_notice] for column in paragraphs)
        notice_texts = (
            texts.data[start:end].tobytes() for start, end in zip(starts, ends)
        )
        predictions = list(map(model.verdict, notice_texts, probs[is_notice]))
        families, confidences, similarities = (
            zip(*predictions) if predictions else ([], [], [])
        )
        fields = {
            "family": pa.array(families, pa.string()),
            "start": starts - texts.offsets[rows],
            "end": ends - texts.offsets[rows],
            "confidence": pa.array(confidences, pa.float64()),
            "similarity": pa.array(similarities, pa.float64()),
        }
        findings = pa.StructArray.from_arrays(fields.values(), list(fields))
        yield pa.record_batch(
            {
                "doc_id": texts.ids,
                "findings": arrays.to_lists(rows, findings, len(texts)),
            }
        )
