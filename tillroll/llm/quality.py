"""Document classifiers trained by co-training (Blum and Mitchell, 1998).

A document has two views, text and metadata, each with its own logistic regression. In every round
both views score the corpus, and each passes the other a sample of its high-confidence predictions
on unlabelled documents, unless the other confidently disagrees. These pseudo-labels last one round,
so early errors can be corrected. Each view is calibrated on held-out labels, so a weak view is
rarely confident and contributes little to the combined score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    lit,
    log2,
    nullif,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm import arrays
from tillroll.llm.corpus import (
    document_bytes,
    labelled_sample,
    deterministic_uniform,
    read_corpus,
)
from tillroll.llm.learning import Features, LogisticModel, minimize, sigmoid
from tillroll.llm.style import compute_style_features
from tillroll.llm.texts import ALPHANUMERIC, Spans, Texts, slices
from tillroll.workspace import materialize, materialize_with_cleanup

MAX_LABELLED = 10_000
CO_TRAINING_ROUNDS = 3
PSEUDO_LABELS = 250
MIN_CONFIDENCE = 0.95

_VIEWS = ("content", "metadata")
_CALIBRATION_SHARE = 0.25
_STEM_BYTES = 5
_STYLE_LEVELS = np.array(
    [0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.75, 0.9]
)


def score_with_co_training(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata: Sequence[str] = ("source", "lang"),
    max_labelled: int = MAX_LABELLED,
    rounds: int = CO_TRAINING_ROUNDS,
    pseudo_labels: int = PSEUDO_LABELS,
) -> DataFrame:
    """Return the positive-class probability for each ``doc_id`` and target.

    ``targets`` names the 0/1 columns of ``labels``. The output has the combined ``<target>_score``
    and the per-view ``<target>_content`` and ``<target>_metadata``. The metadata view uses the
    ``metadata`` columns and the text size.

    Training uses at most ``max_labelled`` labelled documents. Each of the ``rounds`` samples about
    ``pseudo_labels`` unlabelled documents per target, view and class. Null or conflicting labels
    are ignored, and with no labels every score is 0.5. Null text is treated as empty and null
    metadata as a regular value. Rows with a null id are dropped, and the rest deduplicated by id.
    """
    docs = document_bytes(
        docs.withColumn("metadata", _metadata_keys(metadata)), "metadata"
    )

    def train_and_score() -> DataFrame:
        features = docs.mapInArrow(
            _extract_features, "doc_id long, content binary, metadata binary"
        )
        features = materialize(features, "features")
        sample = labelled_sample(labels, list(targets), max_labelled)
        is_holdout = (
            deterministic_uniform("doc_id", lit(1)) < _CALIBRATION_SHARE
        ).alias("calibrates")
        labelled = features.join(sample, "doc_id").select("*", is_holdout).toArrow()
        labelled = labelled.sort_by("doc_id")
        unlabelled = features.join(sample, "doc_id", "left_anti")
        models = {target: _Classifier.fit(target, labelled) for target in targets}
        for round_index in range(rounds):
            pseudo_labelled = _sample_pseudo_labels(
                unlabelled, models, pseudo_labels, round_index
            )
            models = {
                target: _Classifier.fit(target, labelled, pseudo_labelled)
                for target in targets
            }
        return _score_documents(features, models)

    return materialize_with_cleanup(docs.sparkSession, "scores", train_and_score)


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``quality`` and ``toxic`` with :func:`score_with_co_training` and add filter flags.

    A document is ``kept`` if it ``is_good`` and not ``is_toxic``. A score of exactly 0.5 passes.
    """
    is_good = col("quality_score") >= 0.5
    is_toxic = col("toxic_score") > 0.5
    scores = score_with_co_training(docs, labels, ("quality", "toxic"))
    return scores.withColumns(
        {"is_good": is_good, "is_toxic": is_toxic, "kept": is_good & ~is_toxic}
    )


def quality_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the scores and filter flags for every document."""
    labels = read_corpus(spark, tables_dir, "labels")
    return classify_quality(read_corpus(spark, tables_dir), labels)


@dataclass(frozen=True)
class _View:
    """A binary classifier calibrated with Platt scaling."""

    model: LogisticModel
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, features: Features, labels: np.ndarray, is_holdout: np.ndarray
    ) -> "_View":
        x_train = features.of_rows(~is_holdout)
        y_true = labels[~is_holdout]
        model = LogisticModel.fit(
            x_train, y_true, 2, _select_significant_features(x_train, y_true), l2=0.3
        )
        margins = _margins(model, features.of_rows(is_holdout))
        y_true = labels[is_holdout]
        n_pos = y_true.sum()
        identity_params = np.array([1.0, 0.0])
        y_smoothed = np.where(
            y_true, (n_pos + 1) / (n_pos + 2), 1 / (len(y_true) - n_pos + 2)
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = params[0] * margins + params[1]
            errors = sigmoid(log_odds) - y_smoothed
            delta = params - identity_params
            loss = (
                np.sum(np.logaddexp(0, log_odds) - y_smoothed * log_odds)
                + delta @ delta / 2
            )
            return loss, np.array([errors @ margins, errors.sum()]) + delta

        return cls(model, minimize(objective, identity_params))

    def log_odds(self, features: Features) -> np.ndarray:
        return (
            self.calibration[0] * _margins(self.model, features) + self.calibration[1]
        )


@dataclass(frozen=True)
class _Classifier:
    views: dict[str, _View]
    prior: float

    @classmethod
    def fit(
        cls, target: str, labelled: pa.Table, *pseudo_labelled: pa.Table
    ) -> "_Classifier":
        """Train each view on the ground-truth labels and the other view's pseudo-labels."""
        ground_truth = labelled.select([*_VIEWS, target, "calibrates"]).drop_null()
        ground_truth, views = ground_truth.rename_columns({target: "label"}), {}
        for view, teacher in zip(_VIEWS, reversed(_VIEWS)):
            teacher_tables = [
                table.filter(pc.field("by") == f"{target}_{teacher}")
                for table in pseudo_labelled
            ]
            parts = [
                table.select([view, "label", "calibrates"])
                for table in (ground_truth, *teacher_tables)
            ]
            examples = pa.concat_tables(parts, promote_options="permissive")
            if view == "content":
                # Deduplicate so that identical texts count as one training example.
                codes = (
                    arrays.whole(examples[view]).dictionary_encode().indices.to_numpy()
                )
                examples = examples.take(np.unique(codes, return_index=True)[1])
            columns = (examples[name].to_numpy() for name in ("label", "calibrates"))
            views[view] = _View.fit(_unpack_features(examples[view]), *columns)
        n_pos = ground_truth["label"].to_numpy().sum()
        return cls(views, math.log((n_pos + 1) / (len(ground_truth) - n_pos + 1)))

    def chances(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return per-view probabilities and a joint ``score`` assuming conditional independence."""
        view_log_odds = {
            name: view.log_odds(_unpack_features(batch[name]))
            for name, view in self.views.items()
        }
        log_odds = {"score": sum(view_log_odds.values()) - self.prior, **view_log_odds}
        return {name: sigmoid(values) for name, values in log_odds.items()}


def _margins(model: LogisticModel, features: Features) -> np.ndarray:
    return np.diff(model.scores(features))[:, 0]


def _select_significant_features(features: Features, labels: np.ndarray) -> np.ndarray:
    """Select the keys associated with a class by a G-test, corrected for multiple comparisons."""
    keys, key_counts = np.unique(features.keys, return_counts=True)
    pos_keys, counts = np.unique(
        features.keys[labels[features.rows] == 1], return_counts=True
    )
    pos_counts = np.zeros(len(keys))
    n_pos = labels.sum()
    total = len(labels)
    pos_counts[np.searchsorted(keys, pos_keys)] = counts

    def entropy_terms(*cells: np.ndarray) -> np.ndarray:
        return sum(cell * np.log(np.maximum(cell, 1)) for cell in cells)

    neg_counts = key_counts - pos_counts
    joint = entropy_terms(
        pos_counts, neg_counts, n_pos - pos_counts, total - n_pos - neg_counts
    )
    marginal = entropy_terms(
        key_counts, total - key_counts, n_pos, total - n_pos
    ) - entropy_terms(total)
    return keys[joint - marginal > math.log(1 + len(keys))]


def _score_documents(features: DataFrame, models: dict[str, _Classifier]) -> DataFrame:
    fields = [
        f"{target}_{suffix} double"
        for target in models
        for suffix in ("score", *_VIEWS)
    ]
    return features.mapInArrow(
        partial(_score_batches, models=models), ", ".join(["doc_id long", *fields])
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], models: dict[str, _Classifier]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, column="content"):
        columns = {"doc_id": batch["doc_id"]}
        for target, model in models.items():
            columns |= {
                f"{target}_{suffix}": probs
                for suffix, probs in model.chances(batch).items()
            }
        yield pa.record_batch(columns)


def _sample_pseudo_labels(
    unlabelled: DataFrame, models: dict[str, _Classifier], sample_size: int, seed: int
) -> pa.Table:
    """Sample about ``sample_size`` confident predictions per target view (``by``) and ``label``."""

    def get_confident_label(target: str, view: str) -> Column:
        prob = col(f"{target}_{view}")
        return when(prob >= MIN_CONFIDENCE, 1).when(prob <= 1 - MIN_CONFIDENCE, 0)

    non_conflicting_labels = [
        nullif(
            get_confident_label(target, view), 1 - get_confident_label(target, other)
        ).alias(f"{target}_{view}")
        for target in models
        for view, other in zip(_VIEWS, reversed(_VIEWS))
    ]
    predictions = _score_documents(unlabelled, models).select(
        "doc_id", *non_conflicting_labels
    )
    candidates = materialize(
        predictions.unpivot("doc_id", None, "by", "label").dropna(), "sure"
    )
    sample = candidates.join(
        broadcast(candidates.groupBy("by", "label").count()), ["by", "label"]
    ).where(
        deterministic_uniform("doc_id", "by", lit(seed)) * col("count") < sample_size
    )
    examples = unlabelled.join(broadcast(sample), "doc_id").withColumn(
        "calibrates", lit(False)
    )
    return examples.toArrow().sort_by("doc_id")


def _metadata_keys(columns: Sequence[str]) -> Column:
    size_bucket = floor(log2(1 + zeroifnull(octet_length("text"))))
    values = [size_bucket, *map(col, columns)]
    feature_hashes = [xxhash64(lit(index), value) for index, value in enumerate(values)]
    return array(*feature_hashes, xxhash64(lit(-1), *columns))


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack both views as 32-bit keys. Content covers words, recurring stems and style levels."""
    for batch in slices(batches):
        texts = Texts.of(batch)
        words = texts.words(ALPHANUMERIC)
        lowercased = texts.lowered()
        stem_rows, stem_keys = _recurring_stems(lowercased, words)
        levels = (
            compute_style_features(texts, texts.offsets[:-1])[:, :, None]
            >= _STYLE_LEVELS
        )
        level_rows, level_keys = np.nonzero(levels.reshape(len(texts), -1))
        rows = np.concatenate([words.rows, stem_rows, level_rows])
        keys = np.concatenate(
            [lowercased.hashes(words), stem_keys, arrays.mix64(level_keys)]
        )
        order = np.argsort(rows, kind="stable")
        views = {
            "content": arrays.distinct_per_row(
                rows[order], keys[order].astype(np.uint32)
            ),
            "metadata": arrays.from_lists(batch["metadata"]),
        }
        columns = {"doc_id": texts.ids}
        for name, (rows, keys) in views.items():
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            columns[name] = arrays.to_binary(keys.astype(np.uint32), offsets)
        yield pa.record_batch(columns)


def _recurring_stems(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit key of each prefix shared by two or more words in a text.

    This distinguishes a topic from a one-off mention, even if each word form is too rare to learn.
    """
    stems = words._replace(ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    pairs = words.rows.astype(np.uint64) << 32 | texts.hashes(stems) >> 32
    pairs, counts = np.unique(pairs, return_counts=True)
    recurring = pairs[counts > 1]
    return (recurring >> 32).astype(np.int64), recurring & 0xFFFFFFFF


def _unpack_features(column: pa.Array | pa.ChunkedArray) -> Features:
    data, offsets = arrays.from_binary(column)
    rows = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets) // 4)
    return Features(rows, data.view(np.uint32), len(column))
