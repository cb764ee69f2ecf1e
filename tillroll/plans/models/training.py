"""Shared utilities for model training."""

from contextlib import AbstractContextManager
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from tillroll.operators.sizing import partitions_for_rows
from tillroll.workspace import cached

# By default, predictive models train on data received before this date.
DEFAULT_CUTOFF = date(2024, 3, 1)
SEED = 1


def cached_training_set(
    examples: DataFrame, key: str, source_row_count: int
) -> AbstractContextManager[DataFrame]:
    """Cache the examples, partitioned and sorted by ``key`` so that training is reproducible.

    ``source_row_count`` is the number of rows the examples were derived from.
    """
    num_partitions = partitions_for_rows(examples.sparkSession, source_row_count)
    return cached(examples.repartition(num_partitions, key).sortWithinPartitions(key))


def build_kmeans(k: int, prediction_col: str, **params) -> KMeans:
    """Build a k-means estimator on ``features`` that writes cluster ids to ``prediction_col``."""
    # The block solver fails when there are fewer distinct points than clusters.
    return KMeans(k=k, predictionCol=prediction_col, solver="row", seed=SEED, **params)
