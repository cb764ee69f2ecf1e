"""Equi-joins for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tillroll.operators.sizing import fits_broadcast, materialize_if_large
from tillroll.operators.skew import SALT, Salting

MAX_BROADCAST_HASHES = 4_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics.

    Only the left key columns are kept, so ``how`` must be an inner join or any kind of left join.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Null-safe join possibly skewed ``rows`` to a lookup table with one or a few rows per key.

    The table is broadcast if it is small enough. Otherwise hot keys are salted. They are detected
    in ``rows`` or, if given, in ``like``: a cheaper DataFrame with a similar key distribution.
    """
    if fits_broadcast(table):
        return null_safe_join(rows, broadcast(table), keys, how)
    return shuffled_lookup(rows, table, keys, like, how)


def shuffled_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Run a :func:`lookup` as a sort-merge join, broadcasting neither side.

    Spark estimates table size from file size, and millions of repetitive rows can compress to a
    few megabytes.
    """
    salting = Salting.measure(rows if like is None else like, keys)
    replicated = salting.replicate(table).hint("merge")
    return null_safe_join(
        salting.spread(rows), replicated, salting.join_keys, how
    ).drop(SALT)


def join_aggregate(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner :func:`lookup` on an aggregate, materializing it if needed to get its size."""
    return lookup(rows, materialize_if_large(summary, "summary"), keys, like, "inner")


def prefilter_by_keys(
    stored: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``stored`` to the keys in ``wanted``, with rare false positives from hash collisions.

    When ``wanted`` is small enough, its key hashes are broadcast so that a large ``stored`` table
    is scanned without a shuffle.
    """
    hashes = wanted.select(xxhash64(*keys).alias("_wanted"))
    can_broadcast = wanted.count() <= MAX_BROADCAST_HASHES
    hashes = broadcast(hashes) if can_broadcast else hashes.distinct()
    return stored.join(hashes, xxhash64(*keys) == col("_wanted"), "left_semi")
