"""Last-write-wins deduplication and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from tillroll.operators.joins import null_safe_join

SIGN = "sign"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], sequence: Column | str, **measures: Column
) -> DataFrame:
    """Return the row with the highest ``sequence`` per key, plus any per-key ``measures``.

    Null keys are grouped together, and a null sequence sorts as oldest. This is an aggregation,
    so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(sequence)).alias("_winner"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return latest.select(*keys, "_winner.*", *measures).select(*rows.columns, *measures)


def filter_from_first_match(
    rows: DataFrame, wanted: Column, sequence: str
) -> DataFrame:
    """Keep rows at or after the lowest ``sequence`` that matches ``wanted``.

    This retains every row that could supersede a match. The lower bound is pushed down to the
    scan, so earlier history is neither read nor shuffled.
    """
    min_sequence = rows.where(wanted).agg(F.min(sequence)).first()[0]
    return rows.where(col(sequence) >= lit(min_sequence))


def version_changes(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Return the upsert changelog: new versions with ``sign`` 1 and superseded rows with -1.

    Both inputs must have at most one row per key. Incoming rows that are not newer are ignored.
    """
    row = struct(*incoming.columns)
    joined = null_safe_join(
        incoming.select(*keys, row.withField(SIGN, lit(1)).alias("new")),
        current.select(*keys, row.withField(SIGN, lit(-1)).alias("old")),
        keys,
        "left",
    )
    new, old = col("new"), col("old")
    changes = when(old.isNull(), array(new)).otherwise(array(new, old))
    return joined.where(old.isNull() | (new[sequence] > old[sequence])).select(
        inline(changes)
    )
