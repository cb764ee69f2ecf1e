"""Ranking and top-k operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc_nulls_last, row_number

from tillroll.operators.joins import join_aggregate


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], measure: str, rank_col: str
) -> DataFrame:
    """Dense-rank the distinct values of ``measure`` in each group, in descending order.

    Counts that sum to n have at most sqrt(2n) distinct values, regardless of group size.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc_nulls_last(measure))
    distinct_values = df.select(*group_cols, measure).distinct()
    return distinct_values.withColumn(rank_col, dense_rank().over(window))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the rows with each group's ``k`` highest distinct values, adding their dense rank.

    Ties are kept and nulls rank last. Only distinct values are ranked, and each task emits just
    its top ``k`` per group, so any number of tied rows stays distributed across the cluster.
    ``df`` is read twice.
    """
    top_values = rank_distinct_values(df, group_cols, measure, rank_col).where(
        col(rank_col) <= k
    )
    return join_aggregate(df, top_values, [*group_cols, measure])


def first_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. ``order`` must have no ties.

    Spark limits each group to ``k`` rows per task before the shuffle.
    """
    row_num = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_num).where(col(rank_col) <= k)
