"""Splitting and sessionization of time spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tillroll.functions import ColumnOrName
from tillroll.operators.ordered import OrderedGroups, max_before, running_max


def split_spans(
    spans: DataFrame, start_col: str, length_col: str, bucket_size: int
) -> DataFrame:
    """Split each span at multiples of ``bucket_size``, adding ``piece_start`` and ``piece_end``.

    Lengths must be positive and ends are exclusive. Spans with a null start are dropped.
    """
    start = col(start_col)
    end = col(start_col) + col(length_col)
    boundaries = sequence(
        start - pmod(start, bucket_size), end - 1, lit(bucket_size).cast("bigint")
    )
    boundary = col("_boundary")
    return (
        spans.withColumn("_boundary", explode(boundaries))
        .withColumn("piece_start", greatest(start, boundary))
        .withColumn("piece_end", least(end, boundary + bucket_size))
        .drop("_boundary")
    )


def assign_sessions(spans: OrderedGroups, end: ColumnOrName, gap: Column) -> DataFrame:
    """Add ``session_start``, the start of the session that each span belongs to.

    ``spans`` must be ordered by start time. A span begins a new session if it starts more than
    ``gap`` after the latest end of the preceding spans in its group.
    """
    start = col(spans.order[0])
    max_previous_end = col("_reach")
    is_new_session = max_previous_end.isNull() | (start > max_previous_end + gap)
    return (
        spans.with_columns(_reach=max_before(end))
        .with_columns(session_start=running_max(when(is_new_session, start)))
        .rows.drop("_reach")
    )
