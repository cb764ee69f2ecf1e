"""Sessionize user purchases by arrival time; a late event can merge two sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    hour,
    inline,
    lit,
    minute,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.numbers import total
from tillroll.functions.times import received_date
from tillroll.jobs import job
from tillroll.operators.joins import prefilter_by_keys
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.spans import assign_sessions
from tillroll.schemas import LONG, TEXT, TIME, build_schema
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.tables import RunningTotals
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import await_all, start
from tillroll.workspace import materialize, materialize_with_metric, make_unique_path

SESSION_GAP_MINUTES = 30

SESSION_SCHEMA = build_schema(
    user_id=TEXT, first_at=TIME, last_at=TIME, purchases=LONG, seconds=LONG
)


def get_session_table(spark: SparkSession, out: str) -> RunningTotals:
    """Return the session table, partitioned by end date. Superseded sessions net to zero purchases."""
    log = BatchLog(spark, f"{out}/sessions", SESSION_SCHEMA, to_date("last_at"))
    return RunningTotals(log, "purchases", {"seconds": F.sum})


def start_user_sessions(
    events_df: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that merges each micro-batch with its users' stored sessions."""
    table = get_session_table(events_df.sparkSession, out)

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        spans_df, min_date = materialize_with_metric(
            _aggregate_by_time_bucket(batch_df), "bursts", F.min(to_date("first_at"))
        )
        if min_date and table.log.is_begun():
            recent_df = table.read_from(str(min_date - timedelta(days=1)))
            stored_df = prefilter_by_keys(recent_df, spans_df, ["user_id"]).withColumn(
                "stored", lit(True)
            )
            spans_df = spans_df.unionByName(materialize(stored_df, "open-sessions"))
        table.add(batch_id, _compute_session_deltas(spans_df))

    user_events_df = events_df.where(col("user_id").isNotNull()).select(
        "user_id", "received_at", "duration"
    )
    return start(user_events_df, "sessions", out, merge_batch, every)


def _aggregate_by_time_bucket(events_df: DataFrame) -> DataFrame:
    """Aggregate events by user and time bucket.

    Each bucket is as wide as the session gap, so its events always belong to the same session.
    """
    minute_of_day = hour("received_at") * 60 + minute("received_at")
    return (
        events_df.groupBy(
            "user_id", received_date(), floor(minute_of_day / SESSION_GAP_MINUTES)
        )
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("purchases"),
            total("duration").alias("seconds"),
        )
        .select(*SESSION_SCHEMA.names, lit(False).alias("stored"))
    )


def _compute_session_deltas(spans_df: DataFrame) -> DataFrame:
    """Return deltas that add each span to its merged session and retract the stored sessions."""

    def build_delta(start_col: str, end_col: str, sign: Column) -> Column:
        signed_amounts = [
            (sign * col(name)).alias(name) for name in ("purchases", "seconds")
        ]
        bounds = col(start_col).alias("first_at"), col(end_col).alias("last_at")
        return struct(*bounds, *signed_amounts)

    session_gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    retraction_sign = -col("stored").cast("int")
    deltas = [
        build_delta("session_start", "session_end", lit(1)),
        build_delta("first_at", "last_at", retraction_sign),
    ]
    session_end = F.max("last_at").over(Window.partitionBy("user_id", "session_start"))
    # A user has at most one new span and one stored session per time bucket, so groups are
    # small enough to process without splitting.
    user_groups = OrderedGroups(spans_df, ["user_id"], ["first_at", "stored"])
    return (
        assign_sessions(user_groups, "last_at", session_gap)
        .withColumn("session_end", session_end)
        .select("user_id", inline(array(*deltas)))
        .groupBy("user_id", "first_at", "last_at")
        .agg(F.sum("purchases").alias("purchases"), F.sum("seconds").alias("seconds"))
        .where(col("purchases") != 0)
    )


@job
def stream_user_sessions(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream usage events into the session table and return all sessions, including open ones."""
    out = out or make_unique_path(spark, "sessions")
    await_all(
        start_user_sessions(stream_table(spark, tables_dir, "usage_events"), out, every)
    )
    return get_session_table(spark, out).read()
