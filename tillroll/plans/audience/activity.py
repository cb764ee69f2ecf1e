"""User sessionization and cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import percent_of
from tillroll.functions.times import (
    is_valid_duration,
    received_date,
    timestamp_from_epoch,
    utc_seconds,
)
from tillroll.jobs import job
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.spans import assign_sessions
from tillroll.sources.dimensions import read_feed
from tillroll.workspace import materialize

IDLE_SECONDS = 1_800


def sessionize_events(events: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Group each user's events into sessions, splitting on gaps longer than ``idle_seconds``.

    Null or invalid durations are treated as zero.
    """
    duration = when(is_valid_duration("duration"), col("duration")).otherwise(0)
    user_events = events.where(col("user_id").isNotNull()).withColumn(
        "start", utc_seconds("event_time")
    )
    spans = user_events.groupBy("user_id", "start", "resource_id").agg(
        count("*").alias("purchases"),
        F.sum(duration).alias("seconds"),
        F.max(col("start") + duration).alias("end"),
    )
    valid_spans = spans.where(col("end").isNotNull())
    by_user = OrderedGroups.of(
        valid_spans, ["user_id"], ["start", "resource_id"], like=user_events
    )
    return (
        assign_sessions(by_user, "end", lit(idle_seconds))
        .groupBy(
            "user_id", timestamp_from_epoch("session_start").alias("session_start")
        )
        .agg(
            timestamp_from_epoch(F.max("end")).alias("session_end"),
            F.sum("purchases").alias("purchases"),
            count_distinct("resource_id").alias("resource_count"),
            F.sum("seconds").alias("seconds"),
        )
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention by first-seen cohort, including weeks with no active users."""
    # The collected set stays small: at most one entry per calendar week for each user.
    user_weeks = (
        events.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(collect_set(trunc(received_date(), "week")).alias("weeks"))
    )
    active_counts = (
        user_weeks.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("users"))
    )
    active_counts = materialize(active_counts, "cohort-weeks")
    cohorts = active_counts.where(col("week") == col("cohort_week")).select(
        "cohort_week",
        col("users").alias("cohort_users"),
        active_counts.select(F.max("week")).scalar().alias("last_week"),
    )
    weeks = sequence("cohort_week", "last_week", expr("INTERVAL 7 DAYS"))
    return (
        cohorts.select("*", posexplode(weeks).alias("weeks_later", "week"))
        .join(active_counts, ["cohort_week", "week"], "left")
        .withColumn("active_users", zeroifnull("users"))
        .select("cohort_week", "weeks_later", "cohort_users", "active_users")
        .withColumn("retention_percent", percent_of("active_users", "cohort_users"))
    )


@job
def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build user sessions with a 30-minute inactivity timeout."""
    return sessionize_events(read_feed(spark, tables_dir))


@job
def user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return weekly_retention(read_feed(spark, tables_dir))
