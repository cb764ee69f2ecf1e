"""List and reconcile report periods, and measure their processing lag and completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from tillroll.functions.numbers import percent_of, total
from tillroll.functions.times import (
    SECONDS_PER_DAY,
    month_of,
    real_date,
    parse_month,
    received_date,
    report_date,
    report_month,
    timestamp_from_epoch,
    utc_seconds,
)
from tillroll.jobs import job
from tillroll.operators.joins import join_aggregate
from tillroll.operators.ordered import OrderedGroups, running_sum
from tillroll.sources.dimensions import read_feed
from tillroll.workspace import materialize


def periods(events: DataFrame) -> DataFrame:
    """Return every day and month that has a report to publish, including malformed periods."""
    period_stats = events.groupBy(
        report_date().alias("day"), report_month().alias("month")
    ).agg(
        count("*").alias("purchases"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    period_start = when(col("kind") == "day", real_date("period")).otherwise(
        parse_month("period")
    )
    return (
        period_stats.unpivot(
            ["purchases", "first", "last"], ["day", "month"], "kind", "period"
        )
        .where(col("period").isNotNull())
        .groupBy("kind", "period")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.min("first").alias("first_received_at"),
            F.max("last").alias("last_received_at"),
        )
        .withColumn("well_formed", period_start.isNotNull())
    )


def reconcile_months(events: DataFrame) -> DataFrame:
    """Aggregate events by local month, UTC month and processing month."""
    utc_date = timestamp_from_epoch(utc_seconds("event_time")).cast("date")
    return events.groupBy(
        month_of("event_time").alias("local_month"),
        month_of(utc_date.cast("string")).alias("utc_month"),
        month_of("process_time").alias("process_month"),
    ).agg(count("*").alias("purchases"), total("duration").alias("seconds"))


def processing_lag(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of event-to-processing lag in seconds, per processing date.

    Percentiles come from a cumulative histogram, so no task has to hold all of a day's lags.
    """
    lag, row_count = col("lag"), col("count")
    lag_seconds = (utc_seconds("process_time") - utc_seconds("event_time")).alias("lag")
    histogram = materialize(events.groupBy(report_date(), lag_seconds).count(), "lags")
    histogram = histogram.where(lag.isNotNull())
    daily_totals = histogram.groupBy("report_date").agg(
        F.sum(row_count).alias("purchases")
    )
    cumulative = OrderedGroups.of(histogram, ["report_date"], ["lag"]).with_columns(
        so_far=running_sum(row_count)
    )
    percentile_reached = {
        p: col("so_far") * 100 >= col("purchases") * p for p in percentiles
    }
    return (
        join_aggregate(cumulative.rows, daily_totals, ["report_date"], like=histogram)
        .groupBy("report_date", "purchases")
        .agg(
            *[
                F.min(when(cond, lag)).alias(f"lag_p{p}")
                for p, cond in percentile_reached.items()
            ],
            F.max(lag).alias("lag_max"),
            total(when(lag < 0, row_count)).alias("early"),
            total(when(lag > SECONDS_PER_DAY, row_count)).alias("over_a_day"),
        )
    )


def daily_completeness(
    events: DataFrame, wait_days: Sequence[int] = (0, 1, 3, 7)
) -> DataFrame:
    """Compute the percentage of each valid date's rows received within ``wait_days`` of its end."""
    arrivals = events.groupBy(report_date(), received_date()).count()
    days_late = datediff("received_date", "report_date")
    received_counts = {
        days: total(when(days_late <= days, col("count"))) for days in wait_days
    }
    purchases = F.sum("count")
    return (
        arrivals.withColumn("report_date", real_date("report_date"))
        .groupBy("report_date")
        .agg(
            purchases.alias("purchases"),
            *[
                percent_of(n, purchases).alias(f"percent_after_{d}d")
                for d, n in received_counts.items()
            ],
            F.max(days_late).alias("days_to_complete"),
        )
        .where(col("days_to_complete").isNotNull())
    )


@job
def report_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List report days and months with their row counts and freshness, for planning runs."""
    return periods(read_feed(spark, tables_dir))


@job
def period_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile daily and monthly reports by grouping events by local, UTC and processing month."""
    return reconcile_months(read_feed(spark, tables_dir))


@job
def processing_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report event processing lag for each day."""
    return processing_lag(read_feed(spark, tables_dir))


@job
def report_day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each daily report's completeness at day end and days later, to schedule reruns."""
    return daily_completeness(read_feed(spark, tables_dir))
