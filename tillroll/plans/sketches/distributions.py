"""Approximate quantiles and heavy hitters, each computed in one pass with a sketch per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from tillroll.functions.times import report_month
from tillroll.jobs import job
from tillroll.operators.joins import lookup
from tillroll.sources.dimensions import read_catalog, read_feed

PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def duration_quantiles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of duration per month and category."""
    valid_events = events.where(col("event_time").isNotNull() & (col("duration") >= 0))
    durations = valid_events.select(report_month(), "resource_id", "duration")
    quantiles = percentile_approx(
        "duration", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        lookup(
            durations,
            catalog.select("resource_id", "category_id"),
            ["resource_id"],
            like=events,
        )
        .groupBy("report_month", "category_id")
        .agg(
            count("*").alias("uses"),
            F.max("duration").alias("longest"),
            *[quantiles[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)],
        )
    )


def find_heavy_hitters(events: DataFrame, k: int = 100) -> DataFrame:
    """Find all resources with at least a ``1 / k`` share of a month's purchases.

    The sketch has enough counters to bound each count's error to a quarter of that share, so the
    threshold is set at three quarters of it. Resources below half that share are never returned.
    """
    sales = events.dropna(subset=["event_time", "resource_id"])
    top_resources = call_function(
        "approx_top_k", col("resource_id"), lit(2 * k), lit(20 * k)
    )
    return (
        sales.groupBy(report_month())
        .agg(count("*").alias("month_purchases"), top_resources.alias("leaders"))
        .select("*", inline("leaders").alias("resource_id", "estimated_purchases"))
        .where(col("estimated_purchases") * k >= 0.75 * col("month_purchases"))
        .select("report_month", "resource_id", "month_purchases", "estimated_purchases")
    )


@job
def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of duration per month and category."""
    return duration_quantiles(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir)
    )


@job
def approx_heavy_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate which resources account for at least 1% of a month's purchases."""
    return find_heavy_hitters(read_feed(spark, tables_dir))
