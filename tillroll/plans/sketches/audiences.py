"""Approximate distinct user counts from HyperLogLog sketches that can be stored and merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from tillroll.functions.times import received_date, report_month
from tillroll.jobs import job
from tillroll.operators.ordered import OrderedGroups, row_number
from tillroll.schemas import BYTES, LONG, TEXT, build_schema
from tillroll.sinks.periods import PeriodReport
from tillroll.sources.dimensions import read_catalog, read_feed
from tillroll.workspace import materialize, make_unique_path

# 2^13 registers give a standard error of about 1.2% and use at most 8 KB.
REGISTER_BITS = 13

AUDIENCES = PeriodReport(
    "audiences",
    "report_month",
    build_schema(resourceId=TEXT, purchases=LONG, users=BYTES),
)


def _user_sketch() -> Column:
    # Hash first because the sketch ignores empty strings, which are valid user IDs.
    return hll_sketch_agg(xxhash64("user_id"), REGISTER_BITS).alias("users")


def _estimate_distinct_users(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def monthly_sketches(events: DataFrame) -> DataFrame:
    """Count purchases and build a user sketch for each month and resource."""
    valid_events = events.dropna(subset=["resource_id", "user_id", "event_time"])
    grouped = valid_events.groupBy(report_month(), "resource_id")
    return grouped.agg(count("*").alias("purchases"), _user_sketch())


def audiences(sketches: DataFrame) -> DataFrame:
    """Estimate each resource's distinct users per month and overall (null ``report_month``)."""
    grouping_sets = [("resource_id", "report_month"), ("resource_id",)]
    return sketches.groupingSets(grouping_sets, "resource_id", "report_month").agg(
        F.sum("purchases").alias("purchases"),
        _estimate_distinct_users("users").alias("audience"),
    )


def active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate each country's distinct users over rolling windows ending on its active days."""
    valid_events = events.where(col("user_id").isNotNull())
    daily_sketches = valid_events.groupBy(received_date(), "country_code").agg(
        _user_sketch()
    )
    day_offset = col("age")
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(
            date_add("received_date", day_offset).alias("activity_date"), "country_code"
        )
        .agg(
            F.min(day_offset).alias("idle_days"),
            *[
                _estimate_distinct_users(when(day_offset < n, col("users"))).alias(
                    f"users_{n}d"
                )
                for n in window_days
            ],
        )
        .where(col("idle_days") == 0)
        .drop("idle_days")
    )


def category_overlap(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of categories.

    Each row is computed from two sketches paired by row number, avoiding a user-level self-join.
    """
    valid_events = events.dropna(subset=["resource_id", "user_id"])
    category_sketches = (
        valid_events.groupBy("resource_id")
        .agg(_user_sketch())
        .join(catalog.where(col("category_id").isNotNull()), "resource_id")
        .groupBy("category_id")
        .agg(hll_union_agg("users").alias("users"))
    )
    ordered_sketches = OrderedGroups.of(
        materialize(category_sketches, "category-users"), [], ["category_id"]
    )
    numbered = ordered_sketches.with_columns(number=row_number()).rows
    preceding_row_number = explode(sequence(lit(0), col("number") - 1))
    pairs = (
        numbered.toDF("category_b", "b", "number")
        .withColumn("number", preceding_row_number)
        .join(numbered.toDF("category_a", "a", "number"), "number")
    )
    union_size = col("either_users")
    intersection_size = hll_sketch_estimate("a") + hll_sketch_estimate("b") - union_size
    return pairs.withColumn(
        "either_users", hll_sketch_estimate(hll_union("a", "b"))
    ).select(
        "category_a",
        "category_b",
        union_size,
        greatest(lit(0), least(intersection_size, union_size)).alias("both_users"),
    )


@job
def approx_resource_audience(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Store a sketch per resource and month, then estimate audiences from all stored sketches."""
    out = out or make_unique_path(spark, "sketches")
    AUDIENCES.publish(monthly_sketches(read_feed(spark, tables_dir)), out)
    return audiences(AUDIENCES.read(spark, out))


@job
def approx_rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each country and day."""
    return active_users(read_feed(spark, tables_dir))


@job
def approx_category_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many users each pair of categories has in common."""
    return category_overlap(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir)
    )
