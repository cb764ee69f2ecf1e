"""Day-over-day changes in resource rankings, ranking streaks and sales spikes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    equal_null,
    explode,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import safe_divide, total
from tillroll.functions.times import real_date
from tillroll.jobs import job
from tillroll.operators.joins import join_aggregate
from tillroll.operators.sizing import materialize_if_large
from tillroll.plans.charts.daily_job import TOP_TEN
from tillroll.plans.charts.top_sellers import rank_by_calendar_date, calendar_sales
from tillroll.schemas import INT, TEXT, build_schema
from tillroll.sources.dimensions import get_current_events, read_catalog, read_feed
from tillroll.workspace import materialize, make_unique_path

POSITION_ARCHIVE = replace(
    TOP_TEN,
    folder="positions",
    schema=build_schema(position=INT, categoryId=TEXT, resourceId=TEXT),
)


def daily_rank_changes(rankings: DataFrame) -> DataFrame:
    """Label each entry as new, out, up, down or same relative to the previous calendar day."""
    today = rankings.select("report_date", "category_id", "resource_id", "position")
    yesterday = today.withColumn("report_date", date_add("report_date", 1))
    yesterday = yesterday.withColumnRenamed("position", "previous_position")
    position = col("position")
    previous = col("previous_position")
    movement = (
        when(previous.isNull(), "new")
        .when(position.isNull(), "out")
        .when(position < previous, "up")
        .when(position > previous, "down")
        .otherwise("same")
    )
    changes = (
        today.unionByName(yesterday, allowMissingColumns=True)
        .groupBy("report_date", "category_id", "resource_id")
        .agg(
            F.max(position).alias("position"),
            F.max(previous).alias("previous_position"),
        )
        .withColumn("movement", movement)
    )
    return join_aggregate(
        changes, rankings.select("report_date").distinct(), ["report_date"], rankings
    )


def rank_changes_after_dedup(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return entries whose rank changes when events are deduplicated to their latest version."""
    deduped = rank_by_calendar_date(
        get_current_events(feed, "process_time", "resource_id"), catalog
    )
    deduped = deduped.withColumnRenamed("position", "position_counted_once")
    position_columns = ["position", "position_counted_once"]
    return (
        rank_by_calendar_date(feed, catalog)
        .unionByName(deduped, allowMissingColumns=True)
        .groupBy("report_date", "category_id", "resource_id")
        .agg(*[F.max(name).alias(name) for name in position_columns])
        .where(~equal_null(*position_columns))
    )


def find_ranking_streaks(archive: DataFrame) -> DataFrame:
    """Find each resource's streaks of consecutive calendar days in the published rankings."""
    day = col("day")
    with_date = archive.withColumn("day", real_date("report_date"))
    entries = with_date.dropna(subset=["day", "resource_id"])
    # Gaps and islands: a resource has at most one entry per day, so the date minus the row
    # number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("resource_id").orderBy(day))
    return (
        entries.withColumn("run", date_sub(day, row_number))
        .groupBy("resource_id", "category_id", "run")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            count("*").cast("int").alias("days"),
            F.min("position").alias("best_position"),
            count_if(col("position") == 1).cast("int").alias("days_at_top"),
        )
        .drop("run")
    )


def detect_sales_spikes(
    events: DataFrame,
    lookback_days: int = 28,
    min_purchases: int = 10,
    min_lift: int = 5,
) -> DataFrame:
    """Find days when a resource's purchase share is at least ``min_lift`` times its prior share."""
    sales = materialize_if_large(calendar_sales(events), "sales")
    day = unix_date("report_date")
    lookback = (
        Window.partitionBy("resource_id").orderBy(day).rangeBetween(-lookback_days, -1)
    )
    candidates = sales.withColumn(
        "prior_purchases", zeroifnull(F.sum("purchases").over(lookback))
    )

    daily_purchases = col("sold")
    day_offset = col("age")
    platform_totals = (
        sales.groupBy("report_date")
        .agg(F.sum("purchases").alias("sold"))
        .withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("report_date", day_offset).alias("report_date"))
        .agg(
            total(when(day_offset == 0, daily_purchases)).alias("day_total"),
            total(when(day_offset > 0, daily_purchases)).alias("prior_total"),
        )
    )

    # Cross-multiply as decimals to avoid 64-bit overflow and keep the threshold check exact.
    observed = col("purchases").cast("decimal(19,0)") * col("prior_total")
    baseline = (col("prior_purchases") + 1).cast("decimal(19,0)") * col("day_total")
    return (
        join_aggregate(candidates, platform_totals, ["report_date"], like=sales)
        .where((col("purchases") >= min_purchases) & (observed >= baseline * min_lift))
        .select(
            "report_date",
            "resource_id",
            "purchases",
            "day_total",
            "prior_purchases",
            "prior_total",
            safe_divide(observed, baseline).alias("lift"),
        )
    )


@job
def top_ten_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the new entries, exits and rank changes in each day's top ten."""
    rankings = rank_by_calendar_date(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir)
    )
    return daily_rank_changes(materialize(rankings, "charts"))


@job
def top_ten_repeat_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the daily top ten positions affected by replays, retries and corrections."""
    return rank_changes_after_dedup(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir)
    )


@job
def top_ten_archive_streaks(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the daily rankings, then read the archive to find each resource's streaks."""
    out = out or make_unique_path(spark, "archive")
    rankings = rank_by_calendar_date(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir)
    )
    POSITION_ARCHIVE.publish(rankings, out)
    return find_ranking_streaks(POSITION_ARCHIVE.read(spark, out))


@job
def sales_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find trending resources whose daily purchase share far exceeds their prior 28-day share."""
    return detect_sales_spikes(read_feed(spark, tables_dir))
