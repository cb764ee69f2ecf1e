"""Monthly shares of usage time by resource, category and provider."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lag, min_by, when

from tillroll.functions.numbers import percent_of, total
from tillroll.functions.times import parse_month, report_month, time_zone
from tillroll.jobs import job
from tillroll.operators.joins import join_aggregate, lookup
from tillroll.operators.ordered import OrderedGroups, row_number, running_sum
from tillroll.operators.shares import with_share_totals
from tillroll.sources.dimensions import read_catalog, read_feed
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

# Event columns required by the usage reports.
USAGE_FIELDS = ("event_time", "resource_id", "country_code", "duration")

AGE_BAND_YEARS = 10
VALID_AGE_RANGE = (1, 119)


def uses(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Project events to month, resource, country, time zone, ``seconds`` and any extra columns."""
    seconds = col("duration").alias("seconds")
    return events.select(
        report_month(),
        "resource_id",
        "country_code",
        time_zone(),
        seconds,
        *extra_columns,
    )


def compute_usage_shares(usage: DataFrame, area_column: str) -> DataFrame:
    """Compute shares per month, resource and area from raw or aggregated :func:`uses` rows.

    The total percentage and duration cover all areas and repeat on each of the resource's rows;
    only the relative percentage is area-specific. Usage with a null resource or area counts
    toward the higher-level totals, but its own share is null.
    """
    dated_usage = usage.where(col("report_month").isNotNull())
    totals = with_share_totals(
        dated_usage, "report_month", "resource_id", area_column, "seconds"
    )
    has_resource = col("resource_id").isNotNull()
    has_resource_and_area = has_resource & col(area_column).isNotNull()
    return totals.select(
        "report_month",
        "resource_id",
        area_column,
        when(has_resource, percent_of("item_total", "period_total")).alias(
            "usage_percent_total"
        ),
        when(has_resource_and_area, percent_of("seconds", "area_total")).alias(
            "usage_percent_relative"
        ),
        when(has_resource, col("item_total")).alias("total_duration_in_sec"),
    )


def compute_age_band_shares(
    events: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each category's share of monthly usage, overall and within each age band.

    Profiles are deduplicated by id, taking the age from the one whose email sorts first.
    """
    age = min_by("age", "email")
    age_bands = (
        profiles.where(col("id").isNotNull())
        .groupBy(col("id").alias("user_id"))
        .agg(
            when(age.between(*VALID_AGE_RANGE), age - age % AGE_BAND_YEARS).alias(
                "age_band"
            )
        )
    )
    dated_events = events.where(col("event_time").isNotNull())
    usage = dated_events.select(report_month(), "resource_id", "user_id", "duration")
    user_totals = (
        lookup(
            usage,
            catalog.select("resource_id", "category_id"),
            ["resource_id"],
            like=events,
        )
        .groupBy("report_month", "category_id", "user_id")
        .agg(F.sum("duration").alias("seconds"))
    )
    totals_with_age_band = user_totals.join(age_bands, "user_id", "left")
    keys = ["report_month", "category_id", "age_band"]
    return with_share_totals(totals_with_age_band, *keys, "seconds").select(
        *keys,
        "seconds",
        percent_of("item_total", "period_total").alias("usage_percent_total"),
        percent_of("seconds", "area_total").alias("usage_percent_relative"),
    )


def compute_provider_trend(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each provider's usage share and month-over-month growth, excluding invalid months."""
    provider_totals = (
        events.groupBy(report_month(), "resource_id")
        .agg(F.sum("duration").alias("seconds"))
        .join(catalog, "resource_id", "left")
        .groupBy("report_month", "provider_id")
        .agg(total("seconds").alias("seconds"))
    )
    first_day = col("first_day")
    provider_totals = materialize(provider_totals, "provider-months")
    month_totals = (
        provider_totals.groupBy("report_month")
        .agg(F.sum("seconds").alias("month_seconds"))
        .withColumn("first_day", parse_month("report_month"))
        .where(first_day.isNotNull())
    )
    shares = join_aggregate(provider_totals, month_totals, ["report_month"]).withColumn(
        "usage_percent", percent_of("seconds", "month_seconds")
    )
    window = Window.partitionBy("provider_id").orderBy(first_day)
    is_consecutive = add_months(lag(first_day).over(window), 1) == first_day
    growth = percent_of(col("seconds") - col("previous_seconds"), "previous_seconds")
    return shares.select(
        "report_month",
        "provider_id",
        "seconds",
        "usage_percent",
        when(is_consecutive, lag("seconds").over(window)).alias("previous_seconds"),
        when(is_consecutive, lag("usage_percent").over(window)).alias(
            "previous_percent"
        ),
    ).withColumn("growth_percent", growth)


def compute_usage_concentration(events: DataFrame) -> DataFrame:
    """Rank each month's resources by descending usage and compute their cumulative share."""
    valid_events = events.dropna(subset=["event_time", "resource_id"]).where(
        col("duration") > 0
    )
    totals = valid_events.groupBy(report_month(), "resource_id").agg(
        F.sum("duration").alias("seconds")
    )
    totals = materialize(totals, "resource-months")
    month_totals = totals.groupBy("report_month").agg(
        F.sum("seconds").alias("month_seconds")
    )
    ranked = OrderedGroups.of(
        totals.withColumn("fewer", -col("seconds")),
        ["report_month"],
        ["fewer", "resource_id"],
    ).with_columns(place=row_number(), running_seconds=running_sum("seconds"))
    return (
        join_aggregate(ranked.rows, month_totals, ["report_month"], like=totals)
        .withColumn("running_percent", percent_of("running_seconds", "month_seconds"))
        .drop("fewer", "month_seconds")
    )


@job
def usage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each resource's monthly share of usage time, overall and within each country."""
    shares = compute_usage_shares(uses(read_feed(spark, tables_dir)), "country_code")
    return shares.withColumnRenamed(
        "usage_percent_relative", "usage_percent_relative_country"
    )


@job
def usage_by_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each resource's monthly share of usage time, overall and within each UTC offset."""
    shares = compute_usage_shares(uses(read_feed(spark, tables_dir)), "time_zone")
    return shares.withColumnRenamed(
        "usage_percent_relative", "usage_percent_relative_tz"
    )


@job
def usage_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each category's monthly share of usage time, overall and within each age band."""
    profiles = read_table(spark, tables_dir, "user_profiles")
    return compute_age_band_shares(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir), profiles
    )


@job
def provider_usage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each provider's monthly usage share and month-over-month change."""
    return compute_provider_trend(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir)
    )


@job
def usage_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the cumulative distribution of each month's usage across resources."""
    return compute_usage_concentration(read_feed(spark, tables_dir))
