"""Deduplication of the typed event feed and enrichment for analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    length,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from tillroll.functions.times import report_date, report_month, time_zone
from tillroll.jobs import job
from tillroll.operators.joins import lookup
from tillroll.operators.latest import SIGN, latest_per_key
from tillroll.schemas import EVENT_COLUMNS, FEED_SCHEMA, INT
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.snapshots import write_snapshot
from tillroll.sinks.tables import VersionLog
from tillroll.sources.dimensions import read_dimensions, read_feed
from tillroll.workspace import materialize, make_unique_path


def event_versions(spark: SparkSession, out: str, *columns: str) -> VersionLog:
    """Return the version log incremental jobs use to find superseded values of ``columns``."""
    fields = [FEED_SCHEMA[name] for name in ("event_id", "delivery_id", *columns)]
    log = BatchLog(
        spark, f"{out}/event_versions", StructType([*fields, StructField(SIGN, INT)])
    )
    return VersionLog(log, ["event_id"], "delivery_id")


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the full row of each event's latest delivery, with its distinct delivery count.

    A distinct count would shuffle the full rows twice. Instead, count all rows and subtract the
    duplicates, which can be identified from the IDs alone.
    """
    # Unlike event_id, this key is never null, so the join reuses the aggregation's partitioning.
    join_key = coalesce(concat("event_id", lit(".")), lit("")).alias("key")
    duplicate_counts = (
        feed.groupBy(join_key, "delivery_id")
        .count()
        .where(col("count") > 1)
        .groupBy("key")
        .agg(F.sum(col("count") - 1).alias("copies"))
    )
    columns = [*EVENT_COLUMNS[1:], "delivery_id", "received_at"]
    latest = latest_per_key(
        feed.select(join_key, *columns), ["key"], "delivery_id", seen=count("*")
    )
    event_id = when(col("key") != "", left("key", length("key") - 1)).alias("event_id")
    version_count = (col("seen") - zeroifnull("copies")).alias("versions")
    return latest.join(duplicate_counts, "key", "left").select(
        event_id, *columns, version_count
    )


def with_periods(feed: DataFrame) -> DataFrame:
    """Add the report date, report month and time zone columns."""
    return feed.select("*", report_date(), report_month(), time_zone())


def register_views(feed: DataFrame, catalog: DataFrame, categories: DataFrame) -> None:
    """Register the cleaned inputs as temp views ``events``, ``resources`` and ``categories``."""
    with_periods(feed).createOrReplaceTempView("events")
    catalog.createOrReplaceTempView("resources")
    categories.createOrReplaceTempView("categories")


def enrich(feed: DataFrame, catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Add report period, resource and category columns to the feed, preserving its row count."""
    events = with_periods(feed).select(
        "delivery_id",
        "event_id",
        "report_date",
        "report_month",
        "time_zone",
        "resource_id",
    )
    category_names = categories.select("category_id", "category_name")
    resources = materialize(
        lookup(catalog, category_names, ["category_id"]), "resources"
    )
    return lookup(events, resources, ["resource_id"]).select(
        *events.columns,
        "resource_name",
        "category_id",
        "category_name",
        "provider_id",
        "promotion",
    )


@job
def event_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the latest delivered version of each event."""
    return get_latest_deliveries(read_feed(spark, tables_dir))


@job
def events_enriched(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Write every event with its periods, resource and category, and register the SQL views."""
    inputs = read_feed(spark, tables_dir), *read_dimensions(spark, tables_dir)
    register_views(*inputs)
    enriched = write_snapshot(
        enrich(*inputs), out or make_unique_path(spark, "enriched")
    )
    enriched.createOrReplaceTempView("events_enriched")
    return enriched
