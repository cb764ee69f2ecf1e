"""Daily job that publishes the top ten as one CSV directory per day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillroll.concurrency import side_by_side
from tillroll.functions.times import received_before
from tillroll.jobs import job
from tillroll.plans.charts.top_sellers import (
    CHART_SIZE,
    rank_by_category,
    daily_sales,
    top_sellers_daily,
)
from tillroll.plans.ingest.landing import land_events, upsert_documents
from tillroll.schemas import INT, TEXT, build_schema
from tillroll.sinks.files import label_of
from tillroll.sinks.periods import PIPE_CSV_OPTIONS, PeriodReport
from tillroll.sinks.snapshots import write_snapshot
from tillroll.sources.bucket import summarize_objects
from tillroll.sources.dimensions import (
    clean_catalog,
    clean_categories,
    read_catalog,
    read_categories,
    read_dimensions,
    read_feed,
)
from tillroll.sources.envelopes import get_latest_categories
from tillroll.sources.requests import EVENT_ENDPOINT, RESOURCE_ENDPOINT
from tillroll.sources.tables import read_table
from tillroll.workspace import make_unique_path

FIRST_RUN = date(2024, 3, 23)

TOP_TEN = PeriodReport(
    folder="top_ten",
    period="report_date",
    schema=build_schema(
        position=INT,
        categoryId=TEXT,
        categoryName=TEXT,
        resourceId=TEXT,
        resourceName=TEXT,
    ),
    file_format="csv",
    options=PIPE_CSV_OPTIONS,
    line_order=("categoryId", "position", "resourceId"),
)


def publish_top_ten(
    sales: DataFrame,
    catalog: DataFrame,
    categories: DataFrame,
    out: str,
    day: str | None = None,
    k: int = CHART_SIZE,
) -> None:
    """Overwrite the reports under ``out`` for every day in ``sales``, or only for ``day``."""
    if day is not None:
        sales = sales.where(col("report_date") == day)
    requested_labels = [] if day is None else [label_of(day)]
    TOP_TEN.publish(
        rank_by_category(sales, catalog, categories, k), out, requested_labels
    )


def publish_from_bucket(
    objects: DataFrame,
    catalog: DataFrame,
    categories: DataFrame,
    out: str,
    day: str | None = None,
    k: int = CHART_SIZE,
) -> None:
    """Publish from bucket objects, quarantining those that cannot be parsed as events."""
    sales, invalid_objects = summarize_objects(objects, daily_sales)
    side_by_side(
        objects.sparkSession,
        lambda: write_snapshot(invalid_objects, f"{out}/quarantine/objects"),
        lambda: publish_top_ten(sales, catalog, categories, out, day, k),
    )


def publish_from_feed(
    feed: DataFrame,
    catalog: DataFrame,
    categories: DataFrame,
    out: str,
    day: str | None = None,
    k: int = CHART_SIZE,
) -> None:
    """Publish from typed events, pushing the optional ``day`` filter down to the scan."""
    if day is not None:
        feed = feed.where(col("process_time").startswith(day))
    publish_top_ten(daily_sales(feed), catalog, categories, out, day, k)


def stale_days(published: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the days whose published rows differ from ``rankings``, with mismatch counts."""
    is_published = col("published").isNotNull()
    is_current = col("current").isNotNull()
    current = rankings.select(*published.columns, lit(1).alias("current"))
    return (
        published.withColumn("published", lit(1))
        .unionByName(current, allowMissingColumns=True)
        .groupBy(*published.columns)
        .agg(F.max("published").alias("published"), F.max("current").alias("current"))
        .groupBy("report_date")
        .agg(
            count_if(is_published & is_current).alias("correct_lines"),
            count_if(~is_current).alias("outdated_lines"),
            count_if(~is_published).alias("missing_lines"),
        )
        .where(col("outdated_lines") + col("missing_lines") > 0)
    )


def find_stale_days(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Find the days whose published report would change on a rerun, without writing to ``out``."""
    return stale_days(TOP_TEN.read(spark, out), top_sellers_daily(spark, tables_dir))


def backfill(spark: SparkSession, tables_dir: str, out: str, first_run: date) -> None:
    """Backfill reports from events received before ``first_run`` if ``out`` has no reports yet."""
    if not TOP_TEN.labels(spark, out):
        prior_events = read_feed(spark, tables_dir).where(received_before(first_run))
        publish_from_feed(prior_events, *read_dimensions(spark, tables_dir), out)


@job
def top_ten_daily_report(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each category's daily top ten from the bucket to CSV and return the published rows."""
    categories = get_latest_categories(
        read_table(spark, tables_dir, "category_responses")
    )
    out = out or make_unique_path(spark, "reports")
    publish_from_bucket(
        read_table(spark, tables_dir, "event_objects"),
        read_catalog(spark, tables_dir),
        clean_categories(categories),
        out,
    )
    return TOP_TEN.read(spark, out)


@job
def requests_to_top_ten(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Run the daily pipeline end to end: land events, upsert the catalog and publish rankings.

    Rerunning with the same ``out`` after an interruption skips the completed writes.
    """
    out = out or make_unique_path(spark, "daily")
    stored_docs = read_table(spark, tables_dir, "resource_docs")
    requests = read_table(spark, tables_dir, RESOURCE_ENDPOINT.table)
    events, catalog = side_by_side(
        spark,
        lambda: land_events(read_table(spark, tables_dir, EVENT_ENDPOINT.table), out),
        lambda: upsert_documents(RESOURCE_ENDPOINT, stored_docs, requests, out),
    )
    sales = daily_sales(events.current("process_time", "resource_id"))
    rankings = rank_by_category(
        sales, clean_catalog(catalog), read_categories(spark, tables_dir)
    )
    rankings = write_snapshot(rankings, f"{out}/charts")
    TOP_TEN.publish(rankings, out, events.days())
    return rankings


@job
def top_ten_day_rerun(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    day: str = "2024-03-22",
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Rerun only ``day``, including late-arriving events, and return all published reports.

    If ``out`` has no reports yet, they are first backfilled as of ``first_run``.
    """
    out = out or make_unique_path(spark, "reports")
    backfill(spark, tables_dir, out, first_run)
    publish_from_feed(
        read_feed(spark, tables_dir), *read_dimensions(spark, tables_dir), out, day
    )
    return TOP_TEN.read(spark, out)
