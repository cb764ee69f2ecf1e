"""Incrementally refresh published reports as late and corrected events arrive.

Each batch adds new event versions to the running totals and retracts the superseded ones. Only the
affected periods are republished, using the totals instead of reprocessing the events.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.times import report_date
from tillroll.jobs import job
from tillroll.operators.latest import SIGN
from tillroll.plans.charts.daily_job import TOP_TEN
from tillroll.plans.charts.top_sellers import rank_by_category
from tillroll.plans.ingest.feed import event_versions
from tillroll.plans.usage.monthly_job import publish_usage, read_usage
from tillroll.plans.usage.restatement import MonthlyUsageStore
from tillroll.plans.usage.shares import USAGE_FIELDS
from tillroll.plans.usage.totals import DIMENSIONS
from tillroll.schemas import LONG, TEXT, build_schema
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.tables import RunningTotals
from tillroll.sources.dimensions import read_dimensions
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import await_all, start_versioned_stream
from tillroll.workspace import make_unique_path

CURRENT_SALES_SCHEMA = build_schema(report_date=TEXT, resource_id=TEXT, purchases=LONG)


def start_top_ten_refresh(
    feed: DataFrame,
    load_dimensions: Callable[[], tuple[DataFrame, DataFrame]],
    out: str,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the daily top-ten reports under ``out`` in sync with the feed.

    ``load_dimensions`` returns the catalog and the categories, and is called for every batch.
    """
    spark = feed.sparkSession
    state_dir = f"{out}/state/top_ten"
    version_log = event_versions(spark, state_dir, "process_time", "resource_id")
    sales_log = BatchLog(
        spark, f"{state_dir}/sales", CURRENT_SALES_SCHEMA, "report_date"
    )
    sales = RunningTotals(sales_log, "purchases")

    def refresh_reports(batch_df: DataFrame, batch_id: str) -> None:
        changes = version_log.apply(batch_id, batch_df)
        deltas = changes.select(
            report_date(), "resource_id", col(SIGN).alias("purchases")
        )
        affected_days = sales.add(batch_id, deltas)
        TOP_TEN.publish(
            rank_by_category(sales.read(affected_days), *load_dimensions()),
            out,
            affected_days,
        )

    projected = feed.select("event_id", "delivery_id", "process_time", "resource_id")
    return start_versioned_stream(projected, "top-ten", out, refresh_reports, every)


def start_usage_refresh(
    feed: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Keep both monthly usage reports under ``out`` in sync with the feed."""
    store = MonthlyUsageStore(feed.sparkSession, f"{out}/state/usage", DIMENSIONS)

    def refresh_reports(batch_df: DataFrame, batch_id: str) -> None:
        affected_months = store.apply(batch_id, batch_df)
        publish_usage(store.read(affected_months), out, affected_months)

    projected = feed.select("event_id", "delivery_id", *USAGE_FIELDS)
    return start_versioned_stream(projected, "usage", out, refresh_reports, every)


@job
def stream_top_ten_refresh(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the feed into the daily top-ten reports and return the published rows."""
    out = out or make_unique_path(spark, "reports")
    feed = stream_table(spark, tables_dir, "usage_events")
    await_all(
        start_top_ten_refresh(
            feed, lambda: read_dimensions(spark, tables_dir), out, every
        )
    )
    return TOP_TEN.read(spark, out)


@job
def stream_usage_refresh(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the feed into both monthly usage reports and return the published rows."""
    out = out or make_unique_path(spark, "reports")
    await_all(
        start_usage_refresh(stream_table(spark, tables_dir, "usage_events"), out, every)
    )
    return read_usage(spark, out)
