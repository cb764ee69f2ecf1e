"""Incremental loading of the daily sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from tillroll.functions.times import (
    next_month_start,
    month_of,
    received_before,
    received_date,
    report_date,
)
from tillroll.jobs import job
from tillroll.schemas import LONG, TEXT, build_schema
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.tables import RunningTotals
from tillroll.sources.dimensions import read_feed
from tillroll.workspace import make_unique_path

DAILY_SALES_SCHEMA = build_schema(
    report_date=TEXT, resource_id=TEXT, purchases=LONG, last_delivery_id=LONG
)


def sales_table(spark: SparkSession, path: str) -> RunningTotals:
    """Return the table of purchases per day and resource, partitioned by month."""
    log = BatchLog(spark, path, DAILY_SALES_SCHEMA, month_of("report_date"))
    return RunningTotals(log, "purchases", {"last_delivery_id": F.max})


def merge_load(table: RunningTotals, batch_name: str, batch_df: DataFrame) -> None:
    """Merge a batch into the daily totals, unless ``batch_name`` has already been merged."""
    last_id = col("delivery_id").alias("last_delivery_id")
    table.add(
        batch_name,
        batch_df.select(
            report_date(), "resource_id", lit(1).alias("purchases"), last_id
        ),
    )


def merge_pending_loads(table: RunningTotals, feed: DataFrame) -> None:
    """Merge unprocessed deliveries as one batch per arrival month, oldest first.

    A batch name records its month and highest delivery ID. That ID is a high-water mark, so a
    partially loaded month picks up only the deliveries that have arrived since.
    """
    merged_batches = table.log.names()
    max_ids = (
        feed.groupBy(trunc(received_date(), "month"))
        .agg(F.max("delivery_id"))
        .collect()
    )
    for month, max_id in sorted(max_ids):
        batch_df = feed.where(
            ~received_before(month) & received_before(next_month_start(month))
        )
        prefix = f"{month:%Y-%m}-to-"
        watermarks = [
            int(name.removeprefix(prefix))
            for name in merged_batches
            if name.startswith(prefix)
        ]
        if watermarks:
            batch_df = batch_df.where(col("delivery_id") > max(watermarks))
        merge_load(table, f"{prefix}{max_id}", batch_df)


@job
def daily_sales_incremental(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the daily sales table from the feed and return it."""
    table = sales_table(spark, out or make_unique_path(spark, "daily-sales"))
    merge_pending_loads(table, read_feed(spark, tables_dir))
    return table.read()
