"""Streaming aggregation of usage per hour and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.numbers import total
from tillroll.functions.times import SECONDS_PER_HOUR, timestamp_from_epoch, utc_seconds
from tillroll.jobs import job
from tillroll.schemas import LONG, TEXT, TIME, build_schema
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.tables import KeyedTable
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import await_all, start
from tillroll.workspace import make_unique_path

HOURLY_USAGE_SCHEMA = build_schema(
    hour_start=TIME, country_code=TEXT, purchases=LONG, seconds=LONG
)


def get_hourly_table(spark: SparkSession, out: str) -> KeyedTable:
    """Return the usage table by UTC hour and country; counts only grow, so the highest is the latest."""
    log = BatchLog(spark, f"{out}/hourly_usage", HOURLY_USAGE_SCHEMA)
    return KeyedTable(log, ["hour_start", "country_code"], "purchases")


def start_hourly_usage(
    feed: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the hourly totals updated by each batch; the state is one row per hour and country."""
    hour_start = timestamp_from_epoch(
        floor(utc_seconds("event_time") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    hourly_usage = (
        feed.withColumn("hour_start", hour_start)
        .where(col("hour_start").isNotNull())
        .groupBy("hour_start", "country_code")
        .agg(count("*").alias("purchases"), total("duration").alias("seconds"))
    )
    table = get_hourly_table(feed.sparkSession, out)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        if table.log.folder_of(batch_id):
            # A replayed batch must still be fully evaluated, or Spark does not commit its state.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_id, batch_df, unique=True)

    return start(
        hourly_usage, "hourly-usage", out, upsert_batch, every, output_mode="update"
    )


@job
def stream_hourly_usage(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the feed into a table of purchases and usage time per country and hour."""
    out = out or make_unique_path(spark, "hourly")
    await_all(
        start_hourly_usage(stream_table(spark, tables_dir, "usage_events"), out, every)
    )
    return get_hourly_table(spark, out).read()
