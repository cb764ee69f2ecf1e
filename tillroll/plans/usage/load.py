"""Platform load metrics: usage by local hour and daily peak concurrency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    hour,
    inline,
    lead,
    lit,
    min_by,
    struct,
    weekday,
)

from tillroll.functions.numbers import percent_of, total
from tillroll.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    clock_seconds,
    is_valid_duration,
    timestamp_from_epoch,
    utc_seconds,
)
from tillroll.jobs import job
from tillroll.operators.spans import split_spans
from tillroll.sources.dimensions import get_current_events, read_feed


def usage_by_local_hour(events: DataFrame) -> DataFrame:
    """Aggregate usage by country, local weekday and hour, splitting events at hour boundaries."""
    start = clock_seconds("event_time").alias("start")
    valid_events = events.where(is_valid_duration("duration")).select(
        "country_code", start, "duration"
    )
    segments = split_spans(valid_events, "start", "duration", SECONDS_PER_HOUR)
    local_time = timestamp_from_epoch("piece_start")
    hourly_usage = segments.groupBy(
        "country_code",
        (weekday(local_time) + 1).alias("weekday"),
        hour(local_time).alias("local_hour"),
    ).agg(
        F.sum(col("piece_end") - col("piece_start")).alias("seconds"),
        count_if(col("piece_start") == col("start")).alias("starts"),
    )
    country_total = F.sum("seconds").over(Window.partitionBy("country_code"))
    return hourly_usage.withColumn(
        "usage_percent", percent_of("seconds", country_total)
    )


def daily_peak_concurrency(feed: DataFrame) -> DataFrame:
    """Return the peak number of concurrent events per UTC day and when it first occurs.

    Start and end deltas are pre-aggregated per second before the running sum, so the window
    sorts at most 86,400 rows per day regardless of event volume.
    """
    events = get_current_events(
        feed, utc_seconds("event_time").alias("start"), "duration"
    )
    segments = split_spans(
        events.where(is_valid_duration("duration")),
        "start",
        "duration",
        SECONDS_PER_DAY,
    )
    start = col("piece_start")
    end = col("piece_end")
    boundaries = array(
        struct(start.alias("second"), lit(1).alias("step")),
        struct(end.alias("second"), lit(-1).alias("step")),
    )
    deltas = (
        segments.select(
            timestamp_from_epoch(start).cast("date").alias("utc_date"),
            inline(boundaries),
        )
        .groupBy("utc_date", "second")
        .agg(F.sum("step").alias("step"))
    )
    day_window = Window.partitionBy("utc_date").orderBy("second")
    concurrency = deltas.withColumns(
        {
            "active": F.sum("step").over(day_window),
            "lasts": lead("second").over(day_window) - col("second"),
        }
    )
    return concurrency.groupBy("utc_date").agg(
        F.max("active").alias("peak_uses"),
        timestamp_from_epoch(min_by("second", struct(-col("active"), "second"))).alias(
            "peak_at"
        ),
        total(col("active") * col("lasts")).alias("active_seconds"),
    )


@job
def usage_local_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report platform usage by country, weekday and hour in the user's local time."""
    return usage_by_local_hour(read_feed(spark, tables_dir))


@job
def peak_concurrent_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report daily peak concurrency for capacity planning."""
    return daily_peak_concurrency(read_feed(spark, tables_dir))
