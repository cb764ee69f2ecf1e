"""Audit the feed for duplicate deliveries and malformed values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    rand,
    struct,
    trim,
    when,
)

from tillroll.functions.numbers import AMOUNT_PATTERN, percent_of, total
from tillroll.functions.times import (
    SECONDS_PER_DAY,
    received_date,
    report_date,
    utc_seconds,
)
from tillroll.jobs import job
from tillroll.operators.ordered import OrderedGroups, group_max, lag
from tillroll.schemas import EVENT_COLUMNS
from tillroll.sources.dimensions import read_feed


def audit_redeliveries(feed: DataFrame) -> DataFrame:
    """Count deliveries by day and kind, including how many are their event's latest version.

    A replay is a duplicate of a delivery. Of the rest, an event's earliest is labelled ``first``;
    a later one is a retry if its payload matches the previous one, and a correction otherwise.
    """
    # The random value only breaks ties, so that any number of duplicates can be split into slices.
    deliveries = feed.drop("received_at").withColumn("copy", rand(seed=1))
    delivery_id = col("delivery_id")
    payload = struct(*EVENT_COLUMNS)
    by_event = OrderedGroups.of(
        deliveries, ["event_id"], ["delivery_id", "copy"], like=deliveries
    )
    with_previous = by_event.with_columns(
        delivery_before=lag(delivery_id),
        event_before=lag(payload),
        last=group_max(delivery_id),
    )
    kind = (
        when(col("delivery_before").isNull(), "first")
        .when(col("delivery_before") == delivery_id, "replay")
        .when(col("event_before") == payload, "retry")
        .otherwise("correction")
    )
    return with_previous.rows.groupBy(report_date(), kind.alias("kind")).agg(
        count("*").alias("deliveries"),
        total("duration").alias("seconds"),
        count_if((delivery_id == col("last")) & (kind != "replay")).alias("surviving"),
    )


def field_rules() -> dict[str, Column]:
    """Return a validation predicate for each field that the reports depend on."""
    resource_id = col("resource_id")
    return {
        "event_time": utc_seconds("event_time").isNotNull(),
        "process_time": utc_seconds("process_time").isNotNull(),
        "resource_id": (resource_id != "") & (trim(resource_id) == resource_id),
        "country_code": col("country_code").rlike(r"\A[A-Z]{2}\z"),
        "duration": col("duration").between(0, SECONDS_PER_DAY),
        "item_price": col("item_price").rlike(AMOUNT_PATTERN),
    }


def field_scorecard(feed: DataFrame) -> DataFrame:
    """Count null and malformed values per received date and field in a single aggregation."""
    field_metrics = [
        struct(
            lit(name).alias("field_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(col(name).isNotNull() & ~rule).alias("malformed_count"),
        )
        for name, rule in field_rules().items()
    ]
    valid_count = col("row_count") - col("null_count") - col("malformed_count")
    return (
        feed.groupBy(received_date())
        .agg(array(*field_metrics).alias("scores"))
        .select("received_date", inline_outer("scores"))
        .withColumn("good_percent", percent_of(valid_count, "row_count"))
    )


@job
def event_redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much replays, retries and corrections inflate each day's reports."""
    return audit_redeliveries(read_feed(spark, tables_dir))


@job
def event_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a daily scorecard of null and malformed values in the fields that the reports use."""
    return field_scorecard(read_feed(spark, tables_dir))
