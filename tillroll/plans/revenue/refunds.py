"""Refund matching. Refunds are negative-price events with no reference to the original purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tillroll.functions.numbers import price
from tillroll.functions.times import utc_seconds
from tillroll.jobs import job
from tillroll.operators.as_of import as_of_join
from tillroll.operators.joins import prefilter_by_keys
from tillroll.operators.ordered import OrderedGroups, running_sum
from tillroll.schemas import MONEY
from tillroll.sources.dimensions import get_current_events, read_feed
from tillroll.workspace import materialize


def match_refunds(feed: DataFrame) -> DataFrame:
    """Match each refund to the user's latest purchase of the resource as of the refund time.

    ``refunded_so_far`` is the running total of refunds for that purchase. ``status`` is ``full``,
    ``partial`` or ``excess`` depending on how that total compares with the amount paid,
    ``unmatched`` if no purchase is found, and ``undated`` if the refund has no valid timestamp.
    """
    join_keys = ["user_id", "resource_id"]
    events = get_current_events(feed, *join_keys, "event_time", price())
    events = materialize(events.where(col("price") != 0), "priced-events")
    event_ts = utc_seconds("event_time").alias("at")
    refund_amount = (-col("price")).alias("refunded")
    refunds = events.where(col("price") < 0).select(
        "delivery_id", *join_keys, event_ts, refund_amount
    )
    purchases = prefilter_by_keys(
        events.where(col("price") > 0), refunds, join_keys
    ).select(
        *join_keys,
        event_ts,
        struct(event_ts, "delivery_id").alias("purchase"),
        col("price").alias("paid"),
    )
    matched = as_of_join(
        refunds, purchases.dropna(subset=["at"]), join_keys, "at", "purchase"
    ).select(
        "delivery_id",
        *join_keys,
        "refunded",
        col("purchase.delivery_id").alias("purchase_delivery_id"),
        "paid",
        (col("at") - col("purchase.at")).alias("seconds_later"),
        "at",
    )
    matched = materialize(matched, "refunds")
    ordered_refunds = OrderedGroups.of(
        matched, ["purchase_delivery_id"], ["at", "delivery_id"]
    )
    paid = col("paid")
    running_total = col("refunded_so_far")
    status = (
        when(col("at").isNull(), "undated")
        .when(paid.isNull(), "unmatched")
        .when(running_total < paid, "partial")
        .when(running_total > paid, "excess")
        .otherwise("full")
    )
    output_cols = {
        "refunded_so_far": when(paid.isNotNull(), running_total).cast(MONEY),
        "status": status,
    }
    with_running_total = ordered_refunds.with_columns(
        refunded_so_far=running_sum("refunded")
    ).rows
    return with_running_total.withColumns(output_cols).drop("at")


@job
def refund_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match refunds to purchases to find refunds that reverse royalties that were never earned."""
    return match_refunds(read_feed(spark, tables_dir))
