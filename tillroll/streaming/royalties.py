"""A running ledger of the royalties that providers have accrued."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.numbers import price, calculate_royalty, total
from tillroll.functions.times import report_month
from tillroll.jobs import job
from tillroll.operators.joins import lookup
from tillroll.operators.latest import SIGN
from tillroll.plans.revenue.royalties import read_terms
from tillroll.schemas import INT, LONG, ROYALTY, TEXT, build_schema
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.tables import VersionLog
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import await_all, start_versioned_stream
from tillroll.workspace import make_unique_path

LEDGER_SCHEMA = build_schema(
    event_id=TEXT,
    delivery_id=LONG,
    report_month=TEXT,
    provider_id=TEXT,
    royalty=ROYALTY,
    sign=INT,
)


def royalty_ledger(spark: SparkSession, out: str) -> VersionLog:
    """Return the ledger: a credit (``sign`` 1) per event version and a reversal (-1) if superseded."""
    return VersionLog(
        BatchLog(spark, f"{out}/royalty_ledger", LEDGER_SCHEMA),
        ["event_id"],
        "delivery_id",
    )


def start_royalty_accrual(
    feed: DataFrame,
    load_terms: Callable[[], DataFrame],
    out: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append credits and reversals to the ledger, calling ``load_terms`` for each batch's rates.

    A reversal copies the credit that it cancels, so it is correct even if the terms have changed.
    """
    ledger = royalty_ledger(feed.sparkSession, out)

    def accrue_royalties(batch_df: DataFrame, batch_id: str) -> None:
        sales_with_terms = lookup(batch_df, load_terms(), ["resource_id"])
        ledger.apply(
            batch_id,
            sales_with_terms.withColumn("royalty", calculate_royalty("price", "rate")),
        )

    sales = feed.select(
        "event_id", "delivery_id", report_month(), "resource_id", price()
    )
    return start_versioned_stream(sales, "royalties", out, accrue_royalties, every)


def compute_royalty_balances(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger entries into net purchases and royalties per month and provider."""
    signed_royalty = when(col(SIGN) > 0, col("royalty")).otherwise(-col("royalty"))
    return (
        ledger.where(col("report_month").isNotNull())
        .groupBy("report_month", "provider_id")
        .agg(F.sum(SIGN).alias("purchases"), total(signed_royalty).alias("royalty"))
        .where(col("purchases") > 0)
    )


@job
def stream_royalty_accrual(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the feed into the royalty ledger and return each provider's monthly balance."""
    out = out or make_unique_path(spark, "ledger")
    feed = stream_table(spark, tables_dir, "usage_events")
    await_all(
        start_royalty_accrual(feed, lambda: read_terms(spark, tables_dir), out, every)
    )
    return compute_royalty_balances(royalty_ledger(spark, out).log.read())
