"""Royalty calculation: a resource's provider earns the sale price times the category rate.

Events are deduplicated to their latest delivery. Sales are summed per resource before the rate is
applied, which is exact because decimal multiplication distributes over the sum.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    size,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillroll.concurrency import side_by_side
from tillroll.functions.numbers import sum_amounts, price, calculate_royalty, total
from tillroll.functions.text import object_name
from tillroll.functions.times import (
    previous_month,
    parse_month,
    received_date,
    report_month,
)
from tillroll.jobs import job
from tillroll.operators.as_of import as_of_join
from tillroll.operators.joins import lookup
from tillroll.operators.latest import latest_per_key, filter_from_first_match
from tillroll.plans.catalog.categories import build_rate_periods
from tillroll.plans.catalog.history import read_resource_states
from tillroll.plans.ingest.landing import EventStore, land_events, upsert_documents
from tillroll.schemas import LONG, MONEY, ROYALTY, TEXT, build_schema
from tillroll.sinks.files import label_of, collect_partition_labels
from tillroll.sinks.periods import PeriodReport
from tillroll.sinks.snapshots import write_snapshot
from tillroll.sources.bucket import screen_objects, split_unreadable
from tillroll.sources.dimensions import (
    clean_catalog,
    clean_categories,
    get_current_events,
    read_catalog,
    read_categories,
    read_feed,
)
from tillroll.sources.envelopes import get_latest_categories
from tillroll.sources.requests import EVENT_ENDPOINT, RESOURCE_ENDPOINT
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, make_unique_path

STATEMENTS = PeriodReport(
    "royalties",
    "report_month",
    build_schema(
        providerId=TEXT,
        purchases=LONG,
        unratedPurchases=LONG,
        revenue=MONEY,
        royalty=ROYALTY,
    ),
)


def current_sales(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return month, resource and price for each event's latest delivery, dropping null months."""
    events = get_current_events(
        feed, report_month(), "resource_id", price(), *extra_cols
    )
    return events.where(col("report_month").isNotNull()).drop("event_id")


def royalty_terms(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the provider and royalty rate for each resource."""
    resources = catalog.select("resource_id", "provider_id", "category_id")
    with_rates = lookup(
        resources, categories.select("category_id", "rate"), ["category_id"]
    )
    return with_rates.drop("category_id")


def read_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored catalog and category list and return their :func:`royalty_terms`."""
    return royalty_terms(
        read_catalog(spark, tables_dir), read_categories(spark, tables_dir)
    )


def royalty_total(revenue: Column | str) -> Column:
    """Sum royalties at each row's ``rate``; rows with a null revenue or rate contribute zero."""
    return total(calculate_royalty(revenue, "rate"))


def statements(feed: DataFrame, terms: DataFrame) -> DataFrame:
    """Aggregate sales and royalties by month and provider; unrated purchases lack price or rate."""
    sales = (
        current_sales(feed)
        .groupBy("report_month", "resource_id")
        .agg(
            count("*").alias("purchases"),
            count("price").alias("priced"),
            F.sum("price").alias("revenue"),
        )
    )
    rated_purchases = when(col("rate").isNotNull(), col("priced")).otherwise(0)
    return (
        sales.join(terms, "resource_id", "left")
        .groupBy("report_month", "provider_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum(col("purchases") - rated_purchases).alias("unrated_purchases"),
            sum_amounts("revenue").alias("revenue"),
            royalty_total("revenue").alias("royalty"),
        )
    )


def settle(
    feed: DataFrame, terms: DataFrame, out: str, run_date: date | None = None
) -> None:
    """Publish statements for all months, or for the calendar month before ``run_date`` if given."""
    if run_date is not None:
        month = previous_month(run_date)
        recent_events = filter_from_first_match(
            feed, col("event_time").startswith(month), "delivery_id"
        )
        month_statements = statements(recent_events, terms).where(
            col("report_month") == month
        )
        STATEMENTS.publish(month_statements, out, [label_of(month)])
    elif STATEMENTS.labels(feed.sparkSession, out):
        # A correction may have moved the only remaining event out of an already published month.
        STATEMENTS.publish(
            statements(feed, terms), out, collect_partition_labels(feed, report_month())
        )
    else:
        STATEMENTS.publish(statements(feed, terms), out)


def settle_from_store(
    store: EventStore, terms: DataFrame, out: str, run_date: date | None
) -> None:
    """Run :func:`settle` on landed events, using the version from each event's latest request."""
    settle(
        store.versions().withColumnRenamed("request_id", "delivery_id"),
        terms,
        out,
        run_date,
    )


def settle_from_bucket(
    objects: DataFrame, terms: DataFrame, out: str, run_date: date | None
) -> None:
    """Run :func:`settle` on the bucket's events, quarantining objects that are not readable events.

    Duplicate events are counted once, preferring the object named after the event ID if it exists.
    """
    events, unreadable = split_unreadable(
        materialize(screen_objects(objects), "events")
    )
    write_snapshot(unreadable, f"{out}/quarantine/objects")
    is_original = col("object_name") == object_name("event_id")
    precedence = when(is_original, 2**63 - 1).otherwise(xxhash64("object_name"))
    settle(events.withColumn("delivery_id", precedence), terms, out, run_date)


def historical_royalties(
    feed: DataFrame, states: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute royalties using the provider, category and rate as of each event's arrival time."""
    versions = states.select(
        col("id").alias("resource_id"),
        "received_at",
        "request_id",
        "provider_id",
        "category_id",
    )
    sales = current_sales(feed, "received_at")
    sales = as_of_join(
        sales, versions, ["resource_id"], "received_at", "request_id", like=feed
    )
    sales = sales.select(
        "report_month", "provider_id", "category_id", "received_at", "price"
    )
    # At most one rate period per category and fetch; the first has a null start and sorts first.
    rate_periods = sort_array(collect_list(struct("valid_from", "rate"))).alias(
        "stretches"
    )
    period_index = size(
        F.filter("stretches", lambda period: period["valid_from"] <= col("received_at"))
    )
    return (
        lookup(sales, rates.groupBy("category_id").agg(rate_periods), ["category_id"])
        .withColumn("rate", get("stretches", period_index)["rate"])
        .groupBy("report_month", "provider_id")
        .agg(count("*").alias("purchases"), royalty_total("price").alias("royalty"))
    )


def late_adjustments(feed: DataFrame, terms: DataFrame) -> DataFrame:
    """Return nonzero changes in royalties since month-end close, by month and provider."""
    arrival_month = trunc(received_date(), "month").alias("arrival")
    deliveries = feed.select(
        "event_id", "delivery_id", arrival_month, report_month(), "resource_id", price()
    )
    # Only an event's latest delivery in each arrival month can be current at a month-end close.
    versions = latest_per_key(deliveries, ["event_id", "arrival"], "delivery_id")
    event_window = Window.partitionBy("event_id").orderBy(desc("delivery_id"))
    replaced_in = F.min("arrival").over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = versions.withColumns(
        {"replaced_in": replaced_in, "due": parse_month("report_month")}
    )

    due_month = col("due")
    is_final = col("replaced_in").isNull()
    was_paid = (col("arrival") <= due_month) & (
        is_final | (col("replaced_in") > due_month)
    )
    revenue = (
        versions.where(due_month.isNotNull())
        .groupBy("report_month", "resource_id")
        .agg(
            total(when(was_paid, col("price"))).alias("closed"),
            total(when(is_final, col("price"))).alias("final"),
        )
    )
    return (
        revenue.join(terms, "resource_id")
        .groupBy("report_month", "provider_id")
        .agg(
            royalty_total("closed").alias("closed_royalty"),
            royalty_total("final").alias("final_royalty"),
            royalty_total(col("final") - col("closed")).alias("adjustment"),
        )
        .where(col("adjustment") != 0)
    )


@job
def royalties_monthly(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Compute the royalties owed to each provider, then publish and return the statements."""
    out = out or make_unique_path(spark, "statements")
    settle(read_feed(spark, tables_dir), read_terms(spark, tables_dir), out, run_date)
    return STATEMENTS.read(spark, out)


@job
def requests_to_royalties(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the end-to-end royalty pipeline.

    Lands the events, upserts the catalog and publishes statements at the latest rates.
    Rerunning with the same ``out`` after an interruption skips completed writes.
    """
    out = out or make_unique_path(spark, "royalties")
    resource_docs = read_table(spark, tables_dir, "resource_docs")
    requests = read_table(spark, tables_dir, RESOURCE_ENDPOINT.table)
    event_store, catalog = side_by_side(
        spark,
        lambda: land_events(read_table(spark, tables_dir, EVENT_ENDPOINT.table), out),
        lambda: upsert_documents(RESOURCE_ENDPOINT, resource_docs, requests, out),
    )
    categories = get_latest_categories(
        read_table(spark, tables_dir, "category_responses")
    )
    terms = royalty_terms(clean_catalog(catalog), clean_categories(categories))
    settle_from_store(event_store, terms, out, run_date)
    return STATEMENTS.read(spark, out)


@job
def royalties_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly royalties using the catalog and rates as of each event's arrival time."""
    return historical_royalties(
        read_feed(spark, tables_dir),
        read_resource_states(spark, tables_dir),
        materialize(
            build_rate_periods(read_table(spark, tables_dir, "category_responses")),
            "rates",
        ),
    )


@job
def royalty_late_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute provider adjustments for events that arrived or changed after month-end close."""
    return late_adjustments(read_feed(spark, tables_dir), read_terms(spark, tables_dir))
