"""Revenue by provider, by every combination of month, category and country, and by promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping_id, when

from tillroll.functions.numbers import sum_amounts, percent_of, price, safe_divide
from tillroll.functions.times import received_date
from tillroll.jobs import job
from tillroll.operators.as_of import as_of_join
from tillroll.operators.joins import join_aggregate, lookup
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.catalog.history import read_resource_states
from tillroll.plans.revenue.royalties import current_sales
from tillroll.sources.dimensions import read_catalog, read_feed
from tillroll.workspace import materialize


def top_providers(feed: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` providers by revenue per category and month, including ties."""
    group_keys = ["report_month", "category_id"]
    provider_totals = (
        current_sales(feed)
        .where(col("price").isNotNull())
        .groupBy("report_month", "resource_id")
        .agg(F.sum("price").alias("revenue"))
        .join(catalog.where(col("provider_id").isNotNull()), "resource_id")
        .groupBy(*group_keys, "provider_id")
        .agg(
            sum_amounts("revenue").alias("revenue"), count("*").alias("resources_sold")
        )
    )
    provider_totals = materialize(provider_totals, "provider-revenue")
    category_totals = provider_totals.groupBy(*group_keys).agg(
        F.sum("revenue").alias("category_revenue")
    )
    return join_aggregate(
        top_k_per_group(provider_totals, group_keys, "revenue", k),
        category_totals,
        group_keys,
    ).select(
        *provider_totals.columns,
        percent_of("revenue", "category_revenue").alias("revenue_percent"),
        "position",
    )


def cube(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate purchases, exact distinct buyers, revenue and refunds with all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for month, 2 for
    category and 1 for country.
    """
    dimensions = ["report_month", "category_id", "country_code"]
    sales = current_sales(feed, "country_code", "user_id")
    user_totals = (
        lookup(
            sales,
            catalog.select("resource_id", "category_id"),
            ["resource_id"],
            like=feed,
        )
        .groupBy(*dimensions, "user_id")
        .agg(
            count("*").alias("purchases"),
            F.sum("price").alias("revenue"),
            F.sum(when(col("price") < 0, col("price"))).alias("refunds"),
        )
    )
    return (
        user_totals.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("purchases").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            sum_amounts("revenue").alias("revenue"),
            sum_amounts("refunds").alias("refunds"),
        )
        .select("rolled_up", *dimensions, "purchases", "buyers", "revenue", "refunds")
    )


def sales_by_promotion(events: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate each resource's sales by its promotion status as of each sale's arrival time."""
    sales = events.dropna(subset=["resource_id"]).select(
        "resource_id", "received_at", price()
    )
    versions = states.select(
        col("id").alias("resource_id"), "received_at", "request_id", "promotion"
    )
    totals = (
        as_of_join(sales, versions, ["resource_id"], "received_at", "request_id")
        .groupBy("resource_id", "promotion")
        .agg(
            count("*").alias("purchases"),
            count_distinct(received_date()).alias("selling_days"),
            sum_amounts("price").alias("revenue"),
        )
    )
    purchases_per_day = safe_divide("purchases", "selling_days").alias(
        "purchases_per_day"
    )
    return totals.select(
        "resource_id",
        "promotion",
        "purchases",
        "selling_days",
        purchases_per_day,
        "revenue",
    )


@job
def top_providers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten providers by revenue per category and month, with their revenue share."""
    return top_providers(read_feed(spark, tables_dir), read_catalog(spark, tables_dir))


@job
def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute revenue, refunds and buyers for every combination of month, category and country."""
    return cube(read_feed(spark, tables_dir), read_catalog(spark, tables_dir))


@job
def promotion_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each resource's promoted and non-promoted sales."""
    return sales_by_promotion(
        read_feed(spark, tables_dir), read_resource_states(spark, tables_dir)
    )
