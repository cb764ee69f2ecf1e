"""Rankings of the best-selling resources by category or country.

Positions are dense ranks, so tied resources share a position and a ranking can exceed ``k`` rows.
Sales are aggregated before any joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, isnotnull, lit, when

from tillroll.functions.numbers import total
from tillroll.functions.times import real_date, report_date, report_month
from tillroll.jobs import job
from tillroll.operators.joins import null_safe_join, join_aggregate
from tillroll.operators.ranking import rank_distinct_values, top_k_per_group
from tillroll.operators.sizing import materialize_if_large
from tillroll.sources.dimensions import read_catalog, read_dimensions, read_feed
from tillroll.workspace import materialize

CHART_SIZE = 10
CHART_COLUMNS = (
    "position",
    "category_id",
    "category_name",
    "resource_id",
    "resource_name",
)


def daily_sales(events: DataFrame, *more_keys: str) -> DataFrame:
    """Count purchases per processing date and resource."""
    grouped = events.groupBy(report_date(), "resource_id", *more_keys)
    return grouped.agg(count("*").alias("purchases"))


def calendar_sales(events: DataFrame) -> DataFrame:
    """Return :func:`daily_sales` with dates parsed for date arithmetic.

    Rows with an invalid date or a null resource ID are dropped.
    """
    sales = daily_sales(events).withColumn("report_date", real_date("report_date"))
    # Referencing the count prevents predicate pushdown, so the filter runs per group, not per event.
    valid_count = when(
        isnotnull("report_date") & isnotnull("resource_id"), col("purchases")
    )
    return sales.where(valid_count > 0)


def with_category(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``category_id`` to aggregated sales for ranking; it is null for unmatched resources."""
    categories = catalog.select("resource_id", "category_id")
    return materialize_if_large(
        null_safe_join(sales, categories, ["resource_id"], "left"), "sales"
    )


def rank_by_category(
    sales: DataFrame,
    catalog: DataFrame,
    categories: DataFrame,
    k: int = CHART_SIZE,
    period: str = "report_date",
) -> DataFrame:
    """Return the top ``k`` per category and period, given purchases per period and resource.

    Rows with a null resource ID get a null purchase count, so they rank last.
    """
    period_sales = sales.where(col(period).isNotNull()).withColumn(
        "purchases", when(col("resource_id").isNotNull(), col("purchases"))
    )
    categorized_sales = with_category(period_sales, catalog)
    rankings = top_k_per_group(
        categorized_sales, [period, "category_id"], "purchases", k
    )
    return (
        rankings.join(
            catalog.select("resource_id", "resource_name"), "resource_id", "left"
        )
        .join(categories, "category_id", "left")
        .select(period, *CHART_COLUMNS, "purchases")
    )


def rank_by_calendar_date(
    events: DataFrame, catalog: DataFrame, k: int = CHART_SIZE
) -> DataFrame:
    """Return the top ``k`` per category and valid date, without resource or category names."""
    sales = with_category(calendar_sales(events), catalog)
    return top_k_per_group(sales, ["report_date", "category_id"], "purchases", k)


def rank_by_country(
    events: DataFrame, catalog: DataFrame, k: int = CHART_SIZE
) -> DataFrame:
    """Return the top ``k`` per country and month, with each entry's global rank."""
    valid_events = events.dropna(subset=["event_time", "resource_id"])
    by_country = valid_events.groupBy(report_month(), "country_code", "resource_id")
    sales = materialize(by_country.agg(count("*").alias("purchases")), "sales")
    global_sales = sales.groupBy("report_month", "resource_id").agg(
        F.sum("purchases").alias("worldwide")
    )
    global_ranks = rank_distinct_values(
        global_sales, ["report_month"], "worldwide", "world_position"
    )
    rankings = top_k_per_group(sales, ["report_month", "country_code"], "purchases", k)
    rankings = rankings.join(global_sales, ["report_month", "resource_id"])
    return (
        join_aggregate(rankings, global_ranks, ["report_month", "worldwide"])
        .join(catalog, "resource_id", "left")
        .select(
            "report_month",
            "country_code",
            "resource_id",
            "resource_name",
            "purchases",
            "position",
            "world_position",
        )
    )


def rank_over_trailing_window(
    events: DataFrame, catalog: DataFrame, window_days: int = 7, k: int = CHART_SIZE
) -> DataFrame:
    """Return the top ``k`` per category over a trailing window, for each date with sales."""
    sales = materialize_if_large(calendar_sales(events), "sales")
    # Repartition by resource so the catalog join and the aggregation share one shuffle.
    by_resource = sales.repartition("resource_id").join(catalog, "resource_id", "left")
    rolling_sales = (
        by_resource.withColumn("age", explode(lit(list(range(window_days)))))
        .withColumn("report_date", date_add("report_date", "age"))
        .groupBy("report_date", "category_id", "resource_id")
        .agg(
            F.sum("purchases").alias("week_purchases"),
            total(when(col("age") == 0, col("purchases"))).alias("day_purchases"),
        )
    )
    rolling_sales = materialize_if_large(rolling_sales, "weeks")
    rankings = top_k_per_group(
        rolling_sales, ["report_date", "category_id"], "week_purchases", k
    )
    return join_aggregate(
        rankings, sales.select("report_date").distinct(), ["report_date"]
    )


@job
def top_sellers_daily(
    spark: SparkSession, tables_dir: str, k: int = CHART_SIZE
) -> DataFrame:
    """Return the best-selling resources per category and day, with their purchase counts."""
    sales = daily_sales(read_feed(spark, tables_dir))
    return rank_by_category(sales, *read_dimensions(spark, tables_dir), k)


@job
def top_sellers_monthly(
    spark: SparkSession, tables_dir: str, k: int = CHART_SIZE
) -> DataFrame:
    """Return the best-selling resources per category and usage report month."""
    by_month = read_feed(spark, tables_dir).groupBy(report_month(), "resource_id")
    sales = by_month.agg(count("*").alias("purchases"))
    return rank_by_category(
        sales, *read_dimensions(spark, tables_dir), k, period="report_month"
    )


@job
def top_sellers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each country's monthly best sellers with their global rank."""
    return rank_by_country(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir)
    )


@job
def top_sellers_trailing_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily rankings by trailing seven-day purchases, which smooths out daily noise."""
    return rank_over_trailing_window(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir)
    )
