"""Audit whether rankings are driven by many buyers or by repeat purchases from one account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from tillroll.jobs import job
from tillroll.operators.joins import join_aggregate
from tillroll.operators.ranking import rank_distinct_values, top_k_per_group
from tillroll.plans.charts.top_sellers import CHART_SIZE, daily_sales, with_category
from tillroll.sources.dimensions import read_catalog, read_feed


def audit_buyers(
    events: DataFrame, catalog: DataFrame, k: int = CHART_SIZE
) -> DataFrame:
    """Return each top-k entry with its buyer count, top buyer and rank by distinct buyers."""
    per_buyer = daily_sales(
        events.dropna(subset=["process_time", "resource_id"]), "user_id"
    )
    buyer_sort_key = struct((-col("purchases")).alias("fewer"), "user_id")
    sales = per_buyer.groupBy("report_date", "resource_id").agg(
        F.sum("purchases").alias("purchases"),
        count("user_id").alias("buyers"),
        F.min(when(col("user_id").isNotNull(), buyer_sort_key)).alias("keenest"),
    )
    sales = with_category(sales, catalog)
    group_keys = ["report_date", "category_id"]
    rankings = top_k_per_group(sales, group_keys, "purchases", k)
    ranks_by_buyers = rank_distinct_values(
        sales, group_keys, "buyers", "position_by_buyers"
    )
    return join_aggregate(rankings, ranks_by_buyers, [*group_keys, "buyers"]).select(
        *group_keys,
        "resource_id",
        "position",
        "purchases",
        "buyers",
        col("keenest.user_id").alias("top_buyer"),
        zeroifnull(-col("keenest.fewer")).alias("top_buyer_purchases"),
        "position_by_buyers",
    )


@job
def top_ten_buyer_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report buyer concentration for every entry in the daily top ten."""
    return audit_buyers(read_feed(spark, tables_dir), read_catalog(spark, tables_dir))
