"""List prices, inferred from sales because the catalog does not store them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, nullif, struct

from tillroll.functions.numbers import price
from tillroll.functions.times import received_date
from tillroll.jobs import job
from tillroll.sources.dimensions import read_feed


def build_price_history(events: DataFrame) -> DataFrame:
    """Group each resource's consecutive selling days into periods with the same daily price.

    The daily price is the day's most frequent price, with ties broken by the highest price.
    Sales are aggregated first, so the windows process one row per resource and selling day.
    """
    sales = events.select("resource_id", received_date(), price())
    daily_prices = (
        sales.where(col("resource_id").isNotNull() & (col("price") > 0))
        .groupBy("resource_id", "received_date", "price")
        .count()
        .groupBy("resource_id", "received_date")
        .agg(F.max(struct("count", "price"))["price"].alias("price"))
    )
    resource_window = Window.partitionBy("resource_id").orderBy("received_date")
    changed_from = nullif(lag("price").over(resource_window), col("price"))
    return (
        daily_prices.withColumn("changed_from", changed_from)
        .withColumn("spell", count("changed_from").over(resource_window))
        .groupBy("resource_id", "spell")
        .agg(
            F.min("received_date").alias("first_date"),
            F.max("received_date").alias("last_date"),
            count("*").alias("selling_days"),
            F.max("price").alias("price"),
            F.max("changed_from").alias("previous_price"),
        )
        .drop("spell")
    )


@job
def resource_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each resource's list-price history from its sales."""
    return build_price_history(read_feed(spark, tables_dir))
