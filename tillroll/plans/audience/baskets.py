"""Market basket analysis. A basket is the set of distinct resources a user buys in one day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, struct

from tillroll.functions.numbers import safe_divide
from tillroll.functions.times import received_date
from tillroll.jobs import job
from tillroll.operators.companions import LARGE_BASKET_SIZE, top_cooccurring_items
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.joins import lookup
from tillroll.sources.dimensions import read_feed
from tillroll.workspace import materialize


def _build_baskets(events: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct ``(basket, item)`` rows and the number of baskets."""
    purchases = (
        events.select("user_id", received_date(), "resource_id").dropna().distinct()
    )
    basket_items = purchases.select(
        struct("user_id", "received_date").alias("basket"),
        col("resource_id").alias("item"),
    )
    basket_items = materialize(basket_items, "baskets")
    return basket_items, basket_items.select("basket.*").distinct().count()


def bought_together(
    events: DataFrame,
    k: int = 5,
    min_count: int = 2,
    bulk_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return each resource's top ``k`` co-purchased resources, with confidence and lift."""
    basket_items, basket_count = _build_baskets(events)
    support = basket_items.groupBy("item").count()
    pairs = top_cooccurring_items(basket_items, k, min_count, bulk_size).join(
        support, "item"
    )
    # The join key is skewed: a best seller is a companion of most resources.
    pairs = lookup(
        pairs,
        support.toDF("companion", "companion_count"),
        ["companion"],
        like=basket_items.withColumnRenamed("item", "companion"),
    )
    confidence = safe_divide("together", "count")
    return pairs.select(
        col("item").alias("resource_id"),
        col("companion").alias("companion_id"),
        "position",
        "together",
        confidence.alias("confidence"),
        safe_divide(
            confidence, safe_divide("companion_count", lit(basket_count))
        ).alias("lift"),
    )


def find_frequent_bundles(
    events: DataFrame, min_baskets: int = 5, support_denominator: int = 5_000
) -> DataFrame:
    """Return the resource sets that meet both the absolute and relative support thresholds.

    A set needs at least ``min_baskets`` baskets and support of ``1 / support_denominator`` or more.
    """
    basket_items, basket_count = _build_baskets(events)
    return frequent_itemsets(
        basket_items, max(min_baskets, -(-basket_count // support_denominator))
    ).select(
        array_join("itemset", ",").alias("bundle"),
        size("itemset").alias("bundle_size"),
        "baskets",
        safe_divide("baskets", lit(basket_count)).alias("support"),
    )


@job
def resources_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each resource, find the five others most often bought by the same user that day."""
    return bought_together(read_feed(spark, tables_dir))


@job
def frequent_resource_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find sets of resources frequently bought together, as bundle candidates."""
    return find_frequent_bundles(read_feed(spark, tables_dir))
