"""Level-wise frequent itemset mining with DataFrame aggregations.

Each row is a basket projected onto a frequent prefix (``itemset``), with a suffix (``rest``) of
the items that could still extend it. Unlike an FP-tree, this keeps no per-item state in memory, so
neither a very frequent item nor a very large basket has to fit in one task. Item ids are assigned
in ascending order of support and itemsets are extended only with higher ids, so the most frequent
items have the shortest suffixes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    sha2,
    size,
    sort_array,
    when,
)

from tillroll.operators.companions import LARGE_BASKET_SIZE
from tillroll.operators.joins import lookup
from tillroll.operators.ordered import OrderedGroups, row_number
from tillroll.operators.sizing import shuffle_partitions
from tillroll.workspace import materialize, materialize_with_metric, release


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, bulk_size: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Return each frequent ``itemset`` of two or more items, sorted, with its ``baskets`` count.

    ``basket_items`` must have distinct ``(basket, item)`` rows and is read more than once.
    ``bulk_size`` is the large-basket threshold; it selects the algorithm but not the result.
    """
    support = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent = materialize(
        support.where(col("baskets") >= min_baskets), "frequent-items"
    )
    item_ids = OrderedGroups.of(frequent, [], ["baskets", "item"]).with_columns(
        number=row_number()
    )
    item_ids = materialize(
        item_ids.rows.select("item", col("number").cast("int")), "item-numbers"
    )
    encoded = lookup(basket_items, item_ids, ["item"], how="inner")
    projected = _project_frequent_items(encoded, min_baskets, bulk_size)
    remaining = True
    levels, intermediates = [], []
    while remaining:
        levels.append(_find_frequent_extensions(projected, min_baskets))
        pruned = _prune_infrequent_items(projected, levels[-1]).where(size("rest") > 1)
        pruned, remaining = materialize_with_metric(pruned, "growing", count("*"))
        release(*intermediates)
        projected = _extend_itemsets(pruned)
        intermediates = [pruned]
    itemsets = reduce(DataFrame.unionByName, levels)
    itemsets = itemsets.select(
        array_append("itemset", col("item")).alias("numbers"), "baskets"
    )
    return (
        lookup(itemsets.withColumn("number", explode("numbers")), item_ids, ["number"])
        .groupBy("numbers", "baskets")
        .agg(sort_array(collect_list("item")).alias("itemset"))
        .select("itemset", "baskets")
    )


def _project_frequent_items(
    encoded: DataFrame, min_baskets: int, bulk_size: int
) -> DataFrame:
    """Project deduplicated baskets onto each frequent item; ``copies`` counts identical baskets.

    With a minimum support of 1/n, the number of frequent items is at most n times the mean basket
    size, regardless of input size. This bounds every list collected in this module.
    """
    is_large = col("size") > bulk_size
    baskets, large_basket_count = materialize_with_metric(
        encoded.groupBy("basket")
        .agg(sort_array(collect_list("number")).alias("rest"))
        .where(size("rest") > 1)
        .groupBy("rest", size("rest").alias("size"))
        .agg(count("*").alias("copies")),
        "basket-contents",
        F.sum(when(is_large, col("copies"))),
    )
    baskets = baskets.withColumn("itemset", F.slice("rest", 1, 0))
    projected_small = _extend_itemsets(baskets.where(~is_large))
    projected_large = _extend_itemsets(baskets.where(is_large))
    if not large_basket_count:
        return projected_small
    if large_basket_count < min_baskets:
        # Large baskets alone cannot reach minimum support, so take candidates from small ones.
        pairs = _find_frequent_extensions(
            projected_small, min_baskets - large_basket_count
        )
        projected_large = materialize(
            _project_onto_pairs(baskets.where(is_large), pairs), "bulk-baskets"
        )
    num_partitions = shuffle_partitions(encoded.sparkSession)
    return projected_small.unionByName(
        projected_large.repartition(num_partitions, "itemset")
    )


def _project_onto_pairs(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Project baskets onto each item, limiting suffixes to ``pairs``, without copying baskets."""
    basket_id = sha2(col("rest").cast("string"), 256).alias("basket")
    keyed_baskets = materialize(
        baskets.select(basket_id, "rest", "copies"), "bulk-baskets"
    )
    basket_items = keyed_baskets.select(
        "basket", "copies", explode("rest").alias("item")
    )
    prefixes = basket_items.select("basket", "copies", array("item").alias("itemset"))
    return (
        lookup(pairs, prefixes, ["itemset"], how="inner")
        .join(basket_items, ["basket", "item"], "left_semi")
        .groupBy("basket", "itemset", "copies")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .drop("basket")
    )


def _find_frequent_extensions(projected: DataFrame, min_baskets: int) -> DataFrame:
    """Return the ``(itemset, item)`` extensions found in at least ``min_baskets`` baskets."""
    support = (
        projected.withColumn("item", explode("rest"))
        .groupBy("itemset", "item")
        .agg(F.sum("copies").alias("baskets"))
    )
    return materialize(support.where(col("baskets") >= min_baskets), "itemsets")


def _prune_infrequent_items(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Drop an itemset's infrequent extensions, which cannot be frequent for any superset either."""
    frequent_items = extensions.groupBy("itemset").agg(
        collect_list("item").alias("usable")
    )
    suffix = array_intersect("rest", "usable").alias("rest")
    return lookup(projected, frequent_items, ["itemset"]).select(
        "itemset", suffix, "copies"
    )


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    return projected.select("*", posexplode("rest").alias("at", "item")).select(
        array_append("itemset", col("item")).alias("itemset"),
        F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
        "copies",
    )
