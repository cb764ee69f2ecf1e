"""Exact top-k item co-occurrence for baskets of any size.

Pairs are enumerated only in baskets of bounded size, so the pair count grows linearly with the
input rather than quadratically. Large baskets use a pruned search instead: each item scans
candidates in companion id order, excludes its largest baskets from candidate generation as its
top-k threshold rises, and stops once no remaining candidate can enter its top k.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillroll.operators.joins import lookup
from tillroll.operators.ordered import OrderedGroups, row_number
from tillroll.operators.ranking import first_k_per_group
from tillroll.operators.sizing import shuffle_partitions
from tillroll.workspace import materialize, materialize_with_metric, release

LARGE_BASKET_SIZE = 128
_RANGE_GROWTH_FACTOR = 4


def top_cooccurring_items(
    basket_items: DataFrame, k: int, min_count: int, bulk_size: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Return each item's top ``k`` co-occurring items, breaking ties by lowest companion id.

    The output columns are ``item``, ``companion``, ``together`` and ``position``.
    ``basket_items`` must have distinct ``(basket, item)`` rows and is read more than once.
    ``bulk_size`` is the large-basket threshold; it selects the algorithm but not the result.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets, large_basket_count = materialize_with_metric(
        sizes.where(col("size") > bulk_size), "bulk-baskets", count("*")
    )
    if not large_basket_count:
        return _top_k_pairs(_symmetrize_pairs(_count_pairs(basket_items)), k, min_count)

    with_size = lookup(basket_items, large_baskets, ["basket"])
    large_basket_items = materialize(
        with_size.where(col("size").isNotNull()), "bulk-members"
    )
    support = materialize(
        large_basket_items.groupBy("item").agg(count("*").alias("reach")), "bulk-reach"
    )
    pair_counts = _add_large_basket_counts(
        _count_pairs(with_size.where(col("size").isNull())), large_basket_items, support
    )
    large_basket_pairs = _search_large_baskets(
        large_basket_items, support, k, min_count, bulk_size
    )
    # If both paths find a pair, ``pair_counts`` already has its full count, so take the max.
    pairs = _symmetrize_pairs(pair_counts).unionByName(
        large_basket_pairs.drop("position")
    )
    pairs = pairs.groupBy("item", "companion").agg(F.max("together").alias("together"))
    return _top_k_pairs(pairs, k, min_count)


def _top_k_pairs(pairs: DataFrame, k: int, min_count: int) -> DataFrame:
    frequent = pairs.where(col("together") >= min_count)
    return first_k_per_group(
        frequent, ["item"], [desc("together"), asc("companion")], k
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences of each unordered item pair. All baskets must be small."""
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    remaining_items = F.slice("items", col("at") + 2, size("items"))
    return (
        baskets.select("items", posexplode("items").alias("at", "item"))
        .select("item", explode(remaining_items).alias("companion"))
        .groupBy("item", "companion")
        .agg(count("*").alias("together"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = struct(col("companion").alias("item"), col("item").alias("companion"))
    return pairs.select(inline(array(struct("item", "companion"), swapped)), "together")


def _add_large_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame, support: DataFrame
) -> DataFrame:
    """Add large-basket counts to known pairs by probing the baskets of the less frequent item."""
    pairs = materialize(pairs, "pairs")
    with_support = lookup(pairs, support, ["item"])
    with_support = lookup(
        with_support, support.toDF("companion", "its_reach"), ["companion"], like=pairs
    )
    rarer_first = when(col("reach") <= col("its_reach"), array("item", "companion"))
    rarer_first = rarer_first.otherwise(array("companion", "item"))
    probes = (
        with_support.dropna()
        .select(rarer_first[0], rarer_first[1])
        .toDF("item", "companion")
    )
    matches = _probe_baskets(
        materialize(probes, "probes"), large_basket_items, large_basket_items
    ).select(
        least("item", "companion").alias("item"),
        greatest("item", "companion").alias("companion"),
        lit(1).alias("together"),
    )
    combined = pairs.unionByName(matches)
    return combined.groupBy("item", "companion").agg(
        F.sum("together").alias("together")
    )


def _probe_baskets(
    pairs: DataFrame, probe_items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Emit each pair once per basket of its item in ``probe_items`` that contains the companion."""
    items = probe_items.select("item", "basket")
    candidates = lookup(pairs.select("item", "companion"), items, ["item"], how="inner")
    companions = basket_items.select("basket", col("item").alias("companion"))
    return candidates.join(companions, ["basket", "companion"], "left_semi")


def _search_large_baskets(
    large_basket_items: DataFrame,
    support: DataFrame,
    k: int,
    min_count: int,
    bulk_size: int,
) -> DataFrame:
    """Find each item's top ``k`` companions in large baskets only, scanning growing id ranges.

    Higher ids lose ties, so a candidate is counted only if its support exceeds the item's current
    k-th count. An item's search ends once that count equals its own support.
    A companion that occurs in ``needed`` of an item's baskets must occur outside the
    ``needed - 1`` largest. Only the smaller baskets therefore generate candidates, and the largest
    are probed just to complete their counts.
    """
    eligible = OrderedGroups.of(support.where(col("reach") >= min_count), [], ["item"])
    items, item_count = materialize_with_metric(
        eligible.with_columns(place=row_number()).rows, "bulk-items", count("*")
    )
    # Salt each basket across tasks in proportion to its size.
    num_salts = least(
        ceil(col("size") / bulk_size),
        lit(shuffle_partitions(large_basket_items.sparkSession)),
    )
    basket_items = lookup(large_basket_items, items, ["item"], how="inner").withColumn(
        "ways", num_salts
    )
    basket_items = materialize(basket_items, "bulk-search")
    by_size = basket_items.withColumn("smallness", -col("size"))
    ranked = OrderedGroups.of(by_size, ["item"], ["smallness", "basket"]).with_columns(
        rank=row_number()
    )
    salt = pmod(F.hash("item"), "ways").alias("way")
    threshold = lit(min_count).alias("needed")
    active = ranked.rows.select("basket", "item", "reach", "rank", salt, threshold)
    generates_candidates = col("rank") >= col("needed")
    top_pairs = _top_k_pairs(_count_pairs(basket_items.limit(0)), k, min_count)
    offset, range_size = 0, bulk_size
    while offset < item_count and not active.isEmpty():
        companions = basket_items.where(
            col("place").between(offset + 1, offset + range_size)
        ).select(
            "basket",
            col("item").alias("companion"),
            col("reach").alias("its_reach"),
            explode(sequence(lit(0), col("ways") - 1)).alias("way"),
        )
        candidates = (
            active.where(generates_candidates)
            .repartition(
                shuffle_partitions(large_basket_items.sparkSession), "basket", "way"
            )
            .join(companions, ["basket", "way"])
            .where(
                (col("its_reach") >= col("needed")) & (col("item") != col("companion"))
            )
            .groupBy("item", "companion")
            .agg(count("*").alias("together"))
        )
        candidates = materialize(candidates, "proposed")
        matches = _probe_baskets(
            candidates, active.where(~generates_candidates), basket_items
        )
        pair_counts = (
            candidates.union(matches.select("item", "companion", lit(1)))
            .groupBy("item", "companion")
            .agg(F.sum("together").alias("together"))
        )
        stale_dfs = top_pairs, active, candidates
        top_pairs = materialize(
            _top_k_pairs(
                top_pairs.drop("position").unionByName(pair_counts), k, min_count
            ),
            "best",
        )
        kth_counts = top_pairs.where(col("position") == k).select("item", "together")
        with_threshold = lookup(
            active, kth_counts, ["item"], like=basket_items
        ).withColumn("needed", coalesce(col("together") + 1, "needed"))
        active = materialize(
            with_threshold.drop("together").where("needed <= reach"), "seeking"
        )
        release(*stale_dfs)
        offset = offset + range_size
        range_size = range_size * _RANGE_GROWTH_FACTOR
    return top_pairs
