"""Test operators against brute-force results on skewed data (one key has a third of the rows)."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.compare import assert_rows, get_physical_plan
from tests.samples import LARGE_SCALE_CONF, make_df, settings
from tillroll.operators import joins, ordered
from tillroll.operators.as_of import as_of_join
from tillroll.operators.companions import top_cooccurring_items
from tillroll.operators.graphs import connected_components, page_rank
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.latest import latest_per_key, filter_from_first_match
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.sizing import fits_broadcast, repartition_if_small
from tillroll.operators.skew import MIN_SLICE_ROWS_SETTING, Salting
from tillroll.operators.spans import assign_sessions, split_spans
from tillroll.workspace import materialize

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}


def skewed_keys(count: int, hot_key) -> list:
    rng = Random(count)
    return [
        hot_key if n % 3 == 0 else rng.choice([None, *"abcdefghijklm"])
        for n in range(count)
    ]


def make_skewed_df(spark):
    return spark.range(30_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 1000)
    )


def largest_partition_share(df) -> float:
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_top_k_uses_dense_rank_with_nulls_last(spark):
    counts = [("a", 5), ("a", 5), ("a", 3), ("a", 3), ("a", 1), (None, 2), (None, None)]
    top_df = top_k_per_group(
        make_df(spark, "group string, sold int", counts), ["group"], "sold", 2
    )
    assert "WindowGroupLimit" in get_physical_plan(top_df)
    assert_rows(
        top_df, [("a", 5, 1)] * 2 + [("a", 3, 2)] * 2 + [(None, 2, 1), (None, None, 2)]
    )


def test_latest_per_key_returns_entire_latest_row(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        (None, None, "x"),
        (None, 0, "y"),
        ("b", None, "z"),
    ]
    df = make_df(spark, "key string, sequence int, value string", rows)
    assert_rows(
        latest_per_key(df, ["key"], "sequence", writes=F.count("*")),
        [("a", 2, None, 2), (None, 0, "y", 2), ("b", None, "z", 1)],
    )


def test_filter_from_first_match_pushes_down_lower_bound(spark, out):
    spark.range(10).write.parquet(out)
    recent_df = filter_from_first_match(
        spark.read.parquet(out), col("id").isin(7, 8), "id"
    )
    assert "GreaterThanOrEqual(id,7)" in get_physical_plan(recent_df)
    assert_rows(recent_df, [(7,), (8,), (9,)])


@pytest.mark.parametrize(
    "rows, shuffles", [(10, False), (10**6, True), (10**12, False)]
)
def test_repartitions_only_when_input_underutilizes_cores(spark, rows, shuffles):
    enough_cores = spark.sparkContext.defaultParallelism >= 4
    assert (
        "Exchange" in get_physical_plan(repartition_if_small(spark.range(rows)))
    ) == (shuffles and enough_cores)


@pytest.mark.parametrize("hot", ["a", None])
def test_lookup_does_not_drop_or_duplicate_rows(spark, at_any_size, hot):
    keys = skewed_keys(300, hot)
    mapping = {"a": 1, "b": 2, None: 3}
    df = make_df(spark, "key string", zip(keys))
    joined_df = joins.lookup(
        df, make_df(spark, "key string, value int", mapping.items()), ["key"]
    )
    assert_rows(joined_df, [(key, mapping.get(key)) for key in keys])


def test_lookup_salts_hot_key_when_broadcast_is_disabled(spark, as_if_huge):
    with settings(spark, MANY_PARTITIONS_CONF):
        lookup_df = spark.range(1000).select(
            col("id").alias("key"), lit(1).alias("value")
        )
        joined_df = joins.lookup(make_skewed_df(spark), lookup_df, ["key"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert largest_partition_share(joined_df) < 0.15


def test_lookup_does_not_broadcast_large_highly_compressed_input(spark):
    df = materialize(spark.range(0, 100_000, 1, 1).selectExpr("id % 8 AS key"), "rows")
    lookup_df = materialize(
        spark.range(20_000).selectExpr("id AS key", "hash(id) AS value"), "table"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        joined_df = joins.lookup(df, lookup_df, ["key"]).where(col("value").isNotNull())
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert joined_df.count() == 100_000


def test_salt_is_unaffected_by_floating_point_rounding(spark, as_if_huge):
    salting = Salting.measure(make_skewed_df(spark), ["key"])
    first_df, second_df = [
        salting.spread(make_skewed_df(spark).withColumn("sum", lit(total))).drop("sum")
        for total in (0.1 + 0.2, 0.3)
    ]
    assert salting.hot
    assert_rows(second_df, first_df.collect())


def test_join_aggregate_broadcasts_small_aggregate_of_large_input(spark):
    df = spark.range(3_000_000).select((col("id") % 3).alias("key"))
    assert not fits_broadcast(df)
    assert "hashpartitioning" not in get_physical_plan(
        joins.join_aggregate(df, df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("limit, broadcasts", [(2, True), (1, False)])
def test_prefilter_broadcasts_keys_only_within_limit(
    spark, as_if_huge, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    df = make_df(spark, "key string", zip(["a", "a", "b", None]))
    filtered_df = joins.prefilter_by_keys(
        df, make_df(spark, "key string", zip(["a", None])), ["key"]
    )
    assert ("Broadcast" in get_physical_plan(filtered_df)) == broadcasts
    assert_rows(filtered_df, zip(["a", "a", None]))


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "one_group"])
def test_ordered_groups_match_native_window_functions(spark, at_any_size, keys):
    rng = Random(0)
    values = [rng.choice([None, rng.randrange(-9, 99)]) for _ in range(400)]
    rows = zip(skewed_keys(400, None), [None, *rng.sample(range(999), 399)], values)
    df = make_df(spark, "key string, at int, value int", rows)
    window = Window.partitionBy(*keys).orderBy("at")
    expected_df = df.select(
        "*",
        row_number().over(window),
        zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.max("value").over(Window.partitionBy(*keys)),
        lag("value").over(window),
        lead("value").over(window),
    )
    groups = ordered.OrderedGroups.of(df, keys, ["at"]).with_columns(
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        best=ordered.running_max("value"),
        best_before=ordered.max_before("value"),
        best_of_all=ordered.group_max("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
    )
    assert_rows(groups.rows, expected_df.collect())


def test_ordered_groups_split_hot_key_across_partitions(spark, as_if_huge):
    with settings(spark, MANY_PARTITIONS_CONF):
        groups = ordered.OrderedGroups.of(make_skewed_df(spark), ["key"], ["id"])
        assert (
            largest_partition_share(groups.with_columns(n=ordered.row_number()).rows)
            < 0.15
        )


def test_as_of_join_selects_highest_sequence_at_or_before_row_time(spark, at_any_size):
    rng = Random(0)
    rows = [(key, rng.randrange(20)) for key in skewed_keys(300, "a")] + [
        ("a", 7)
    ] * 100
    versions = [
        (key, rng.choice([None, *range(20)]), sequence, rng.choice([None, "x", "y"]))
        for sequence, key in enumerate(skewed_keys(60, "a"))
    ]

    def get_version_as_of(key, at) -> tuple:
        matches = [
            v[2:]
            for v in versions
            if key is not None and v[0] == key and (v[1] or 0) <= at
        ]
        return max(matches, default=(None, None))

    joined_df = as_of_join(
        make_df(spark, "key string, at int", rows),
        make_df(spark, "key string, at int, sequence int, value string", versions),
        ["key"],
        "at",
        "sequence",
    )
    assert_rows(joined_df, [row + get_version_as_of(*row) for row in rows])


def test_spans_are_split_at_unit_boundaries(spark):
    spans_df = make_df(spark, "start long, length int", [(-5, 15), (20, 1), (None, 5)])
    segments_df = split_spans(spans_df, "start", "length", 10).select(
        "piece_start", "piece_end"
    )
    assert_rows(segments_df, [(-5, 0), (0, 10), (20, 21)])


def test_session_gap_is_measured_from_latest_end_time(spark):
    spans_df = make_df(
        spark, "start int, end int", [(0, 100), (5, 6), (110, 110), (121, 130)]
    )
    sessions_df = assign_sessions(
        ordered.OrderedGroups(spans_df, [], ["start"]), "end", lit(10)
    )
    assert_rows(
        sessions_df.select("start", "session_start"),
        [(0, 0), (5, 0), (110, 0), (121, 121)],
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 140)],
        (200, 200),
    ]
    assert_rows(
        connected_components(make_df(spark, "a int, b int", edges)),
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in [*range(101, 140), 150]],
    )


def test_page_rank_matches_power_iteration(spark, at_any_size):
    nodes = range(40)
    edges = [(0, node, node) for node in range(1, 30)] + [
        (node, 0, 1) for node in range(20, 35)
    ]
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 40)
    for _ in range(4):
        contribs = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / 40
        )
        for source, target, weight in edges:
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / 40 + 0.85 * contrib for node, contrib in contribs.items()
        }
    edges_df = make_df(spark, "source int, target int, weight int", edges)
    assert_rows(
        page_rank(make_df(spark, "node int", zip(nodes)), edges_df, 4, 0.85),
        scores.items(),
    )


@pytest.fixture
def baskets() -> list[list[int]]:
    rng = Random(0)
    sizes = [1, 2, 3, 4] * 25 + [20, 25, 30]
    return [sorted({0, *rng.sample(range(max(12, size + 10)), size)}) for size in sizes]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, "basket int, item int", rows)


@pytest.mark.parametrize("bulk_size", [100, 6])
def test_top_cooccurring_items_match_brute_force(spark, baskets, bulk_size):
    candidates = defaultdict(list)
    for (item, other), n in Counter(
        p for items in baskets for p in permutations(items, 2)
    ).items():
        if n >= 2:
            candidates[item].append((-n, other))
    expected = [
        (item, other, -negated_count, rank)
        for item, others in candidates.items()
        for rank, (negated_count, other) in enumerate(sorted(others)[:3], 1)
    ]
    assert_rows(
        top_cooccurring_items(make_basket_items_df(spark, baskets), 3, 2, bulk_size),
        expected,
    )


def test_candidate_pair_count_is_linear_with_large_baskets_and_hot_item(
    spark, monkeypatch
):
    num_items, candidate_counts = 1200, []
    small_baskets = [
        [0, *range(start, start + 10)] for start in range(1, num_items, 10)
    ]

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        candidate_counts.append(materialized_df.count() if label == "proposed" else 0)
        return materialized_df

    monkeypatch.setattr(
        "tillroll.operators.companions.materialize", materialize_and_count
    )
    basket_items_df = make_basket_items_df(
        spark, [range(num_items + 1), *small_baskets] * 2
    )
    with settings(spark, LARGE_SCALE_CONF | {MIN_SLICE_ROWS_SETTING: "100"}):
        top_df = top_cooccurring_items(basket_items_df, 1, 2, bulk_size=8)
        assert_rows(
            top_df,
            [(0, 1, 4, 1)] + [(item, 0, 4, 1) for item in range(1, num_items + 1)],
        )
    assert sum(candidate_counts) < 25 * num_items


def test_frequent_itemsets_with_hot_item_and_large_basket(spark, as_if_huge):
    baskets = [["hot", f"i{n}"] for n in range(300)] * 2 + [
        ["hot", *(f"i{n}" for n in range(300))]
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    itemsets_df = frequent_itemsets(
        make_df(spark, "basket int, item string", rows), 3, bulk_size=8
    )
    assert_rows(itemsets_df, [(["hot", f"i{n}"], 3) for n in range(300)])


@pytest.mark.parametrize("bulk_size", [100, 6, 3])
def test_frequent_itemsets_match_brute_force(spark, baskets, bulk_size):
    frequent_items = {
        item for item in range(40) if sum(item in items for items in baskets) >= 5
    }
    support = Counter(
        subset
        for items in baskets
        for size in range(2, len(frequent_items) + 1)
        for subset in combinations(
            [item for item in items if item in frequent_items], size
        )
    )
    assert_rows(
        frequent_itemsets(make_basket_items_df(spark, baskets), 5, bulk_size),
        [(list(subset), count) for subset, count in support.items() if count >= 5],
    )
