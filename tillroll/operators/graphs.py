"""Iterative graph algorithms. Each step is materialized, so executor loss costs only one step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import total
from tillroll.operators.joins import lookup
from tillroll.operators.sizing import partitions_for_rows
from tillroll.operators.skew import Salting
from tillroll.workspace import cached, materialize, materialize_with_metric, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``.

    A component is identified by its smallest node, which has no row of its own in the output.
    This alternates the large-star and small-star steps of Kiveris et al. (2014), which flatten a
    chain in a logarithmic number of iterations.
    """
    oriented = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "high", "low"
    )
    current_edges = materialize(
        oriented.where(col("high") != col("low")).distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = materialize(
            _small_star(_large_star(current_edges), like=current_edges), "links"
        )
        release(previous_edges)
    return current_edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = lookup(edges, min_neighbours, ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, min_neighbours, ["high"], like)
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every high endpoint has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("is_high")
    )
    return degrees.where(col("is_high") & (col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add the weighted PageRank ``score`` to ``nodes``, which has one row per ``node``.

    ``edges`` has ``source``, ``target`` and ``weight`` and is read more than once. Dangling nodes
    distribute their score uniformly. Since scores sum to 1, the mass not propagated along edges
    forms a base score shared by all nodes, so only the edge contributions need to be stored.
    """
    # Numeric ids are cheaper to join and shuffle than node names.
    nodes, node_count = materialize_with_metric(
        nodes.withColumn("number", monotonically_increasing_id()), "nodes", count("*")
    )
    node_count = max(node_count, 1)
    transitions, edge_count = materialize_with_metric(
        _build_transition_weights(nodes, edges), "edges", count("*")
    )
    salting = Salting.measure(transitions, ["number"])
    join_keys = salting.join_keys
    # Partition and sort the edges once, so each iteration shuffles only the contributions.
    by_source = salting.spread(transitions).repartition(
        partitions_for_rows(nodes.sparkSession, edge_count), *join_keys
    )
    with cached(by_source.sortWithinPartitions(*join_keys)) as weights:
        base_score, contribs = 1 / node_count, nodes.limit(0).select(
            "number", lit(0.0).alias("flow")
        )
        for _ in range(iterations):
            # Keep ``base_score`` outside the sums so iterations reuse the edges' generated code.
            incoming_score = base_score * F.sum("share") + total(
                col("flow") * col("share")
            )
            next_contribs = (
                weights.join(salting.replicate(contribs), join_keys, "left")
                .groupBy(col("to").alias("number"))
                .agg((damping * incoming_score).alias("flow"))
            )
            previous_contribs = contribs
            contribs, total_contrib = materialize_with_metric(
                next_contribs, "flows", total("flow")
            )
            release(previous_contribs)
            base_score = (1 - total_contrib) / node_count
    release(transitions)
    scored = nodes.join(contribs, "number", "left")
    return scored.withColumn("score", base_score + zeroifnull("flow")).drop(
        "number", "flow"
    )


def _build_transition_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from node id ``number`` to node id ``to``."""
    sources = (
        edges.groupBy("source")
        .agg(F.sum("weight").alias("outgoing"))
        .join(nodes.select(col("node").alias("source"), "number"), "source")
    )
    targets = nodes.select(col("node").alias("target"), col("number").alias("to"))
    outgoing_edges = lookup(edges, sources, ["source"])
    return lookup(outgoing_edges, targets, ["target"], like=edges).select(
        "number", "to", (col("weight") / col("outgoing")).alias("share")
    )
