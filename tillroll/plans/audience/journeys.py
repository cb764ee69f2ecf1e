"""Purchase journey analysis: transitions between each user's consecutive purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, nullif, when

from tillroll.functions.numbers import total
from tillroll.jobs import job
from tillroll.operators.graphs import page_rank
from tillroll.operators.ordered import OrderedGroups, lag
from tillroll.sources.dimensions import read_feed
from tillroll.workspace import materialize


def count_transitions(events: DataFrame) -> DataFrame:
    """Count how often a user purchased ``target`` immediately after ``source``.

    ``source`` is null for a user's first purchase and for a repeat of the previous resource.
    """
    purchases = (
        events.select("user_id", "delivery_id", "resource_id").dropna().distinct()
    )
    journeys = OrderedGroups.of(purchases, ["user_id"], ["delivery_id"], like=events)
    target = col("resource_id")
    return (
        journeys.with_columns(before=lag(target))
        .rows.groupBy(
            nullif(col("before"), target).alias("source"), target.alias("target")
        )
        .agg(count("*").alias("weight"))
    )


def journey_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each resource's PageRank and inbound transition count in the transition graph."""
    transitions = materialize(count_transitions(events), "steps")
    is_edge = col("source").isNotNull()
    nodes = transitions.groupBy(col("target").alias("node")).agg(
        total(when(is_edge, col("weight"))).alias("inbound")
    )
    ranked = page_rank(nodes, transitions.where(is_edge), iterations, damping)
    return ranked.withColumnRenamed("node", "resource_id")


@job
def resource_journey_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score resources by PageRank over purchase transitions."""
    return journey_rank(read_feed(spark, tables_dir))
