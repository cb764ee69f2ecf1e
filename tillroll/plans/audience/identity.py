"""Identity resolution for user profiles, which are keyed by raw email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from tillroll.functions.text import folded
from tillroll.jobs import job
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize


def persons(profiles: DataFrame) -> DataFrame:
    """Assign each profile to a cluster, linked transitively by shared id or normalized email.

    Variants of an email address are normalized to a single node up front. Addresses that share
    an id are linked to that id's minimum address rather than pairwise.
    """
    addresses = profiles.select("email", "id", folded("email").alias("node"))
    with_id = addresses.where(col("id").isNotNull())
    min_nodes = with_id.groupBy("id").agg(F.min("node").alias("least"))
    components = connected_components(
        lookup(with_id, min_nodes, ["id"]).select("node", "least")
    )

    cluster_id = coalesce("component", "node").alias("person")
    clustered = lookup(addresses, components, ["node"]).select(
        "email", "id", cluster_id
    )
    clustered = materialize(clustered, "persons")
    summary = clustered.groupBy("person").agg(
        F.min("email").alias("person_email"),
        count("*").alias("profiles"),
        count_distinct("id").alias("user_ids"),
    )
    return lookup(clustered, summary, ["person"]).drop("person")


@job
def user_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the user profiles that belong to the same person."""
    return persons(read_table(spark, tables_dir, "user_profiles"))
