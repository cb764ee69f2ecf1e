"""Recommend resources purchased by similar users.

Users are clustered by purchase history, resources are ranked by buyer count within each cluster,
and each user is recommended the top-ranked resources they do not own. This avoids scoring users
against the whole catalog or computing item-to-item similarity.

Tables with a row per user, resource or purchase always use shuffle joins. They compress so well
that Spark would otherwise broadcast them even when they no longer fit in one process's memory.
"""

from datetime import date

from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillroll.functions.times import received_before
from tillroll.jobs import job
from tillroll.operators.joins import shuffled_lookup
from tillroll.operators.ordered import OrderedGroups, row_number
from tillroll.operators.ranking import first_k_per_group
from tillroll.operators.sizing import shuffle_partitions
from tillroll.plans.models.training import (
    DEFAULT_CUTOFF,
    build_kmeans,
    cached_training_set,
)
from tillroll.sources.dimensions import read_feed
from tillroll.workspace import materialize

TASTES = 24
# Number of hash buckets for resource features.
FEATURES = 2**14

_EVERYONE = -1
_PLACES_PER_TASK = 10_000


def cluster_users_by_taste(purchases: DataFrame) -> DataFrame:
    """Assign each user a ``taste`` cluster using k-means on TF-IDF vectors of their purchases."""
    # Pre-hash into a larger bucket space to bound the size of each user's collected list.
    bucket = pmod(xxhash64("resource_id"), lit(16 * FEATURES))
    user_resources = (
        purchases.select("user_id", bucket.alias("code"))
        .distinct()
        .groupBy("user_id")
        .agg(collect_list("code").alias("resources"))
    )
    hashing_tf = HashingTF(
        inputCol="resources", outputCol="owned", numFeatures=FEATURES
    )
    vectors = hashing_tf.transform(user_resources).drop("resources")
    with cached_training_set(vectors, "user_id", purchases.count()) as users:
        if users.isEmpty():
            return users.select("user_id", lit(_EVERYONE).alias("taste"))
        tfidf = IDF(inputCol="owned", outputCol="weighted").fit(users).transform(users)
        normalized = Normalizer(inputCol="weighted", outputCol="features").transform(
            tfidf
        )
        model = build_kmeans(TASTES, "taste", initMode="random", maxIter=12).fit(
            normalized
        )
        return materialize(
            model.transform(normalized).select("user_id", "taste"), "tastes"
        )


def rank_by_taste(
    purchases: DataFrame, user_clusters: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank resources by ``score`` within each cluster and globally, with the rank in ``place``.

    The score is the cluster's buyer count plus a fractional tiebreaker for global popularity.
    """
    global_score = col("buyers") / (col("buyers") + 1)
    clustered_purchases = shuffled_lookup(
        purchases, user_clusters, ["user_id"], how="inner"
    )
    buyer_counts = clustered_purchases.groupBy("taste", "resource_id").count()
    scores = buyer_counts.join(popularity.hint("merge"), "resource_id").unionByName(
        popularity.withColumns({"taste": lit(_EVERYONE), "count": lit(0)})
    )
    scores = scores.select(
        "taste", "resource_id", (col("count") + global_score).alias("score")
    )
    scores = materialize(scores, "scores").withColumn("worse", -col("score"))
    by_cluster = OrderedGroups.of(scores, ["taste"], ["worse", "resource_id"])
    return by_cluster.with_columns(place=row_number()).rows.drop("worse")


def _candidate_positions(
    purchases: DataFrame, user_clusters: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Generate ranks 1 to n + ``k`` for a user with n resources, enough to find ``k`` new ones.

    Uses the ranking of the user's cluster if it is long enough, and the global ranking otherwise.
    """
    users = purchases.groupBy("user_id").agg((count("*") + k).alias("depth"))
    # Safe to broadcast: one row per cluster.
    ranking_lengths = broadcast(
        rankings.groupBy("taste").agg(F.max("place").alias("length"))
    )
    chunk_start = col("first")
    depth = col("depth")
    chunk_end = least(depth, chunk_start + _PLACES_PER_TASK - 1)
    return (
        users.join(user_clusters.hint("merge"), "user_id", "left")
        .join(ranking_lengths, "taste", "left")
        .withColumn(
            "taste", when(depth <= col("length"), col("taste")).otherwise(_EVERYONE)
        )
        .withColumn("first", explode(sequence(lit(1), depth, lit(_PLACES_PER_TASK))))
        .repartition(shuffle_partitions(purchases.sparkSession), "user_id", chunk_start)
        .select(
            "user_id", "taste", explode(sequence(chunk_start, chunk_end)).alias("place")
        )
    )


def recommend(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unpurchased resources for each user in ``events``, ranked by score."""
    purchases = materialize(
        events.select("user_id", "resource_id").dropna().distinct(), "owned"
    )
    popularity = purchases.groupBy("resource_id").agg(count("*").alias("buyers"))
    popularity = materialize(popularity, "popularity")
    user_clusters = cluster_users_by_taste(purchases)
    rankings = materialize(
        rank_by_taste(purchases, user_clusters, popularity), "rankings"
    )
    positions = materialize(
        _candidate_positions(purchases, user_clusters, rankings, k), "places"
    )
    candidates = (
        shuffled_lookup(positions, rankings, ["taste", "place"])
        .join(purchases.hint("merge"), ["user_id", "resource_id"], "left_anti")
        .where(col("resource_id").isNotNull())
    )
    top_k = first_k_per_group(
        candidates, ["user_id"], [desc("score"), asc("resource_id")], k
    )
    return top_k.select("user_id", "position", "resource_id", "score")


@job
def resource_recommendations(
    spark: SparkSession, tables_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten new resources for each user, based on purchases before ``cutoff``."""
    return recommend(read_feed(spark, tables_dir).where(received_before(cutoff)))
