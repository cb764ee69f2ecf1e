"""Impute missing resource categories and usage durations.

Both models also predict a holdout set of known values so that they can be evaluated.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    right,
    when,
    zeroifnull,
)

from tillroll.functions.times import SECONDS_PER_DAY, is_valid_duration
from tillroll.jobs import job
from tillroll.operators.joins import lookup
from tillroll.sources.dimensions import read_catalog, read_categories, read_feed
from tillroll.workspace import materialize, materialize_with_metric

# Number of hash buckets for word features.
WORD_FEATURES = 2**15
# Weight of the prior, in rows, when smoothing a group's mean.
PRIOR_ROWS = 3


def suggest_categories(
    catalog: DataFrame, categories: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict a category from the name of each resource that has no valid one or is held out."""
    valid_categories = categories.select("category_id", lit(True).alias("listed"))
    resources = lookup(
        catalog.select("resource_id", "resource_name", "category_id"),
        valid_categories,
        ["category_id"],
    )
    name = lower(coalesce("resource_name", lit("")))
    words = array_distinct(regexp_extract_all(name, lit(r"[\p{L}\p{N}]+"), 0))
    is_labelled = col("listed").isNotNull()
    resources, train_count = materialize_with_metric(
        resources.select(
            col("resource_id").alias("id"),
            "category_id",
            words.alias("words"),
            (is_labelled & is_holdout).alias("held_out"),
            (is_labelled & ~is_holdout).alias("trains"),
        ),
        "resource-words",
        count_if("trains"),
    )
    inference_df = resources.where(~col("trains")).drop("category_id")
    suggestion = lit(None).cast("string")
    confidence = lit(0.0)
    if train_count:
        stages = [
            StringIndexer(
                inputCol="category_id", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=WORD_FEATURES
            ),
            NaiveBayes(smoothing=0.02),
        ]
        indexer, hashing_tf, classifier = (
            Pipeline(stages=stages).fit(resources.where("trains")).stages
        )
        inference_df = classifier.transform(hashing_tf.transform(inference_df))
        suggestion = lit(indexer.labels)[col("prediction").cast("int")]
        confidence = array_max(vector_to_array("probability"))
    return inference_df.select(
        "id",
        "held_out",
        suggestion.alias("suggested_category_id"),
        confidence.alias("confidence"),
    )


def _smoothed_mean(value_sum: Column, count: Column, prior: Column) -> Column:
    return (value_sum + PRIOR_ROWS * prior) / (count + PRIOR_ROWS)


def estimate_durations(
    feed: DataFrame, catalog: DataFrame, is_holdout: Column
) -> DataFrame:
    """Estimate the duration in seconds of each delivery that has none or is held out.

    Log duration is modelled as the resource mean plus a per-user bias. Resource means with little
    data are shrunk towards the category mean, and category means towards the global mean.
    """
    is_valid = is_valid_duration("duration")
    is_holdout = coalesce(is_holdout, lit(False))
    deliveries = feed.select(
        "delivery_id",
        "resource_id",
        "user_id",
        when(is_valid & ~is_holdout, log("duration")).alias("known"),
        when(is_valid & is_holdout, True)
        .when(col("duration").isNull(), False)
        .alias("held_out"),
    ).distinct()
    deliveries, global_mean = materialize_with_metric(
        deliveries, "durations", zeroifnull(avg("known"))
    )

    resource_stats = (
        deliveries.groupBy("resource_id")
        .agg(zeroifnull(F.sum("known")).alias("sum"), F.count("known").alias("count"))
        .join(catalog.select("resource_id", "category_id"), "resource_id", "left")
    )
    resource_stats = materialize(resource_stats, "resource-durations")
    category_means = resource_stats.groupBy("category_id").agg(
        _smoothed_mean(F.sum("sum"), F.sum("count"), lit(global_mean)).alias(
            "category_mean"
        )
    )
    resource_means = lookup(resource_stats, category_means, ["category_id"]).select(
        "resource_id",
        _smoothed_mean(col("sum"), col("count"), col("category_mean")).alias("mean"),
    )
    residual = col("known") - col("mean")
    user_biases = (
        lookup(
            deliveries.select("resource_id", "user_id", "known"),
            resource_means,
            ["resource_id"],
        )
        .where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            _smoothed_mean(F.sum(residual), F.count(residual), lit(0.0)).alias("habit")
        )
    )
    to_impute = deliveries.where(col("held_out").isNotNull())
    estimated = lookup(
        lookup(to_impute, resource_means, ["resource_id"]),
        user_biases,
        ["user_id"],
        like=to_impute,
    )
    seconds = exp(col("mean") + zeroifnull("habit"))
    clamped_seconds = least(greatest(seconds, lit(1.0)), lit(SECONDS_PER_DAY))
    return estimated.select(
        "delivery_id", "held_out", clamped_seconds.alias("estimated_seconds")
    )


@job
def resource_category_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest a category for resources without a valid one; ids ending in 0 or 5 are held out."""
    is_holdout = right("resource_id", lit(1)).isin("0", "5")
    catalog = read_catalog(spark, tables_dir)
    categories = read_categories(spark, tables_dir)
    return suggest_categories(catalog, categories, is_holdout)


@job
def duration_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing event durations; event ids starting with ``a`` are held out."""
    is_holdout = col("event_id").startswith("a")
    feed = read_feed(spark, tables_dir)
    catalog = read_catalog(spark, tables_dir)
    return estimate_durations(feed, catalog, is_holdout)
