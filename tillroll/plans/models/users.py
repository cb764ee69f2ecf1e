"""User churn prediction and behavioural segmentation."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    sequence,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import total
from tillroll.functions.times import is_valid_duration, received_before, received_date
from tillroll.jobs import job
from tillroll.plans.models.training import (
    DEFAULT_CUTOFF,
    build_kmeans,
    cached_training_set,
)
from tillroll.sources.dimensions import read_feed
from tillroll.workspace import materialize

LOOKBACK_DAYS = (7, 21, 56)
TRAINING_HORIZONS = 2


def _build_churn_examples(
    events: DataFrame, cutoff: date, horizon: int, num_horizons: int
) -> DataFrame:
    """Build user examples as of ``cutoff`` (``back`` 0) and each of ``num_horizons`` before it."""
    daily_counts = (
        events.where(col("user_id").isNotNull() & received_before(cutoff))
        .groupBy("user_id", datediff(lit(cutoff), received_date()).alias("age"))
        .count()
        .withColumn("back", explode(sequence(lit(0), lit(num_horizons))))
    )
    age = col("age") - col("back") * horizon
    purchases = total(when(age > 0, col("count")))
    idle_days = F.min(when(age > 0, age))
    features = [
        purchases,
        idle_days,
        F.max(age),
        count_if(age > 0),
        *[count_if(age.between(1, lookback)) for lookback in LOOKBACK_DAYS],
    ]
    return (
        daily_counts.groupBy("user_id", "back")
        .agg(
            purchases.alias("purchases"),
            idle_days.alias("idle_days"),
            array(idle_days / horizon, *map(log1p, features)).alias("signals"),
            (count_if(age.between(1 - horizon, 0)) == 0).cast("double").alias("label"),
        )
        .where(col("purchases") > 0)
    )


def predict_churn(
    events: DataFrame,
    cutoff: date,
    horizon: int = 14,
    training_horizons: int = TRAINING_HORIZONS,
) -> DataFrame:
    """Predict the probability that each user buys nothing in the ``horizon`` days from ``cutoff``.

    Trains a logistic regression on earlier horizons, whose outcomes are already known.
    ``training_horizons`` sets how many are used, which bounds the labelled rows per user. Each
    row's features are computed from the user's full history up to that point.
    """
    examples = _build_churn_examples(events, cutoff, horizon, training_horizons)
    examples = materialize(examples, "churn-examples")
    train_df = examples.where(col("back") > 0)
    inference_df = examples.where(col("back") == 0)
    train_count, churn_count = train_df.agg(count("*"), total("label")).first()
    if 0 < churn_count < train_count:
        regression = LogisticRegression(regParam=0.001, tol=1e-4)
        model = regression.fit(
            train_df.withColumn("features", array_to_vector("signals"))
        )
        weights = model.coefficients.toArray().tolist()
        terms = [col("signals")[i] * weight for i, weight in enumerate(weights)]
        score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        score = lit((churn_count + 1) / (train_count + 2))
    # Round off floating-point noise from the nondeterministic order of gradient aggregation.
    rounded_score = F.round(score, 6).alias("churn_score")
    return inference_df.select("user_id", "purchases", "idle_days", rounded_score)


def _standardize(df: DataFrame, columns: list[Column]) -> list[Column]:
    """Scale ``columns`` to zero mean and unit variance over ``df``; constant columns become 0."""
    stats = df.agg(
        *[struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in columns]
    )
    return [
        (column - mean) / stddev if has_variance else lit(0.0)
        for column, (mean, stddev, has_variance) in zip(columns, stats.first())
    ]


def segment_users(events: DataFrame, k: int = 6) -> DataFrame:
    """Segment users with k-means on usage frequency, duration and recency."""
    latest_date = events.select(F.max(received_date())).scalar()
    users = (
        events.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("purchases"),
            avg(when(is_valid_duration("duration"), col("duration"))).alias(
                "mean_seconds"
            ),
            F.max(received_date()).alias("last_seen"),
        )
        .select(
            "user_id",
            "purchases",
            zeroifnull("mean_seconds").alias("mean_seconds"),
            datediff(latest_date, "last_seen").alias("idle_days"),
        )
    )
    users = materialize(users, "user-features")
    features = array(*_standardize(users, [log1p(name) for name in users.columns[1:]]))
    user_vectors = users.withColumn("features", array_to_vector(features))
    with cached_training_set(user_vectors, "user_id", users.count()) as train_df:
        if train_df.isEmpty():
            return users.withColumn("segment", lit(0))
        model = build_kmeans(k, "segment", maxIter=40, tol=0.01).fit(train_df)
    return model.transform(user_vectors).drop("features")


@job
def user_churn_scores(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    training_horizons: int = TRAINING_HORIZONS,
) -> DataFrame:
    """Predict the probability that each user buys nothing in the two weeks from ``cutoff``.

    Training labels come from the ``training_horizons`` two-week periods before that date.
    """
    return predict_churn(
        read_feed(spark, tables_dir), cutoff, training_horizons=training_horizons
    )


@job
def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster users into six segments by usage frequency, duration and recency."""
    return segment_users(read_feed(spark, tables_dir))
