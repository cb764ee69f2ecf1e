"""Detect accounts whose purchases appear intended to inflate charts or royalties."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import sum_amounts, price, total
from tillroll.functions.times import received_date
from tillroll.jobs import job
from tillroll.operators.joins import lookup
from tillroll.sources.dimensions import get_current_events, read_catalog, read_feed
from tillroll.sources.tables import read_table

# A burst is at least this many purchases of one resource by one account on one day.
BURST_PURCHASES = 5
SHORT_USE_SECONDS = 10
# Smooth each account's ratios by adding this many ordinary purchases to the denominator.
PRIOR_PURCHASES = 10
# Minimum strength for a signal to be listed in the reasons column.
MIN_NOTABLE_SIGNAL = 0.1


def account_activity(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate purchases, short uses, refunds, bursts and the top provider for each account.

    Retries and corrections are deduplicated so that redeliveries are not mistaken for a burst.
    """
    events = get_current_events(
        feed, "user_id", "resource_id", received_date(), "duration", price()
    )
    daily_activity = (
        events.where(col("user_id").isNotNull())
        .groupBy("user_id", "resource_id", "received_date")
        .agg(
            count("*").alias("purchases"),
            count_if(col("duration").between(0, SHORT_USE_SECONDS)).alias("short_uses"),
            count_if(col("price") < 0).alias("refunds"),
            F.sum("price").alias("revenue"),
        )
    )
    is_burst = (col("purchases") >= BURST_PURCHASES) & col("resource_id").isNotNull()
    burst_cols = {
        f"burst_{name}": when(is_burst, col(name))
        for name in ("purchases", "short_uses", "revenue")
    }
    count_cols = [
        "purchases",
        "short_uses",
        "refunds",
        "burst_purchases",
        "burst_short_uses",
    ]
    sums = [total(name).alias(name) for name in count_cols]
    sums.append(sum_amounts("burst_revenue").alias("burst_revenue"))
    providers = catalog.select("resource_id", "provider_id")
    top_provider = F.max(
        when(isnotnull("provider_id"), struct("purchases", "provider_id"))
    )
    return (
        lookup(
            daily_activity.withColumns(burst_cols),
            providers,
            ["resource_id"],
            like=feed,
        )
        .groupBy("user_id", "provider_id")
        .agg(*sums)
        .groupBy("user_id")
        .agg(
            *sums,
            top_provider["provider_id"].alias("top_provider_id"),
            zeroifnull(top_provider["purchases"]).alias("top_provider_purchases"),
        )
    )


def _abuse_signals() -> dict[str, Column]:
    """Return the abuse signals by name, each ranging from 0 to its weight."""

    def smoothed_share(name: str) -> Column:
        return col(name) / (col("purchases") + PRIOR_PURCHASES)

    return {
        "short_use_bursts": 0.95
        * (1 - exp(-col("burst_short_uses") / (2 * BURST_PURCHASES))),
        "repeat_buying": 0.5 * smoothed_share("burst_purchases"),
        "short_uses": 0.4 * smoothed_share("short_uses"),
        "refunds": 0.4 * smoothed_share("refunds"),
        "one_provider": 0.3 * smoothed_share("top_provider_purchases") ** 2,
        "no_profile": 0.1 * (~col("has_profile")).cast("int"),
    }


def score_accounts(
    feed: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each account's activity metrics, abuse score from 0 to 1, and the reasons for it.

    The score is a noisy-OR: the probability that at least one signal holds, assuming independence.
    """
    known_users = profiles.select(
        col("id").alias("user_id"), lit(True).alias("has_profile")
    )
    accounts = account_activity(feed, catalog).join(
        known_users.distinct(), "user_id", "left"
    )
    signals = _abuse_signals()
    reasons = [
        when(strength >= MIN_NOTABLE_SIGNAL, name) for name, strength in signals.items()
    ]
    return accounts.fillna({"has_profile": False}).withColumns(
        {
            "abuse_score": 1
            - reduce(mul, [1 - strength for strength in signals.values()]),
            "reasons": concat_ws(",", *reasons),
        }
    )


@job
def abusive_account_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score accounts on abuse patterns, such as bursts of very short uses, for manual review."""
    profiles = read_table(spark, tables_dir, "user_profiles")
    return score_accounts(
        read_feed(spark, tables_dir), read_catalog(spark, tables_dir), profiles
    )
