"""Forecast daily purchases from platform-wide seasonality and trend, scaled by category share."""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from tillroll.functions.times import received_before, received_date
from tillroll.jobs import job
from tillroll.plans.models.training import DEFAULT_CUTOFF
from tillroll.sources.dimensions import read_catalog, read_feed
from tillroll.workspace import materialize

HALF_LIFE_DAYS = 42

_REWEIGHTING_ITERATIONS = 30
_TYPICAL_ERROR = 0.05


def forecast_platform(daily_totals: Mapping[int, int], horizon: int) -> list[float]:
    """Forecast purchases for days 0 to ``horizon - 1`` from totals keyed by negative day offset.

    Fits a day-of-week effect and a trend to the log totals by least absolute error, so that
    spikes on sale days do not inflate the forecast. Recent days are weighted more heavily.
    """
    days = np.arange(min(daily_totals), horizon)
    design_matrix = np.column_stack(
        [np.ones(len(days)), days / 365, np.eye(7)[days % 7]]
    )
    x_train = design_matrix[days < 0]
    x_future = design_matrix[days >= 0]
    y_train = np.log1p([daily_totals.get(day, 0) for day in days[days < 0]])
    recency_weights = 0.5 ** (-days[days < 0] / HALF_LIFE_DAYS)
    # With little history, the L2 penalty keeps the effects near zero and the forecast flat.
    penalty = np.diag([0.0] + [0.05] * 8)
    weights = recency_weights
    for _ in range(_REWEIGHTING_ITERATIONS):
        weighted_xt = x_train.T * weights
        coefs = np.linalg.solve(weighted_xt @ x_train + penalty, weighted_xt @ y_train)
        weights = recency_weights / np.maximum(
            np.abs(y_train - x_train @ coefs) / _TYPICAL_ERROR, 1
        )
    return np.expm1(x_future @ coefs).clip(min=0).tolist()


def forecast_categories(
    events: DataFrame, catalog: DataFrame, cutoff: date, horizon: int = 14
) -> DataFrame:
    """Forecast daily purchases per category from ``cutoff``, with the daily mean as a baseline."""
    day_offset = datediff(received_date(), lit(cutoff)).alias("day")
    history = (
        events.where(received_before(cutoff))
        .groupBy(day_offset, "resource_id")
        .count()
        .join(catalog, "resource_id", "left")
        .groupBy("day", "category_id")
        .agg(F.sum("count").alias("purchases"))
    )
    history = materialize(history, "category-days")
    # Safe to collect: one row per calendar day.
    daily_totals = dict(history.groupBy("day").sum("purchases").collect()) or {-1: 1}
    weighted_total = sum(
        count * 0.5 ** (-day / HALF_LIFE_DAYS) for day, count in daily_totals.items()
    )
    platform_forecast = lit(forecast_platform(daily_totals, horizon))

    weighted_purchases = F.sum(
        col("purchases") * F.pow(0.5, -col("day") / HALF_LIFE_DAYS)
    )
    return (
        history.groupBy("category_id")
        .agg(
            (F.sum("purchases") / -min(daily_totals)).alias("baseline"),
            zeroifnull(try_divide(weighted_purchases, lit(weighted_total))).alias(
                "share"
            ),
        )
        .select("*", posexplode(platform_forecast).alias("ahead", "platform"))
        .select(
            "category_id",
            date_add(lit(cutoff), "ahead").alias("forecast_date"),
            "baseline",
            (col("share") * col("platform")).alias("forecast"),
        )
    )


@job
def category_sales_forecast(
    spark: SparkSession, tables_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each category's daily purchases for the two weeks starting at ``cutoff``."""
    feed = read_feed(spark, tables_dir)
    catalog = read_catalog(spark, tables_dir)
    return forecast_categories(feed, catalog, cutoff)
