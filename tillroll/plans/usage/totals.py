"""Monthly usage totals at the six grains used by the share reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    grouping,
    lit,
    when,
)

from tillroll.jobs import job
from tillroll.operators.joins import join_aggregate, lookup
from tillroll.operators.sizing import materialize_if_large
from tillroll.plans.usage.shares import uses
from tillroll.sources.dimensions import read_feed

DIMENSIONS = ("resource_id", "country_code", "time_zone")
FINEST_GRAIN_KEYS = ("report_month", *DIMENSIONS)

# Grouping keys for each grain, in addition to the month.
GRAINS = {
    "month": (),
    "resource": ("resource_id",),
    "country": ("country_code",),
    "country_resource": ("resource_id", "country_code"),
    "zone": ("time_zone",),
    "zone_resource": ("resource_id", "time_zone"),
}


def usage_cells(events: DataFrame, *more_keys: str) -> DataFrame:
    """Aggregate purchases and seconds at the finest grain: month, resource, country, time zone."""
    grouped = uses(events, *more_keys).groupBy(*FINEST_GRAIN_KEYS, *more_keys)
    return grouped.agg(count("*").alias("purchases"), F.sum("seconds").alias("seconds"))


def compute_totals_by_grain(events: DataFrame) -> DataFrame:
    """Roll up usage to each grain; ``grain`` distinguishes rolled-up keys from source nulls."""
    aggregates = usage_cells(events).where(col("report_month").isNotNull())
    grouping_flags = array(*[grouping(key) == 1 for key in DIMENSIONS])
    grain = coalesce(
        *[
            when(grouping_flags == lit([key not in keys for key in DIMENSIONS]), name)
            for name, keys in GRAINS.items()
        ]
    )
    return (
        aggregates.groupingSets(
            [("report_month", *keys) for keys in GRAINS.values()], *FINEST_GRAIN_KEYS
        )
        .agg(
            grain.alias("grain"),
            F.sum("purchases").alias("purchases"),
            F.sum("seconds").alias("seconds"),
        )
        .select("grain", *FINEST_GRAIN_KEYS, "purchases", "seconds")
    )


def with_monthly_totals(events: DataFrame) -> DataFrame:
    """Add the six monthly totals to each event; a total is null if any of its keys is null.

    The totals are combined at the finest grain first, so the events are joined only once.
    """
    aggregates = materialize_if_large(usage_cells(events).drop("purchases"), "cells")
    area_keys = ["report_month", "country_code", "time_zone"]
    area_totals = aggregates.groupBy(*area_keys).agg(F.sum("seconds").alias("seconds"))
    resource_totals = aggregates
    for name, keys in GRAINS.items():
        if "resource_id" in keys:
            resource_totals = resource_totals.withColumn(
                f"{name}_total", _total_over("report_month", *keys)
            )
        else:
            area_totals = area_totals.withColumn(
                f"{name}_total", _total_over("report_month", *keys)
            )
    totals = join_aggregate(
        resource_totals.drop("seconds"),
        area_totals.drop("seconds"),
        area_keys,
        like=aggregates,
    )
    return lookup(uses(events, "delivery_id"), totals, FINEST_GRAIN_KEYS).select(
        "delivery_id",
        "report_month",
        "time_zone",
        "resource_id",
        "country_code",
        col("seconds").alias("duration"),
        *[f"{name}_total" for name in GRAINS],
    )


def _total_over(*keys: str) -> Column:
    """Sum ``seconds`` over a window partitioned by ``keys``, or return null if any key is null.

    Each window partition holds at most one row per country and time zone pair.
    """
    return when(
        concat(*keys).isNotNull(), F.sum("seconds").over(Window.partitionBy(*keys))
    )


@job
def usage_totals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize monthly purchases and usage time at all six grains in one table."""
    return compute_totals_by_grain(read_feed(spark, tables_dir))


@job
def event_usage_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return events with their six monthly totals and register them as the temp view ``usage``."""
    usage = with_monthly_totals(read_feed(spark, tables_dir))
    usage.createOrReplaceTempView("usage")
    return usage
