"""Denominators for share-of-total calculations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_aggregate
from tillroll.operators.sizing import materialize_if_large


def with_share_totals(
    df: DataFrame, period: str, item: str, area: str, measure: str
) -> DataFrame:
    """Sum ``measure`` by period, item and area, and add three rollup totals.

    ``item_total``, ``area_total`` and ``period_total`` are all computed per period. Null keys form
    their own groups. The input is aggregated once, after which no window partition holds more
    than one row per area.
    """
    aggregated = materialize_if_large(
        df.groupBy(period, item, area).agg(F.sum(measure).alias(measure)), "cells"
    )
    area_totals = (
        aggregated.groupBy(period, area)
        .agg(F.sum(measure).alias("area_total"))
        .withColumn(
            "period_total", F.sum("area_total").over(Window.partitionBy(period))
        )
    )
    with_item_totals = aggregated.withColumn(
        "item_total", F.sum(measure).over(Window.partitionBy(period, item))
    )
    return join_aggregate(
        with_item_totals, area_totals, [period, area], like=aggregated
    )
