"""Spark SQL views and functions for analysts."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from tillroll.plans.charts.top_sellers import top_sellers_daily
from tillroll.plans.ingest.feed import register_views
from tillroll.plans.usage.totals import event_usage_view
from tillroll.sources.dimensions import read_dimensions, read_feed

PERCENT_OF_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION percent_of(part DOUBLE, whole DOUBLE) RETURNS DOUBLE
RETURN try_divide(part, whole) * 100
"""

# The daily top ten sellers, and events enriched with their monthly totals.
DERIVED_VIEWS = {"top_sellers": top_sellers_daily, "usage": event_usage_view}


def register_sql(
    spark: SparkSession,
    tables_dir: str,
    derived_views: Collection[str] = tuple(DERIVED_VIEWS),
) -> None:
    """Register ``percent_of(part, whole)`` and the views ``events``, ``resources``, ``categories``.

    Request only the ``derived_views`` you need, since each one aggregates the feed eagerly.
    """
    spark.sql(PERCENT_OF_DDL)
    register_views(read_feed(spark, tables_dir), *read_dimensions(spark, tables_dir))
    for name in derived_views:
        DERIVED_VIEWS[name](spark, tables_dir).createOrReplaceTempView(name)
