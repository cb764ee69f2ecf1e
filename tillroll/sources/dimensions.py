"""Readers for the event feed and its dimensions, cleaned so joins cannot drop or duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.numbers import amount
from tillroll.functions.text import catalog_category_id
from tillroll.operators.latest import latest_per_key
from tillroll.sources.tables import read_table


def get_current_events(feed: DataFrame, *columns) -> DataFrame:
    """Return each event's latest delivery, pruned to the ids and ``columns`` before the shuffle."""
    projected = feed.select("event_id", "delivery_id", *columns)
    return latest_per_key(projected, ["event_id"], "delivery_id")


def clean_catalog(resources: DataFrame) -> DataFrame:
    """Drop resources with a null id and rename columns to match the events; assumes unique ids."""
    return resources.where(col("id").isNotNull()).select(
        col("id").alias("resource_id"),
        col("name").alias("resource_name"),
        "category_id",
        "provider_id",
        "promotion",
    )


def clean_categories(categories: DataFrame) -> DataFrame:
    """Keep the last row for each non-null id and normalize the id to the catalog's format."""
    valid = categories.where(col("id").isNotNull()).select(
        "id", "line_no", "name", "percent"
    )
    return latest_per_key(valid, ["id"], "line_no").select(
        catalog_category_id("id").alias("category_id"),
        col("name").alias("category_name"),
        amount("percent").alias("rate"),
    )


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all event deliveries, including duplicates."""
    return read_table(spark, tables_dir, "usage_events")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and clean the resource catalog."""
    return clean_catalog(read_table(spark, tables_dir, "resource_docs"))


def read_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and clean the category list."""
    return clean_categories(read_table(spark, tables_dir, "categories"))


def read_dimensions(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the catalog and category dimensions."""
    return read_catalog(spark, tables_dir), read_categories(spark, tables_dir)
