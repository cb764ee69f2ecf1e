"""Catalog coverage and referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from tillroll.functions.text import folded
from tillroll.jobs import job
from tillroll.sources.dimensions import read_catalog, read_categories, read_feed
from tillroll.sources.tables import read_table


def compute_catalog_coverage(
    catalog: DataFrame, categories: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute resource and sales metrics for every category in the category list or the catalog."""
    sales = events.groupBy("resource_id").agg(count("*").alias("sold"))
    metrics = {
        "resource_count": count("*"),
        "providers": count_distinct("provider_id"),
        "promoted": count_if("promotion"),
        "never_sold": count_if(col("sold").isNull()),
        "purchases": F.sum("sold"),
    }
    category_stats = (
        catalog.join(sales, "resource_id", "left")
        .groupBy("category_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return category_stats.join(
        categories.withColumn("listed", lit(True)), "category_id", "full"
    ).select(
        "category_id",
        col("listed").isNotNull().alias("listed"),
        "category_name",
        *[zeroifnull(name).alias(name) for name in metrics],
    )


def find_orphan_references(
    events: DataFrame, kind: str, dimension: DataFrame
) -> DataFrame:
    """Find ``<kind>_id`` values missing from the dimension and suggest matches by normalized id."""
    known_ids = dimension.select("id").dropna()
    suggestions = known_ids.groupBy(folded("id").alias("folded")).agg(
        F.min("id").alias("suggested_id")
    )
    references = (
        events.groupBy(lit(kind).alias("kind"), col(f"{kind}_id").alias("orphan_id"))
        .agg(
            count("*").alias("purchases"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .where(col("orphan_id").isNotNull())
    )
    return (
        references.join(
            known_ids.distinct(), col("orphan_id") == col("id"), "left_anti"
        )
        .join(suggestions, folded("orphan_id") == col("folded"), "left")
        .drop("folded")
    )


@job
def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report coverage per category, including empty or unlisted categories and unsold resources."""
    inputs = [
        read(spark, tables_dir) for read in (read_catalog, read_categories, read_feed)
    ]
    return compute_catalog_coverage(*inputs)


@job
def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find resource and user ids referenced by events but missing from the dimension tables."""
    feed = read_feed(spark, tables_dir)
    resources = find_orphan_references(
        feed, "resource", read_table(spark, tables_dir, "resource_docs")
    )
    users = find_orphan_references(
        feed, "user", read_table(spark, tables_dir, "user_profiles")
    )
    return resources.unionByName(users)
