"""Parse the category service's daily responses into rows, a change log and rate history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct, when

from tillroll.functions.numbers import amount
from tillroll.functions.text import catalog_category_id
from tillroll.jobs import job
from tillroll.operators.latest import latest_per_key
from tillroll.operators.ordered import OrderedGroups, lead
from tillroll.sinks.snapshots import write_snapshot
from tillroll.sources.envelopes import (
    category_lines,
    parse_envelopes,
    filter_valid_snapshots,
)
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, make_unique_path


def load_envelopes(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Return one row per content element and quarantine responses without a content array."""
    parsed = parse_envelopes(responses)
    write_snapshot(
        parsed.where(col("content").isNull()).drop("content"), quarantine_path
    )
    return category_lines(parsed).select(
        "fetch_id",
        col("line_no").alias("element_index"),
        "tenant",
        col("id").alias("raw_id"),
        catalog_category_id("id").alias("category_id"),
        col("name").alias("category_name"),
        amount("percent").alias("rate"),
    )


def _latest_listings_per_fetch(responses: DataFrame) -> DataFrame:
    """Deduplicate listings by fetch and id, keeping the last occurrence in each response."""
    lines = category_lines(filter_valid_snapshots(responses)).where(
        col("id").isNotNull()
    )
    lines = lines.withColumn("rate", amount("percent")).drop("tenant", "percent")
    return latest_per_key(lines, ["fetch_id", "id"], "line_no")


def build_change_log(responses: DataFrame) -> DataFrame:
    """Diff each valid snapshot against the previous one for added, removed and changed categories."""
    fetches = materialize(
        filter_valid_snapshots(responses).select("fetch_id"), "fetches"
    )
    ordered_fetches = OrderedGroups.of(fetches, [], ["fetch_id"])
    fetch_pairs = ordered_fetches.with_columns(next=lead("fetch_id"))
    listing = struct("name", "rate")
    null = lit(None)
    # Emit each listing as the new value for its own fetch and the old value for the next fetch.
    diff_entries = array(
        struct(col("fetch_id"), null.alias("old"), listing.alias("new")),
        struct(col("next").alias("fetch_id"), listing.alias("old"), null.alias("new")),
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        _latest_listings_per_fetch(responses)
        .join(fetch_pairs.rows, "fetch_id")
        .select(col("id").alias("raw_id"), inline(diff_entries))
        .where(col("fetch_id").isNotNull())
        .groupBy("fetch_id", "raw_id")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .where(~old.eqNullSafe(new))
        .select(
            "fetch_id",
            "raw_id",
            change_type.alias("change"),
            old["name"].alias("old_name"),
            new["name"].alias("new_name"),
            old["rate"].alias("old_rate"),
            new["rate"].alias("new_rate"),
        )
    )


def build_rate_periods(responses: DataFrame) -> DataFrame:
    """Build contiguous rate validity intervals for each category, unbounded at both ends.

    The rate as of a given time comes from the highest fetch id so far that lists the category, so
    the first interval has a null start and rate. Window partitions hold one row per fetch.
    """
    rates = _latest_listings_per_fetch(responses).groupBy(
        catalog_category_id("id").alias("category_id"),
        col("fetched_at").alias("valid_from"),
    )
    rates = rates.agg(F.max(struct("fetch_id", "rate")).alias("told"))
    category_window = Window.partitionBy("category_id").orderBy("valid_from")
    return (
        rates.unionByName(
            rates.select("category_id").distinct(), allowMissingColumns=True
        )
        .withColumn("rate", F.max("told").over(category_window)["rate"])
        .withColumn(
            "unchanged", col("rate").eqNullSafe(lag("rate").over(category_window))
        )
        .where(col("valid_from").isNull() | ~col("unchanged"))
        .withColumn("valid_to", F.lead("valid_from").over(category_window))
        .select("category_id", "valid_from", "valid_to", "rate")
    )


@job
def category_envelope_load(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Flatten the category service's envelopes into rows, normalizing ids to the catalog format."""
    responses = read_table(spark, tables_dir, "category_responses")
    return load_envelopes(
        responses, f"{out or make_unique_path(spark, 'envelopes')}/quarantine"
    )


@job
def category_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a change log of category additions, removals, renames and rate changes."""
    return build_change_log(read_table(spark, tables_dir, "category_responses"))
