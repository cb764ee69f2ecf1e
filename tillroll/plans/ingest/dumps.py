"""JSON Lines dumps of events, resources, categories and users, with control totals."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, lit, posexplode, when
from pyspark.sql.types import StructType

from tillroll.concurrency import side_by_side
from tillroll.functions.documents import to_json_document
from tillroll.functions.numbers import total
from tillroll.schemas import TABLE_SCHEMAS, json_key, build_schema
from tillroll.sinks.snapshots import write_snapshot
from tillroll.sources.json_lines import read_json_lines
from tillroll.workspace import materialize_with_metric

DATASETS = ("usage_events", "resource_docs", "categories", "user_profiles")

# These columns hold ingestion metadata and are excluded from the JSON documents.
_INGEST_METADATA_COLUMNS = ("delivery_id", "received_at", "line_no")


def line_schema(dataset: str) -> StructType:
    """Return the schema of a dataset's JSON records."""
    fields = [
        field
        for field in TABLE_SCHEMAS[dataset]
        if field.name not in _INGEST_METADATA_COLUMNS
    ]
    return build_schema(**{json_key(field.name): field.dataType for field in fields})


def write_dump(df: DataFrame, dataset: str, output_dir: str) -> None:
    """Write a table to a new directory, one JSON document per line."""
    df.select(to_json_document(line_schema(dataset))).write.text(output_dir)


def load_dump(
    spark: SparkSession,
    dataset: str,
    path: str,
    quarantine: str,
    numbered: bool = False,
) -> DataFrame:
    """Return the records at ``path`` that match the dataset's schema and quarantine the rest.

    ``numbered`` adds ``line_no``, for dumps in which a later line replaces an earlier one.
    """
    records = read_json_lines(spark, path, line_schema(dataset))
    records = records if numbered else records.drop("line_no")
    records, invalid_count = materialize_with_metric(records, dataset, count("misfit"))
    # Filter on the nested field, not the struct, so Parquet can skip pages with no invalid records.
    invalid_df = (
        records.where(col("misfit.line").isNotNull())
        if invalid_count
        else records.limit(0)
    )
    write_snapshot(invalid_df.select("misfit.*"), f"{quarantine}/{dataset}")
    return records.where(col("misfit").isNull()).drop("misfit")


def control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column row, null and distinct counts and total length for source reconciliation."""
    # A column index is cheaper to hash, store and shuffle than the dataset and column names.
    columns, unpivoted_dfs = [], []
    for dataset, df in datasets.items():
        unpivoted_dfs.append(_unpivot_columns(df, first_number=len(columns)))
        columns += [(dataset, name) for name in df.columns]
    cells = reduce(DataFrame.unionByName, unpivoted_dfs)
    value_counts = cells.groupBy("number", "value").agg(F.sum("rows").alias("rows"))
    row_count = col("rows")
    column_index = col("number")
    totals = value_counts.groupBy(column_index).agg(
        lit([dataset for dataset, _ in columns])[column_index].alias("dataset"),
        lit([name for _, name in columns])[column_index].alias("column_name"),
        F.sum(row_count).alias("row_count"),
        total(when(col("value").isNull(), row_count)).alias("null_count"),
        count("value").alias("distinct_count"),
        total(length("value") * row_count).alias("total_length"),
    )
    return totals.drop("number")


def _unpivot_columns(df: DataFrame, first_number: int) -> DataFrame:
    # A zero-weight placeholder row ensures an empty dataset's columns still appear in the totals.
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).select(lit(0).alias("rows"))
    string_df = df.select(
        lit(1).alias("rows"), *[col(c).cast("string") for c in df.columns]
    )
    return (
        string_df.unionByName(placeholder_df, allowMissingColumns=True)
        .select("rows", posexplode(array(*df.columns)).alias("number", "value"))
        .withColumn("number", first_number + col("number"))
    )


def load_dumps(
    spark: SparkSession, paths: Mapping[str, str], quarantine: str
) -> DataFrame:
    """Load the dump of each dataset in ``paths`` and return the control totals."""
    loaders = [
        partial(load_dump, spark, name, path, quarantine)
        for name, path in paths.items()
    ]
    return control_totals(dict(zip(paths, side_by_side(spark, *loaders))))
