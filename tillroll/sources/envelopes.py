"""Read and parse category service responses: ``{"content": [category, ...]}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, unix_micros

from tillroll.functions.documents import Document, parse_documents
from tillroll.functions.times import to_utc_ntz
from tillroll.schemas import TEXT, build_schema

CATEGORY_DOCUMENT_SCHEMA = build_schema(tenant=TEXT, id=TEXT, name=TEXT, percent=TEXT)


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses, one per file; file modification time determines the fetch order."""
    modified_at = col("_metadata.file_modification_time")
    return spark.read.text(path, wholetext=True).select(
        unix_micros(modified_at).alias("fetch_id"),
        to_utc_ntz(modified_at).alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add a ``content`` column, null unless the body is a JSON object with a ``content`` array."""
    parsed, document = parse_documents(
        responses, "body", CATEGORY_DOCUMENT_SCHEMA.names
    )
    return parsed.select(
        *responses.columns, document.elements("content").alias("content")
    )


def filter_valid_snapshots(responses: DataFrame) -> DataFrame:
    """Parse the responses and keep those that contain a category list, even an empty one."""
    return parse_envelopes(responses).where(col("content").isNotNull()).drop("body")


def category_lines(envelopes: DataFrame) -> DataFrame:
    """Explode parsed envelopes into one row per category, with a zero-based ``line_no``."""
    metadata_columns = [
        name for name in envelopes.columns if name not in ("body", "content")
    ]
    exploded = envelopes.select(
        *metadata_columns, posexplode("content").alias("line_no", "_element")
    )
    return exploded.select(
        *metadata_columns,
        "line_no",
        *Document(col("_element")).columns(CATEGORY_DOCUMENT_SCHEMA)
    )


def get_latest_categories(responses: DataFrame) -> DataFrame:
    """Return the categories from the latest fetch that returned a category list."""
    snapshots = filter_valid_snapshots(responses)
    latest_fetch_id = snapshots.select(F.max("fetch_id")).scalar()
    return category_lines(snapshots.where(col("fetch_id") == latest_fetch_id))
