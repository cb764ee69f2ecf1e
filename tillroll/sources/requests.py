"""Definitions of the event, resource and user endpoints, and validation of raw request bodies."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, regexp_extract, when
from pyspark.sql.types import StructType

from tillroll.functions.documents import parse_documents, text_keys
from tillroll.functions.times import to_utc_ntz
from tillroll.operators.sizing import repartition_if_small
from tillroll.schemas import (
    EVENT_DOCUMENT_SCHEMA,
    RESOURCE_DOCUMENT_SCHEMA,
    USER_DOCUMENT_SCHEMA,
    get_column_types,
)
from tillroll.sources.folders import read_folder

# Maximum number of files per micro-batch when streaming an inbox backlog.
BATCH_FILES = 1_000_000

# Column holding the name of an inbox file that has no arrival number, and therefore no request id.
UNEXPECTED_FILE = "stray_file"


@dataclass(frozen=True)
class Endpoint:
    """An endpoint's required body fields and the key column used to store its documents."""

    name: str
    document: StructType
    key: str

    @property
    def table(self) -> str:
        return f"{self.name}_requests"

    @property
    def columns(self) -> list[str]:
        return list(get_column_types(self.document))


EVENT_ENDPOINT = Endpoint("event", EVENT_DOCUMENT_SCHEMA, "event_id")
RESOURCE_ENDPOINT = Endpoint("resource", RESOURCE_DOCUMENT_SCHEMA, "id")
USER_ENDPOINT = Endpoint("user", USER_DOCUMENT_SCHEMA, "email")
ENDPOINTS = (EVENT_ENDPOINT, RESOURCE_ENDPOINT, USER_ENDPOINT)


def validate_requests(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return every request with its typed values and, if invalid, the first rejection reason.

    Required keys must be present but may be null. An event's duration must be null or an integer,
    and a resource or user key must be a non-empty string. Keys that the endpoint does not store
    are dropped, and only rejected requests keep their body.
    """
    text_fields = [key for key in text_keys(endpoint.document) if key != endpoint.key]
    parsed, document = parse_documents(
        repartition_if_small(requests), "body", text_fields
    )
    if endpoint == EVENT_ENDPOINT:
        bad_value_reason = when(~document.is_int32_or_null("duration"), "bad_duration")
    else:
        bad_value_reason = when(
            coalesce(document.string(endpoint.key), lit("")) == "", "bad_key"
        )
    missing_key_exprs = [
        when(~document.has(key), key) for key in endpoint.document.names
    ]
    parsed = parsed.withColumn("_missing", concat_ws(",", *missing_key_exprs))
    missing_keys = when(document.is_object() & (col("_missing") != ""), col("_missing"))
    reason = (
        when(~document.is_object(), "not_json_object")
        .when(col("_missing") != "", "missing_keys")
        .otherwise(bad_value_reason)
    )
    if UNEXPECTED_FILE in requests.columns:
        reason = when(col(UNEXPECTED_FILE).isNotNull(), "unnumbered_file").otherwise(
            reason
        )
    validated = parsed.select(
        *requests.columns,
        reason.alias("reason"),
        missing_keys.alias("missing_keys"),
        *document.columns(endpoint.document),
    )
    return validated.withColumn("body", when(col("reason").isNotNull(), col("body")))


def filter_accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation, without their bodies."""
    return validated.where(col("reason").isNull()).drop(
        "body", "reason", "missing_keys"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the details a caller needs to fix them."""
    failed = validated.where(col("reason").isNotNull())
    optional_columns = [UNEXPECTED_FILE] if UNEXPECTED_FILE in validated.columns else []
    return failed.select(
        "request_id", "received_at", "reason", "missing_keys", "body", *optional_columns
    )


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read requests from a folder with one body per file, each named ``<arrival number>.json``."""
    return _files_to_requests(read_folder(spark, folder))


def stream_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Stream requests like :func:`read_inbox`, except those in :func:`read_skipped_inbox_files`."""
    reader = spark.readStream.option("maxFilesPerTrigger", BATCH_FILES)
    modified_at = to_utc_ntz("_metadata.file_modification_time")
    files = reader.text(folder, wholetext=True).select(
        "_metadata.file_name", modified_at, "value"
    )
    return _files_to_requests(files.toDF("object_name", "updated_at", "content"))


def read_skipped_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read requests from files that Spark's file stream skips: empty, hidden or in a subfolder."""
    is_skipped = (col("content") == "") | col("object_name").rlike(r"\A[_.]|/")
    return _files_to_requests(read_folder(spark, folder).where(is_skipped))


def _files_to_requests(files: DataFrame) -> DataFrame:
    request_id = regexp_extract("object_name", r"\A([0-9]+)[.]json\z", 1).try_cast(
        "bigint"
    )
    return files.select(
        request_id.alias("request_id"),
        col("updated_at").alias("received_at"),
        col("content").alias("body"),
        when(request_id.isNull(), col("object_name")).alias(UNEXPECTED_FILE),
    )
