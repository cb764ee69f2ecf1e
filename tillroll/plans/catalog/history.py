"""SCD Type 2 resource history, preserving the versions that upserts overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillroll.jobs import job
from tillroll.operators.ordered import OrderedGroups, lead, lag, row_number
from tillroll.plans.ingest.landing import derive_batch_name
from tillroll.schemas import (
    LONG,
    RESOURCE_DOCUMENT_SCHEMA,
    TIME,
    get_column_types,
    build_schema,
)
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.snapshots import write_snapshot
from tillroll.sinks.tables import KeyedTable
from tillroll.sources.requests import (
    RESOURCE_ENDPOINT,
    filter_accepted_requests,
    validate_requests,
)
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, make_unique_path

STATE_SCHEMA = build_schema(
    **get_column_types(RESOURCE_DOCUMENT_SCHEMA), request_id=LONG, received_at=TIME
)
ATTRIBUTES = [
    name for name in RESOURCE_ENDPOINT.columns if name != RESOURCE_ENDPOINT.key
]


def resource_states(stored_docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Union the stored documents (null request id and timestamp) with all accepted requests."""
    accepted = filter_accepted_requests(validate_requests(requests, RESOURCE_ENDPOINT))
    return stored_docs.select(*RESOURCE_ENDPOINT.columns).unionByName(
        accepted, allowMissingColumns=True
    )


def read_resource_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load :func:`resource_states` from the source tables, materialized to avoid reparsing."""
    stored_docs = read_table(spark, tables_dir, "resource_docs")
    requests = read_table(spark, tables_dir, RESOURCE_ENDPOINT.table)
    return materialize(resource_states(stored_docs, requests), "resource-states")


def versions(states: DataFrame) -> DataFrame:
    """Drop consecutive duplicate states, then add version numbers and validity intervals."""
    state = struct(*ATTRIBUTES)
    changes = (
        OrderedGroups.of(states, ["id"], ["request_id"])
        .with_columns(before=lag(state))
        .where(~state.eqNullSafe(col("before")))
        .with_columns(version=row_number(), valid_to=lead("received_at"))
    )
    return changes.rows.select(
        "id",
        "version",
        *ATTRIBUTES,
        col("received_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def record_history(stored_docs: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    """Upsert requests into ``<out>/states`` and rebuild ``<out>/history`` from all states."""
    log = BatchLog(requests.sparkSession, f"{out}/states", STATE_SCHEMA)
    states = KeyedTable(log, ["id", "request_id"], "request_id")
    seed_docs = stored_docs.limit(0) if log.is_begun() else stored_docs
    states.upsert(
        derive_batch_name(requests), resource_states(seed_docs, requests), unique=True
    )
    return write_snapshot(versions(states.read()), f"{out}/history")


@job
def resource_history(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return one row per resource version, ignoring no-op updates."""
    stored_docs = read_table(spark, tables_dir, "resource_docs")
    requests = read_table(spark, tables_dir, RESOURCE_ENDPOINT.table)
    return record_history(
        stored_docs, requests, out or make_unique_path(spark, "history")
    )
