"""Quarantine, acknowledge and profile the requests sent to the three endpoints."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, inline, lit, map_entries

from tillroll.functions.documents import parse_key_types
from tillroll.functions.numbers import safe_divide
from tillroll.jobs import job
from tillroll.operators.ordered import OrderedGroups, lead, row_number
from tillroll.operators.sizing import repartition_if_small
from tillroll.sinks.snapshots import write_snapshot
from tillroll.sources.requests import (
    ENDPOINTS,
    Endpoint,
    filter_accepted_requests,
    rejected,
    validate_requests,
)
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, make_unique_path


def union_endpoints(
    spark: SparkSession,
    tables_dir: str,
    transform: Callable[[DataFrame, Endpoint], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each request table, prepend ``endpoint`` and union the results."""
    endpoint_dfs = [
        transform(read_table(spark, tables_dir, endpoint.table), endpoint).select(
            lit(endpoint.name).alias("endpoint"), "*"
        )
        for endpoint in ENDPOINTS
    ]
    return reduce(DataFrame.unionByName, endpoint_dfs)


@job
def request_quarantine(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return every rejected request with its reason, for callers to fix and resend."""
    rejected_requests = union_endpoints(
        spark,
        tables_dir,
        lambda requests, endpoint: rejected(validate_requests(requests, endpoint)),
    )
    return write_snapshot(
        rejected_requests, out or make_unique_path(spark, "quarantine")
    )


@job
def request_acknowledgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every accepted request with its record key, version and superseding request."""

    def select_accepted_keys(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        valid = filter_accepted_requests(validate_requests(requests, endpoint))
        return valid.select("request_id", col(endpoint.key).alias("external_id"))

    accepted = materialize(
        union_endpoints(spark, tables_dir, select_accepted_keys), "receipts"
    )
    by_record = OrderedGroups.of(accepted, ["endpoint", "external_id"], ["request_id"])
    return by_record.with_columns(
        version=row_number(), superseded_by=lead("request_id")
    ).rows


@job
def payload_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each observed top-level key and JSON type: frequency, first seen and last seen."""

    def explode_field_types(requests: DataFrame, _: Endpoint) -> DataFrame:
        parsed, types = parse_key_types(repartition_if_small(requests), "body")
        # A null entry per body lets the same aggregation count the bodies.
        entries = array_append(map_entries(types), lit(None))
        return parsed.select(
            "received_at", inline(entries).alias("field_name", "json_type")
        )

    profile = (
        union_endpoints(spark, tables_dir, explode_field_types)
        .groupBy("endpoint", "field_name", "json_type")
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    profile = materialize(profile, "payload-profile")
    is_field = col("field_name").isNotNull()
    body_counts = profile.where(~is_field).select(
        "endpoint", col("requests").alias("bodies")
    )
    share = safe_divide("requests", "bodies").alias("share")
    return (
        profile.where(is_field)
        .join(body_counts, "endpoint")
        .select(
            "endpoint",
            "field_name",
            "json_type",
            "requests",
            share,
            "first_seen",
            "last_seen",
        )
    )
