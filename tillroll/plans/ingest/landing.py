"""Ingestion of event, resource and user requests into their stores.

A store directory contains ``events/``, ``resources/`` and ``users/``, plus
``quarantine/<endpoint>/`` and ``acknowledgements/<endpoint>/`` for each endpoint.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from tillroll.concurrency import side_by_side
from tillroll.functions.numbers import amount
from tillroll.functions.times import day_of, report_month
from tillroll.jobs import job
from tillroll.operators.latest import latest_per_key, filter_from_first_match
from tillroll.schemas import (
    EVENT_COLUMNS,
    LONG,
    TEXT,
    TIME,
    get_column_types,
    json_key,
    build_schema,
)
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.files import collect_partition_labels
from tillroll.sinks.tables import IdempotentAppendTable, KeyedTable, get_id_range
from tillroll.sources.requests import (
    EVENT_ENDPOINT,
    RESOURCE_ENDPOINT,
    UNEXPECTED_FILE,
    USER_ENDPOINT,
    Endpoint,
    filter_accepted_requests,
    rejected,
    validate_requests,
)
from tillroll.sources.tables import read_table
from tillroll.workspace import cached, materialize, make_unique_path

QUARANTINE_SCHEMA = build_schema(
    request_id=LONG,
    received_at=TIME,
    reason=TEXT,
    missing_keys=TEXT,
    body=TEXT,
    stray_file=TEXT,
)
ACKNOWLEDGEMENT_SCHEMA = build_schema(request_id=LONG, external_id=TEXT)


def derive_batch_name(requests: DataFrame) -> str:
    """Derive a deterministic name from the requests, so a rerun maps to the same batch."""
    digest = bit_xor(xxhash64("request_id", "received_at"))
    count, hex_digest = requests.agg(F.count("*"), F.hex(zeroifnull(digest))).first()
    return f"{count}-requests-{hex_digest.lower()}"


def _ensure_stray_file_column(requests: DataFrame) -> DataFrame:
    null_string = lit(None).cast(TEXT)
    return (
        requests
        if UNEXPECTED_FILE in requests.columns
        else requests.withColumn(UNEXPECTED_FILE, null_string)
    )


@dataclass(frozen=True)
class Store(ABC):
    """Base class for endpoint stores; each request is either stored or quarantined."""

    spark: SparkSession
    root: str
    endpoint: Endpoint

    @property
    def quarantine(self) -> BatchLog:
        return self._per_request("quarantine", QUARANTINE_SCHEMA)

    @property
    def acknowledgements(self) -> BatchLog:
        return self._per_request("acknowledgements", ACKNOWLEDGEMENT_SCHEMA)

    def land(self, requests: DataFrame) -> None:
        """Ingest only unprocessed requests, so a growing table can be passed in daily."""
        self.land_batch(self._unanswered(requests), derive_batch_name(requests))

    def land_batch(self, requests: DataFrame, batch_name: str) -> None:
        """Validate requests, then store and acknowledge or quarantine each one at most once.

        Data is written first, so no request is acknowledged before it is persisted.
        """
        with cached(
            validate_requests(_ensure_stray_file_column(requests), self.endpoint)
        ) as validated_df:
            accepted_df = filter_accepted_requests(validated_df)
            id_range = get_id_range(validated_df, "request_id")
            self._store(batch_name, accepted_df, id_range)
            ack_df = accepted_df.withColumn("external_id", col(self.endpoint.key))
            quarantine_table, ack_table = self._answers
            side_by_side(
                self.spark,
                lambda: quarantine_table.add(rejected(validated_df), id_range),
                lambda: ack_table.add(ack_df, id_range),
            )

    @abstractmethod
    def _store(self, batch_name: str, accepted_df: DataFrame, id_range: range) -> None:
        """Write the accepted requests idempotently."""

    @property
    def _answers(self) -> tuple[IdempotentAppendTable, IdempotentAppendTable]:
        return (
            IdempotentAppendTable(self.quarantine, ["request_id", UNEXPECTED_FILE]),
            IdempotentAppendTable(self.acknowledgements, ["request_id"]),
        )

    def _unanswered(self, requests: DataFrame) -> DataFrame:
        if not self.acknowledgements.is_begun():
            return requests
        pending_df = _ensure_stray_file_column(requests).select(
            "request_id", UNEXPECTED_FILE
        )
        id_range = get_id_range(pending_df, "request_id")
        request_id = col("request_id")
        for outcome_table in self._answers:
            pending_df = outcome_table.missing(pending_df, id_range)
        pending_df = materialize(pending_df.select(request_id), "unanswered")
        recent_df = requests.where(
            request_id >= pending_df.select(F.min(request_id)).scalar()
        )
        null_id_df = requests.where(request_id.isNull())
        return recent_df.join(pending_df, "request_id", "left_semi").unionByName(
            null_id_df
        )

    def _per_request(self, subdir: str, schema: StructType) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.root}/{subdir}/{self.endpoint.name}", schema
        )


@dataclass(frozen=True)
class EventStore(Store):
    """Append-only store of all accepted event versions, partitioned by processing date.

    A correction may have a different date from the version it replaces, so the latest version
    is resolved before filtering by date.
    """

    endpoint: Endpoint = EVENT_ENDPOINT

    @property
    def log(self) -> BatchLog:
        field_types = {field.name: field.dataType for field in self.endpoint.document}
        schema = build_schema(**field_types, requestId=LONG)
        return BatchLog(
            self.spark, f"{self.root}/events", schema, day_of("processTime")
        )

    def versions(self) -> DataFrame:
        return self.log.read().toDF(*EVENT_COLUMNS, "request_id")

    def current(self, *columns: str) -> DataFrame:
        """Return each event's latest version; pass ``columns`` to prune the rest before shuffling."""
        versions = self.versions()
        if columns:
            versions = versions.select("event_id", "request_id", *columns)
        return latest_per_key(versions, ["event_id"], "request_id")

    def current_where(self, wanted: Column) -> DataFrame:
        """Return each event's latest version if it matches a predicate, such as a period filter."""
        recent_df = filter_from_first_match(self.versions(), wanted, "request_id")
        return latest_per_key(recent_df, ["event_id"], "request_id").where(wanted)

    def days(self) -> set[str]:
        """Return the day partition labels of all versions, including superseded ones."""
        return set().union(*map(self.log.period_folders, self.log.live_folders()))

    def months(self) -> set[str]:
        """Return the month partition labels of all versions, including superseded ones."""
        return collect_partition_labels(self.versions(), report_month())

    def compact(self) -> None:
        """Compact small streaming batches into a single batch with few files per day."""
        for log in (self.log, self.quarantine, self.acknowledgements):
            if len(log.live_folders()) > 1:
                log.replace(log.read())

    def _store(self, batch_name: str, accepted_df: DataFrame, id_range: range) -> None:
        IdempotentAppendTable(self.log, ["requestId"]).add(
            accepted_df.toDF(*map(json_key, accepted_df.columns)), id_range
        )


@dataclass(frozen=True)
class DocumentStore(Store):
    """Store for resources or users, where each request upserts a full document by key."""

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(
            **get_column_types(self.endpoint.document), request_id=LONG
        )
        log = BatchLog(self.spark, f"{self.root}/{self.endpoint.name}s", schema)
        return KeyedTable(log, [self.endpoint.key], "request_id")

    def start_as(self, documents: DataFrame) -> None:
        """Seed the table with documents that predate all requests, unless already initialized."""
        self.table.start_as(documents.withColumn("request_id", lit(None)))

    def current(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_name: str, accepted_df: DataFrame, id_range: range) -> None:
        self.table.upsert(batch_name, accepted_df)


def land_events(requests: DataFrame, root: str) -> EventStore:
    """Ingest event requests into the store at ``root``."""
    store = EventStore(requests.sparkSession, root)
    store.land(requests)
    return store


def upsert_documents(
    endpoint: Endpoint, seed_df: DataFrame | None, requests: DataFrame, root: str
) -> DataFrame:
    """Upsert requests into the table at ``root``, initialized from ``seed_df``, and return it."""
    store = DocumentStore(requests.sparkSession, root, endpoint)
    if seed_df is not None:
        store.start_as(seed_df)
    store.land(requests)
    return store.current()


@job
def event_landing(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the event requests and return the latest accepted version of each event."""
    requests = read_table(spark, tables_dir, EVENT_ENDPOINT.table)
    store = land_events(requests, out or make_unique_path(spark, "store"))
    return store.current().withColumn("item_price", amount("item_price"))


@job
def resource_upsert(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the resource requests into the stored catalog by ID and return the catalog."""
    seed_df = read_table(spark, tables_dir, "resource_docs")
    requests = read_table(spark, tables_dir, RESOURCE_ENDPOINT.table)
    return upsert_documents(
        RESOURCE_ENDPOINT, seed_df, requests, out or make_unique_path(spark, "store")
    )


@job
def user_upsert(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the user requests into the stored users by email and return the users."""
    seed_df = read_table(spark, tables_dir, "user_profiles")
    requests = read_table(spark, tables_dir, USER_ENDPOINT.table)
    return upsert_documents(
        USER_ENDPOINT, seed_df, requests, out or make_unique_path(spark, "store")
    )
