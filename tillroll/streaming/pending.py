"""Buffer events whose resource is missing from the catalog until that resource is registered."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.jobs import job
from tillroll.operators.joins import lookup
from tillroll.schemas import LONG, TEXT, TIME, build_schema
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.tables import KeyedTable
from tillroll.sources.dimensions import read_catalog
from tillroll.sources.requests import (
    RESOURCE_ENDPOINT,
    filter_accepted_requests,
    validate_requests,
)
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import await_all, start
from tillroll.workspace import materialize, make_unique_path

_EVENT_FIELDS = {"delivery_id": LONG, "received_at": TIME, "resource_id": TEXT}
_MATCH_FIELDS = {"request_id": LONG, "category_id": TEXT, "provider_id": TEXT}
REGISTRATION_SCHEMA = build_schema(
    resource_id=TEXT, registered_at=TIME, **_MATCH_FIELDS
)
PENDING_EVENT_SCHEMA = build_schema(**_EVENT_FIELDS, status=TEXT, **_MATCH_FIELDS)


@dataclass(frozen=True)
class PendingEventStore:
    """Store for each new resource's first registration and its pending or matched events.

    Requests may arrive out of order, so a match is superseded by one with a lower request id.
    """

    catalog: DataFrame
    out: str

    @property
    def registrations(self) -> KeyedTable:
        return self._first_request_wins(
            "registrations", REGISTRATION_SCHEMA, "resource_id"
        )

    @property
    def events(self) -> KeyedTable:
        """Event table, with status ``unregistered`` if pending and ``waited`` or ``known`` if matched."""
        return self._first_request_wins(
            "held_events", PENDING_EVENT_SCHEMA, "delivery_id"
        )

    def admit(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process one batch of events and registrations."""
        catalog_ids = self.catalog.select("resource_id", lit(True).alias("listed"))
        uncatalogued = lookup(batch_df, catalog_ids, ["resource_id"]).where(
            col("listed").isNull()
        )
        uncatalogued = materialize(uncatalogued, "unlisted")
        new_registrations = uncatalogued.where(col("request_id").isNotNull())
        self.registrations.upsert(batch_id, new_registrations)

        new_events = uncatalogued.where(col("request_id").isNull())
        existing_events = self.events.read(
            matching=new_registrations.select("resource_id")
        )
        event_columns = [*_EVENT_FIELDS, col("request_id").alias("matched_before")]
        events = new_events.select(event_columns).unionByName(
            existing_events.select(event_columns)
        )
        registrations = self.registrations.read(
            matching=uncatalogued.select("resource_id")
        )
        status = (
            when(col("request_id").isNull(), "unregistered")
            .when(col("registered_at") > col("received_at"), "waited")
            .otherwise("known")
        )
        needs_upsert = col("matched_before").isNull() | (
            col("request_id") < col("matched_before")
        )
        joined = lookup(events, registrations, ["resource_id"]).withColumn(
            "status", status
        )
        self.events.upsert(batch_id, joined.where(needs_upsert))

    def _first_request_wins(
        self, folder: str, schema: StructType, key: str
    ) -> KeyedTable:
        path = f"{self.out}/{folder}"
        log = BatchLog(self.catalog.sparkSession, path, schema, order=["resource_id"])
        return KeyedTable(log, [key], bitwise_not("request_id"))


def start_matching(
    feed: DataFrame,
    requests: DataFrame,
    store: PendingEventStore,
    every: str | None = None,
) -> StreamingQuery:
    """Process the event and resource request streams in one query with a single checkpoint."""
    events = feed.where(col("resource_id").isNotNull()).select(*_EVENT_FIELDS)
    registrations = filter_accepted_requests(
        validate_requests(requests, RESOURCE_ENDPOINT)
    ).select(
        col("id").alias("resource_id"),
        col("received_at").alias("registered_at"),
        *_MATCH_FIELDS,
    )
    combined = events.unionByName(registrations, allowMissingColumns=True)
    return start(combined, "pending-resources", store.out, store.admit, every)


@job
def stream_pending_resources(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match events for uncatalogued resources to their registrations, regardless of arrival order."""
    store = PendingEventStore(
        read_catalog(spark, tables_dir), out or make_unique_path(spark, "pending")
    )
    feed = stream_table(spark, tables_dir, "usage_events")
    await_all(
        start_matching(
            feed, stream_table(spark, tables_dir, RESOURCE_ENDPOINT.table), store, every
        )
    )
    return store.events.read().drop("received_at")
