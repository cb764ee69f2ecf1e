"""Ingest the event, resource and user request streams into the same stores as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.numbers import amount
from tillroll.jobs import job
from tillroll.operators.latest import latest_per_key
from tillroll.plans.ingest.landing import DocumentStore, EventStore, Store
from tillroll.sources.requests import EVENT_ENDPOINT, RESOURCE_ENDPOINT, USER_ENDPOINT
from tillroll.sources.tables import read_table, stream_table
from tillroll.streaming.runner import await_all, start
from tillroll.workspace import make_unique_path


def start_landing(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Validate, store, quarantine and acknowledge a stream of requests."""
    return start(
        requests, f"{store.endpoint.name}-landing", store.root, store.land_batch, every
    )


@job
def stream_event_landing(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the event request stream and return each event's latest version and version count."""
    store = EventStore(spark, out or make_unique_path(spark, "store"))
    await_all(
        start_landing(
            stream_table(spark, tables_dir, EVENT_ENDPOINT.table), store, every
        )
    )
    current = latest_per_key(
        store.versions(), ["event_id"], "request_id", versions=count("*")
    )
    return current.withColumn("item_price", amount("item_price"))


@job
def stream_dimension_upserts(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert resource and user requests into their tables and return the current documents."""
    out = out or make_unique_path(spark, "store")
    resources = DocumentStore(spark, out, RESOURCE_ENDPOINT)
    users = DocumentStore(spark, out, USER_ENDPOINT)
    resources.start_as(read_table(spark, tables_dir, "resource_docs"))
    users.start_as(read_table(spark, tables_dir, "user_profiles"))
    await_all(
        start_landing(
            stream_table(spark, tables_dir, RESOURCE_ENDPOINT.table), resources, every
        ),
        start_landing(
            stream_table(spark, tables_dir, USER_ENDPOINT.table), users, every
        ),
    )
    documents = _read_documents(resources).unionByName(
        _read_documents(users), allowMissingColumns=True
    )
    value_columns = ["name", "category_id", "provider_id", "promotion", "age"]
    return documents.select("collection", "doc_key", *value_columns, "request_id")


def _read_documents(store: DocumentStore) -> DataFrame:
    documents = store.current().withColumnRenamed(store.endpoint.key, "doc_key")
    return documents.withColumn("collection", lit(f"{store.endpoint.name}s"))
