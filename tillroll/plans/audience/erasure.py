"""Erase users who have been inactive for longer than the personal data retention period.

Their profiles are deleted and their ids are redacted from their events. The events are retained,
so sales, usage and royalties do not change.
"""

import json
import re
from collections.abc import Collection, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    when,
)

from tillroll.functions.times import start_of_day
from tillroll.jobs import job
from tillroll.operators.joins import lookup
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sinks.snapshots import write_snapshot
from tillroll.sources.bucket import LEGACY_USER_KEY, parse_objects
from tillroll.sources.tables import read_table
from tillroll.workers import add_library_to_worker_path
from tillroll.workspace import materialize, materialize_with_cleanup, make_unique_path

STORES = ("usage_events", "event_objects", "user_profiles")
USER_KEYS = ("userId", LEGACY_USER_KEY)

_JSON_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n]*[{:,}][ \t\r\n]*")


def erase_inactive_users(
    feed: DataFrame, objects: DataFrame, profiles: DataFrame, cutoff: date, out: str
) -> DataFrame:
    """Rewrite the three stores, erasing user ids whose last event is before ``cutoff``.

    The tables are written under ``out``. Bucket objects that are not JSON objects cannot be
    searched; they are left unchanged and listed in ``<out>/review``. Returns a report of the
    action taken on each record.
    """
    add_library_to_worker_path(feed.sparkSession)

    def run_erasure() -> DataFrame:
        parsed, document = parse_objects(objects)
        id_columns = [document.text(key).alias(key) for key in USER_KEYS]
        objects_with_ids = parsed.select(
            *objects.columns, document.is_object().alias("readable"), *id_columns
        )
        objects_with_ids = materialize(objects_with_ids, "named-users")
        expired_ids = materialize(
            _find_expired_ids(feed, objects_with_ids, cutoff), "expired"
        )
        events = _flag_expired_columns(feed, expired_ids, "user_id")
        users = _flag_expired_columns(profiles, expired_ids, "id")
        documents = _flag_expired_columns(objects_with_ids, expired_ids, *USER_KEYS)
        report = materialize(_build_erasure_report(events, documents, users), "erasure")

        def write_store(store: str, df: DataFrame) -> None:
            write_snapshot(
                df.select(TABLE_SCHEMAS[store].names), f"{out}/{store}.parquet"
            )

        # Write profiles first: once the events are redacted, expired ids can no longer be detected.
        write_store("user_profiles", users.where(~_has_expired_id()))
        write_snapshot(
            objects_with_ids.where("NOT readable").select("object_name"),
            f"{out}/review",
        )
        redacted = documents.where(_has_expired_id()).mapInArrow(
            _redact_expired_values, documents.schema
        )
        write_store(
            "event_objects", documents.where(~_has_expired_id()).union(redacted)
        )
        write_store(
            "usage_events", events.withColumn("user_id", _null_if_expired("user_id"))
        )
        return report

    return materialize_with_cleanup(feed.sparkSession, "erasure", run_erasure)


def without_values(document: str, keys: Collection[str]) -> str:
    """Set the given top-level keys of a JSON object to null, preserving all other text exactly."""
    decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
    parts = []
    copy_from = 0
    pos = _JSON_SEPARATOR_PATTERN.match(document).end()
    while document.startswith('"', pos):
        key, end = decode(document, pos)
        start = _JSON_SEPARATOR_PATTERN.match(document, end).end()
        _, end = decode(document, start)
        if key in keys:
            parts = [*parts, document[copy_from:start], "null"]
            copy_from = end
        pos = _JSON_SEPARATOR_PATTERN.match(document, end).end()
    return "".join(parts) + document[copy_from:]


def _redact_expired_values(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = map(
            without_values, batch["content"].to_pylist(), batch["expired"].to_pylist()
        )
        index = batch.schema.get_field_index("content")
        yield batch.set_column(
            index, batch.field(index), pa.array(contents, batch.field(index).type)
        )


def _find_expired_ids(
    feed: DataFrame, objects_with_ids: DataFrame, cutoff: date
) -> DataFrame:
    bucket_activity = objects_with_ids.select(explode(array(*USER_KEYS)), "updated_at")
    activity = feed.select("user_id", "received_at").union(bucket_activity).dropna()
    last_activity = activity.groupBy("user_id").agg(
        F.max("received_at").alias("last_seen")
    )
    return last_activity.where(col("last_seen") < start_of_day(cutoff)).select(
        "user_id"
    )


def _flag_expired_columns(
    df: DataFrame, expired_ids: DataFrame, *columns: str
) -> DataFrame:
    """Add an ``expired`` array listing which of ``columns`` contain an expired id."""
    joined = df
    for name in columns:
        flags = expired_ids.select(
            col("user_id").alias(name), lit(name).alias(f"_hit_{name}")
        )
        joined = lookup(joined, flags, [name], like=df)
    expired_columns = array_compact(array(*[f"_hit_{name}" for name in columns]))
    return joined.select(*df.columns, expired_columns.alias("expired"))


def _has_expired_id() -> Column:
    return size("expired") > 0


def _null_if_expired(column: str) -> Column:
    return when(~array_contains("expired", column), col(column))


def _build_erasure_report(
    events: DataFrame, documents: DataFrame, users: DataFrame
) -> DataFrame:
    event_action = when(_has_expired_id(), "stripped").otherwise("kept")
    feed_actions = events.groupBy("delivery_id").agg(
        F.max(event_action), count("*"), F.max(_null_if_expired("user_id"))
    )
    bucket_actions = documents.select(
        "object_name",
        when(col("readable"), event_action).otherwise("unreadable"),
        lit(1),
        coalesce(*map(_null_if_expired, USER_KEYS)),
    )
    user_action = when(_has_expired_id(), "deleted").otherwise("kept")
    profile_actions = users.select(
        "email", user_action, (~_has_expired_id()).cast("int"), _null_if_expired("id")
    )
    feed, bucket, profiles = (
        actions.toDF("record_key", "action", "stored_rows", "user_id")
        .withColumn("record_key", col("record_key").cast("string"))
        .select(lit(store).alias("store"), "*")
        for store, actions in (
            ("feed", feed_actions),
            ("bucket", bucket_actions),
            ("profiles", profile_actions),
        )
    )
    return feed.union(bucket).union(profiles)


@job
def inactive_user_erasure(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    cutoff: date = date(2024, 3, 1),
) -> DataFrame:
    """Erase users whose last event is before ``cutoff`` and report the action taken per record."""
    stores = [read_table(spark, tables_dir, name) for name in STORES]
    return erase_inactive_users(
        *stores, cutoff, out or make_unique_path(spark, "erased")
    )
