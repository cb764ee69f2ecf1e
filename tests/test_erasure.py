"""Test erasure of inactive users. All users and email addresses are synthetic."""

from datetime import date, datetime

from tests.compare import assert_rows
from tests.samples import NOON, append_parquet_files, deliveries, stopping_at
from tillroll.plans.audience.erasure import (
    STORES,
    inactive_user_erasure,
    without_values,
)
from tillroll.sources.tables import read_table

CUTOFF = date(2024, 3, 1)


def test_redacts_only_top_level_values_and_preserves_formatting():
    document = ' {"a": {"userId": 1}, "b": "\\"userId\\": 2",\n"user\\u0049d" : %s , "c":4.50}\n'
    assert without_values(document % '"x"', {"userId"}) == document % "null"


def test_erasure_recovers_from_failed_write_and_is_idempotent(spark, tmp_path, out):
    at_cutoff = datetime(2024, 3, 1)
    tables = append_parquet_files(
        tmp_path,
        usage_events=deliveries(
            {"user_id": "idle"}, {"user_id": "back"}, {"user_id": None}
        )
        * 2,
        event_objects=[
            ("tmp/a", at_cutoff, '{"useId": "back"}'),
            (
                "events/b",
                NOON,
                '{"userId": "idle", "useId": "back", "itemPrice": 1.10}',
            ),
            ("events/c", at_cutoff, '{"userId": "idle"'),
        ],
        user_profiles=[
            ("a@example.org", "A", 1, "idle"),
            ("b@example.org", "B", 2, "unseen"),
        ],
    )
    with stopping_at(f"{out}/usage_events"):
        inactive_user_erasure(spark, tables, out, CUTOFF)
    assert_rows(
        inactive_user_erasure(spark, tables, out, CUTOFF).drop("store"),
        [
            ("1", "stripped", 2, None),
            ("2", "kept", 2, "back"),
            ("3", "kept", 2, None),
            ("tmp/a", "kept", 1, "back"),
            ("events/b", "stripped", 1, "back"),
            ("events/c", "unreadable", 1, None),
            ("a@example.org", "deleted", 0, None),
            ("b@example.org", "kept", 1, "unseen"),
        ],
    )
    feed, objects, profiles = stores = [
        read_table(spark, out, name).collect() for name in STORES
    ]
    assert [len(rows) for rows in stores] == [6, 3, 1] and "idle" not in repr(
        feed + profiles
    )
    assert (
        "events/b",
        NOON,
        '{"userId": null, "useId": "back", "itemPrice": 1.10}',
    ) in objects
    assert_rows(
        spark.read.parquet(f"{out}/review").select("object_name"), [("events/c",)]
    )
    inactive_user_erasure(spark, out, out, CUTOFF)
    for name, rows in zip(STORES, stores):
        assert_rows(read_table(spark, out, name), rows)
