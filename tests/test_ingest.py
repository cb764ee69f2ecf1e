"""Tests for ingestion: stores, the bucket, dumps and history. Malformed payloads are synthetic."""

import json
import re
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows, list_data_files, get_physical_plan, plans_written
from tests.odd_tables import generate_edge_case_tables
from tests.samples import (
    CATEGORIES,
    NOON,
    RESOURCES,
    append_parquet_files,
    batches_read,
    make_requests,
    deliveries,
    event_body,
    feed,
    make_df,
    make_event_on,
    requests,
    resource_body,
    stopping_at,
)
from tillroll.plans.catalog.categories import load_envelopes
from tillroll.plans.catalog.history import record_history
from tillroll.plans.ingest.dumps import (
    DATASETS,
    control_totals,
    line_schema,
    load_dump,
    load_dumps,
    write_dump,
)
from tillroll.plans.ingest.feed import events_enriched
from tillroll.plans.ingest.incremental import (
    merge_pending_loads,
    merge_load,
    sales_table,
)
from tillroll.plans.ingest.landing import (
    DocumentStore,
    EventStore,
    event_landing,
    land_events,
)
from tillroll.schemas import get_column_types
from tillroll.sources.requests import USER_ENDPOINT
from tillroll.streaming.landing import stream_event_landing


def assert_ingested_once(
    store: EventStore, stored_ids: list[int], rejected_ids: list[int]
) -> None:
    assert_rows(store.versions().select("request_id"), zip(stored_ids))
    assert_rows(store.acknowledgements.read().select("request_id"), zip(stored_ids))
    assert_rows(store.quarantine.read().select("request_id"), zip(rejected_ids))


@pytest.mark.parametrize("stage", ["events", "quarantine", "acknowledgements"])
def test_landing_retry_after_failure_ingests_exactly_once(spark, out, stage):
    requests_df = requests(
        spark, event_body(), "[]", event_body(user_id=None, item_price=4.5)
    )
    store = EventStore(spark, out)
    with stopping_at(f"{out}/{stage}"):
        store.land(requests_df)
    assert store.acknowledgements.read().count() <= store.versions().count()
    store.land(requests_df)
    assert_rows(store.versions().select("request_id"), [(1,), (3,)])
    assert_rows(store.current("user_id", "item_price"), [("e", 3, None, "4.5")])
    assert_rows(
        store.quarantine.read().select("reason", "body"), [("not_json_object", "[]")]
    )
    assert_rows(store.acknowledgements.read(), [(1, "e"), (3, "e")])
    files_before = list_data_files(out)
    store.land(requests_df)
    assert list_data_files(out) == files_before


@pytest.mark.parametrize("stage", ["quarantine", "acknowledgements"])
def test_retry_with_new_requests_creates_no_duplicates(spark, out, stage):
    bodies = [event_body(), "[]", event_body(), "{}"]
    store = EventStore(spark, out)
    with stopping_at(f"{out}/{stage}"):
        store.land(requests(spark, *bodies[:2]))
    store.land(requests(spark, *bodies))
    assert_ingested_once(store, [1, 3], [2, 4])


def test_streaming_after_batch_run_creates_no_duplicates(spark, tmp_path, out):
    event_landing(
        spark,
        append_parquet_files(
            tmp_path, event_requests=make_requests(event_body(), "[]")
        ),
        out,
    )
    tables = append_parquet_files(
        tmp_path, event_requests=make_requests(event_body(), first=3)
    )
    assert_rows(stream_event_landing(spark, tables, out).select("versions"), [(2,)])
    assert_ingested_once(EventStore(spark, out), [1, 3], [2])


def test_landing_reads_only_batches_with_overlapping_request_id_ranges(spark, out):
    with batches_read() as read_folders:
        for first_id in (10, 20, 30):
            store = land_events(
                requests(spark, event_body(), "[]", first=first_id), out
            )
        assert not read_folders
        land_events(requests(spark, event_body(), event_body(), first=29), out)
        assert read_folders and all(folder.endswith("-31") for folder in read_folders)
    assert_ingested_once(store, [10, 20, 29, 30], [11, 21, 31])


def test_store_deduplicates_overlapping_loads_and_partitions_by_day(spark, out):
    bodies = [event_body(), "[]", event_body(process_time="2024-01-01T00:00:00Z")]
    land_events(requests(spark, *bodies[1:], first=2), out)
    store = land_events(requests(spark, *bodies), out)
    assert_rows(store.current("process_time"), [("e", 3, "2024-01-01T00:00:00Z")])
    assert_rows(store.versions().select("request_id"), [(1,), (3,)])
    assert_rows(store.quarantine.read().select("request_id"), [(2,)])
    assert store.current_where(col("process_time").startswith("2024-01-19")).isEmpty()
    assert store.days() == {"2024-01-01", "2024-01-19"}
    assert "userId" in spark.read.parquet(f"{out}/events").columns


def test_compaction_preserves_versions_and_committed_batch_ids(spark, out):
    store = EventStore(spark, out)
    for request_id in (1, 2, 2):
        store.land_batch(
            requests(spark, event_body(), first=request_id), f"load-{request_id}"
        )
        store.compact()
    assert len(store.log.live_folders()) == 1
    assert_rows(store.versions().select("request_id"), [(1,), (2,)])
    assert_rows(store.acknowledgements.read(), [(1, "e"), (2, "e")])


def test_failed_upsert_leaves_table_unchanged(spark, out):
    store = DocumentStore(spark, out, USER_ENDPOINT)
    store.start_as(make_df(spark, "user_profiles", [("a@example.org", "A", 30)]))
    users = [
        {"email": email, "name": None, "age": "31"} for email in ("a@example.org", "A@")
    ]
    requests_df = requests(spark, *map(json.dumps, users))
    with stopping_at(f"{out}/users"):
        store.land(requests_df)
    assert_rows(store.current(), [("a@example.org", "A", 30, None)])
    store.land(requests_df)
    assert_rows(
        store.current(), [("a@example.org", None, None, 1), ("A@", None, None, 2)]
    )


def test_dump_round_trip_is_lossless(spark, tmp_path, out):
    users = [
        ("a\n ", "", -1, None, " é ", '"'),
        ("b", None, None, "1.50", "\\", "\r"),
    ] * 2
    write_dump(
        make_df(spark, "user_profiles", users), "user_profiles", str(tmp_path / "dump")
    )
    assert_rows(load_dump(spark, "user_profiles", str(tmp_path / "dump"), out), users)


def test_control_totals_of_all_dumps_match_source_tables(spark, tmp_path, out):
    tables = generate_edge_case_tables()
    paths = {}
    expected = []
    for dataset in DATASETS:
        paths[dataset] = str(tmp_path / dataset)
        write_dump(make_df(spark, dataset, tables[dataset]), dataset, paths[dataset])
        for column in get_column_types(line_schema(dataset)):
            row_count = len(tables[dataset])
            values = [
                str(row[column])
                for row in tables[dataset]
                if row.get(column) is not None
            ]
            totals = (
                row_count,
                row_count - len(values),
                len(set(values)),
                len("".join(values)),
            )
            expected.append((dataset, column, *totals))
    assert_rows(load_dumps(spark, paths, out), expected)


def test_control_totals_separate_same_named_columns_without_names_in_shuffle_keys(
    spark,
):
    rows = [("é", 10), ("", None), (None, 10), ("10", -1)] * 2
    datasets = {
        "first": make_df(spark, "id string, value int", rows),
        "empty": make_df(spark, "id string", []),
        "last": make_df(spark, "flag boolean, id string", [(True, "é"), (False, None)]),
    }
    totals_df = control_totals(datasets)
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?)\)", get_physical_plan(totals_df)
    )
    assert_rows(
        totals_df,
        [
            ("first", "id", 8, 2, 3, 6),
            ("first", "value", 8, 2, 2, 12),
            ("empty", "id", 0, 0, 0, 0),
            ("last", "flag", 2, 0, 2, 9),
            ("last", "id", 2, 1, 1, 1),
        ],
    )
    assert len(shuffle_keys) == 2
    assert not [
        keys for keys in shuffle_keys if "dataset" in keys or "column_name" in keys
    ]


def test_malformed_lines_are_quarantined(spark, tmp_path, out):
    bad_lines = ['{"age": "30"}', '{"age": 1} {"age": 2}', "[]", '{"age": ']
    (tmp_path / "users").write_text(
        "\n".join(['{"age": 30, "other": 1}', " ", *bad_lines])
    )
    assert_rows(
        load_dump(spark, "user_profiles", f"{tmp_path}/users", out).select("age"),
        [(30,)],
    )
    assert_rows(
        spark.read.parquet(f"{out}/user_profiles").select("line"), zip(bad_lines)
    )


def test_valid_dump_clears_quarantine_without_second_scan(spark, tmp_path, out):
    dump = tmp_path / "users"
    dump.write_text("[]")
    load_dump(spark, "user_profiles", str(dump), out)
    dump.write_text('{"age": 30}\n{"age": 30}\n{"age": null}\n{}')
    with plans_written() as plans:
        users_df = load_dump(spark, "user_profiles", str(dump), out)
    assert sum(plan.count("FileScan") for plan in plans) == 1
    assert_rows(users_df.select("email", "age"), [(None, 30), (None, None)] * 2)
    quarantine_df = spark.read.parquet(f"{out}/user_profiles")
    assert_rows(quarantine_df.select("file", "line"), [])


def test_malformed_line_filter_is_pushed_down_and_keeps_duplicates(
    spark, tmp_path, out
):
    # These malformed lines are synthetic test data.
    dump = tmp_path / "users"
    bad_lines = ["null", "null", '""', '{"email": null, "age": ""}']
    dump.write_text("\n".join(["{}", "", *bad_lines, "{}"]))
    with plans_written() as plans:
        assert (
            load_dump(spark, "user_profiles", str(dump), out, numbered=True).count()
            == 2
        )
    assert "PushedFilters: [IsNotNull(misfit.line)]" in plans[-1]
    quarantine_df = spark.read.parquet(f"{out}/user_profiles")
    assert_rows(
        quarantine_df.select("file", "line"),
        [(f"file:{dump}", line) for line in bad_lines],
    )


def test_empty_dump_preserves_schema(spark, tmp_path, out):
    (tmp_path / "empty").mkdir()
    totals_df = load_dumps(spark, {"categories": str(tmp_path / "empty")}, out).drop(
        "dataset"
    )
    assert_rows(
        totals_df, [(name, 0, 0, 0, 0) for name in ("id", "name", "percent", "tenant")]
    )


def test_responses_without_content_array_are_quarantined(spark, out):
    valid_body = (
        '{"content": [{"id": "CAT.7", "percent": 0.0001}, 5, {"percent": 0.10000}]}'
    )
    bad_bodies = ['{"content": "[]"}', '{"content": {}}', None]
    responses_df = make_df(
        spark,
        "category_responses",
        make_requests(valid_body, '{"content": []}', *bad_bodies),
    )
    assert_rows(
        load_envelopes(responses_df, out).select(
            "element_index", "category_id", "rate"
        ),
        [(0, "CAT.07", Decimal("0.0001")), (1, None, None), (2, None, None)],
    )
    assert_rows(spark.read.parquet(out).select("body"), zip(bad_bodies))


def test_merge_load_is_idempotent(spark, out):
    table = sales_table(spark, out)
    merge_load(table, "first", feed(spark, {}))
    with stopping_at(out):
        merge_load(table, "late", feed(spark, {}, {}, first=2))
    for _ in range(2):
        merge_load(table, "late", feed(spark, {}, {}, first=2))
    assert_rows(table.read(), [("2024-01-19", "map", 3, 3)])


def test_merge_pending_loads_adds_new_rows_to_partially_loaded_month(spark, out):
    table = sales_table(spark, out)
    late_event = {"received_at": NOON + timedelta(days=30)}
    merge_pending_loads(table, feed(spark, {}))
    merge_pending_loads(table, feed(spark, {}, make_event_on("2024-01-20"), late_event))
    assert_rows(
        table.read(), [("2024-01-19", "map", 2, 3), ("2024-01-20", "map", 1, 2)]
    )


def test_history_has_one_version_per_change_when_requests_are_replayed(spark, out):
    stored_df = make_df(spark, "resource_docs", RESOURCES[:1])
    bodies = [resource_body("map", name=name) for name in ("A", "A", None, "A")]
    for count in (2, 4, 4):
        history_df = record_history(stored_df, requests(spark, *bodies[:count]), out)
    assert_rows(
        history_df.select("version", "name", "is_current"),
        [(1, "Star Map", False), (2, "A", False), (3, None, False), (4, "A", True)],
    )


def test_cleaned_inputs_can_be_joined_in_sql(spark, tmp_path):
    rows = {
        "usage_events": deliveries({}),
        "resource_docs": RESOURCES,
        "categories": CATEGORIES,
    }
    events_enriched(spark, append_parquet_files(tmp_path, **rows))
    from_sql = "FROM events JOIN resources USING (resource_id) JOIN categories USING (category_id)"
    assert_rows(
        spark.sql(f"SELECT time_zone, category_name {from_sql}"), [("-07:00", "Maps")]
    )
