"""Tests for streaming jobs with out-of-order input, multiple micro-batches and restarts."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from tests.compare import assert_matches_sql, assert_rows, list_data_files
from tests.odd_tables import generate_edge_case_tables
from tests.samples import (
    CATEGORIES,
    NOON,
    RESOURCES,
    append_parquet_files,
    batches_read,
    make_requests,
    deliveries,
    make_event_on,
    resource_body,
    settings,
    stopping_at,
)
from tillroll.jobs import all_jobs
from tillroll.plans.revenue.royalties import read_terms
from tillroll.sinks.batches import MAX_BATCHES_SETTING
from tillroll.sources.tables import MAX_BATCH_BYTES_SETTING, stream_table
from tillroll.streaming import duckdb_sql
from tillroll.streaming.pending import stream_pending_resources
from tillroll.streaming.reports import stream_top_ten_refresh, stream_usage_refresh
from tillroll.streaming.royalties import (
    royalty_ledger,
    start_royalty_accrual,
    stream_royalty_accrual,
)
from tillroll.streaming.sessions import start_user_sessions, stream_user_sessions

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
STREAMED_TABLES = (
    "usage_events",
    "event_requests",
    "resource_requests",
    "user_requests",
)
SINGLE_FILE_BATCH_CONF = {MAX_BATCH_BYTES_SETTING: "1", MAX_BATCHES_SETTING: "2"}


def delete_last_commit(output_dir: str) -> None:
    """Simulate a failure between a batch's writes and its commit, so that Spark replays it."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def check_in_pieces(spark, name: str, folder: Path) -> None:
    rows_by_table = generate_edge_case_tables(seed=1)
    output_dir = str(folder / "out")
    streamed_tables = {table: rows_by_table.pop(table) for table in STREAMED_TABLES}
    for table in streamed_tables.values():
        Random(0).shuffle(table)
    chunks = [
        {table: rows[i::3] for table, rows in streamed_tables.items()} for i in range(3)
    ]
    tables_dir = append_parquet_files(folder, **rows_by_table, **chunks[0])
    append_parquet_files(folder, **chunks[1])
    STREAMING_JOBS[name](spark, tables_dir, output_dir)
    delete_last_commit(output_dir)
    append_parquet_files(folder, **chunks[2])
    STREAMING_JOBS[name](spark, tables_dir, output_dir)
    written_files = list_data_files(output_dir)
    assert_matches_sql(
        STREAMING_JOBS[name](spark, tables_dir, output_dir),
        getattr(duckdb_sql, name.upper()),
        tables_dir,
    )
    assert list_data_files(output_dir) == written_files


@pytest.fixture(scope="class")
def checks(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    with settings(spark, SINGLE_FILE_BATCH_CONF), ThreadPoolExecutor() as pool:
        yield {
            name: pool.submit(
                check_in_pieces, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMING_JOBS
        }


class TestBatchBoundaries:
    @pytest.mark.parametrize("name", STREAMING_JOBS)
    def test_result_is_independent_of_batching_ordering_and_replays(self, checks, name):
        checks[name].result()


@pytest.fixture
def tables(tmp_path: Path) -> Path:
    append_parquet_files(tmp_path, resource_docs=RESOURCES, categories=CATEGORIES)
    return tmp_path


@pytest.mark.parametrize(
    "stream, totals, report, period, length",
    [
        (stream_top_ten_refresh, "top_ten/sales", "top_ten", "report_date", 10),
        (stream_usage_refresh, "usage/totals", "country", "report_month", 7),
    ],
)
def test_event_date_change_clears_old_partition_and_preserves_others(
    spark, tables, out, stream, totals, report, period, length
):
    unchanged_day = "2024-01-01"
    old_day = "2024-02-01"
    new_day = "2024-03-01"
    stream(
        spark,
        append_parquet_files(
            tables,
            usage_events=deliveries(
                make_event_on(unchanged_day), make_event_on(old_day)
            ),
        ),
        out,
    )
    original_files = list_data_files(
        f"{out}/{report}/{period}={unchanged_day[:length]}"
    )
    append_parquet_files(
        tables, usage_events=deliveries(make_event_on(new_day, event_id="e2"), first=3)
    )
    with stopping_at(f"{out}/state/{totals}"):
        stream(spark, str(tables), out)
    periods_df = stream(spark, str(tables), out).select(period).distinct()
    assert_rows(periods_df, [(unchanged_day[:length],), (new_day[:length],)])
    assert original_files and original_files <= list_data_files(out)


def test_reversal_uses_original_royalty_after_rate_change(spark, tables, out):
    events_df = stream_table(
        spark, append_parquet_files(tables, usage_events=deliveries({})), "usage_events"
    )
    query = start_royalty_accrual(
        events_df, lambda: read_terms(spark, str(tables)), out, "1 second"
    )
    try:
        query.processAllAvailable()
        append_parquet_files(tables, categories=[(3, "CAT.01", "Maps", "0.9")])
        append_parquet_files(
            tables, usage_events=deliveries({"event_id": "e1"}, first=2)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    ledger_df = (
        royalty_ledger(spark, out).log.read().select("provider_id", "sign", "royalty")
    )
    old_royalty = Decimal("1.25")
    new_royalty = Decimal(9)
    assert_rows(
        ledger_df,
        [("ink", 1, old_royalty), ("ink", -1, old_royalty), ("ink", 1, new_royalty)],
    )


def test_batch_scans_history_only_back_to_superseded_versions(spark, tables, out):
    def run_and_get_scanned_batches(batch_number: int, event: dict) -> set[int]:
        append_parquet_files(tables, usage_events=deliveries(event, first=batch_number))
        with batches_read() as scanned_dirs:
            events_df = stream_table(spark, str(tables), "usage_events")
            start_royalty_accrual(
                events_df, lambda: read_terms(spark, tables), out
            ).awaitTermination()
        return {1 + int(batch_dir.rpartition("-")[2]) for batch_dir in scanned_dirs} - {
            batch_number
        }

    assert not any(
        run_and_get_scanned_batches(batch_number, {}) for batch_number in range(1, 5)
    )
    assert run_and_get_scanned_batches(5, {"event_id": "e4"}) == {3, 4}
    assert run_and_get_scanned_batches(6, {"event_id": "e1"}) == {1, 2, 3, 4, 5}
    assert_rows(
        stream_royalty_accrual(spark, str(tables), out), [("2024-01", "ink", 4, 5)]
    )


def test_new_sessions_do_not_scan_earlier_weeks(spark, tables, out):
    stream_user_sessions(
        spark,
        append_parquet_files(
            tables, usage_events=deliveries(make_event_on("2024-01-01"))
        ),
        out,
    )
    tables_dir = append_parquet_files(
        tables, usage_events=deliveries(make_event_on("2024-01-09"))
    )
    with batches_read() as scanned_dirs:
        start_user_sessions(
            stream_table(spark, tables_dir, "usage_events"), out
        ).awaitTermination()
    assert not scanned_dirs


def test_late_event_merges_sessions_across_midnight(spark, tables, out):
    before, midnight, after = [
        NOON + timedelta(hours=hours) for hours in (11.5, 12, 12.5)
    ]
    append_parquet_files(
        tables, usage_events=deliveries({"received_at": before}, {"received_at": after})
    )
    assert stream_user_sessions(spark, str(tables), out).count() == 2
    append_parquet_files(
        tables, usage_events=deliveries({"received_at": midnight}, first=3)
    )
    assert_rows(
        stream_user_sessions(spark, str(tables), out), [("u", before, after, 3, 75)]
    )


def test_pending_event_resolves_to_resource_with_lowest_request_id(spark, tables, out):
    append_parquet_files(tables, usage_events=deliveries({"resource_id": "new"}, {}))
    steps = [
        ([], (1, "unregistered", None)),
        (make_requests(resource_body("new"), first=5), (1, "waited", 5)),
        (make_requests(resource_body("new"), first=0), (1, "known", 0)),
    ]
    for registrations, expected in steps:
        append_parquet_files(tables, resource_requests=registrations)
        pending_df = stream_pending_resources(spark, str(tables), out)
        assert_rows(
            pending_df.select("delivery_id", "status", "request_id"), [expected]
        )
