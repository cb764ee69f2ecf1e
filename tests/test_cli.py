"""End-to-end tests for each CLI command, from input files to output files."""

import json
import logging
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.samples import (
    CATEGORIES,
    RESOURCES,
    append_parquet_files,
    deliveries,
    event_body,
    resource_body,
)
from tillroll.cli import build_parser, main
from tillroll.plans.charts.daily_job import TOP_TEN
from tillroll.plans.ingest.incremental import sales_table
from tillroll.plans.ingest.landing import EventStore
from tillroll.plans.revenue.royalties import STATEMENTS
from tillroll.plans.usage.monthly_job import read_usage

MUSIC_CATEGORY = {"id": "CAT.02", "name": "Music", "percent": 0.5}
EXPECTED_CHART = [("2024-01-19", 1, "CAT.002", "Music", "map", "New")]
EXPECTED_STATEMENT = [("2024-01", "tone", 1, 0, 10, 5)]


@pytest.fixture
def run(spark, tmp_path: Path):
    """Yield a CLI runner that expands ``@`` to a temporary directory of sample inputs."""
    files = {
        "events/event-e.json": json.dumps(json.loads(event_body()), indent=2),
        "events/restored/a b+c%.json": "[]",
        "events.jsonl": f"{event_body()}\n{event_body()}\n",
        "resources.jsonl": f"{resource_body('map', name='Old')}\n{resource_body('map')}\n",
        "categories.jsonl": json.dumps(MUSIC_CATEGORY),
        "envelope.json": json.dumps({"content": [MUSIC_CATEGORY]}, indent=2),
        "event-inbox/9.json": event_body(resource_id="song"),
        "event-inbox/10.json": event_body().replace(", ", ",\n"),
        "resource-inbox/1.json": resource_body("map"),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    append_parquet_files(
        tmp_path,
        usage_events=deliveries({}),
        resource_docs=RESOURCES,
        categories=CATEGORIES,
    )
    yield lambda command, *args: main(
        [*command.replace("@", f"{tmp_path}/").split(), *args]
    )
    logging.getLogger("tillroll").setLevel(logging.NOTSET)


def test_top_ten_from_one_file_per_event(spark, run, out, caplog):
    dimension_args = "--resource-lines @resources.jsonl --envelope @envelope.json"
    run(f"top-ten --event-files @events {dimension_args} --out @out")
    assert_rows(TOP_TEN.read(spark, out), EXPECTED_CHART)
    quarantined = spark.read.parquet(f"{out}/quarantine/objects").select("object_name")
    assert_rows(quarantined, [("events/restored/a b+c%.json",)])
    assert f"wrote 1 rows to {out}/quarantine/objects" in caplog.text


@pytest.mark.parametrize(
    "source, seconds",
    [("--event-files @events", 25), ("--event-lines @events.jsonl", 50)],
)
def test_usage(spark, run, out, source, seconds):
    run(f"usage {source} --month 2024-01 --out @out")
    published = read_usage(spark, out).select("area", "total_duration_in_sec")
    assert_rows(published, [("GB", seconds), ("-07:00", seconds)])


def test_empty_input_folder_produces_empty_reports(spark, run, tmp_path, out):
    (tmp_path / "nothing").mkdir()
    run("usage --event-files @nothing --out @out")
    assert read_usage(spark, out).isEmpty()


@pytest.mark.parametrize("mode", ["", "--stream"])
def test_pipeline_from_ingestion_to_top_ten_and_royalties(spark, run, out, mode):
    run(f"land-events --inbox @event-inbox --store @store {mode}")
    run("compact-events --store @store")
    snapshot_args = "--start-as @resource_docs.parquet"
    run(
        f"upsert resources --inbox @resource-inbox --store @store {snapshot_args} {mode}"
    )
    dimension_args = "--resource-store @store --category-lines @categories.jsonl"
    run(f"top-ten --store @store {dimension_args} --day 2024-01-19 --out @out")
    assert_rows(TOP_TEN.read(spark, out), EXPECTED_CHART)
    run(f"royalties --store @store {dimension_args} --run-date 2024-02-01 --out @out")
    assert_rows(STATEMENTS.read(spark, out), EXPECTED_STATEMENT)


def test_invalid_inbox_files_are_quarantined_without_failing_stream(
    spark, run, tmp_path
):
    for name, text in {
        "11.json": "",
        "_12.json": event_body(),
        "notes.txt": "hello",
    }.items():
        (tmp_path / "event-inbox" / name).write_text(text)
    for mode in ("--stream", ""):
        run(f"land-events --inbox @event-inbox --store @store {mode}")
        store = EventStore(spark, str(tmp_path / "store"))
        assert_rows(store.versions().select("request_id"), [(9,), (10,)])
        assert_rows(
            store.quarantine.read().select("request_id", "reason", "stray_file"),
            [
                (11, "not_json_object", None),
                (None, "unnumbered_file", "_12.json"),
                (None, "unnumbered_file", "notes.txt"),
            ],
        )


def test_royalties_deduplicate_restored_event_files(spark, run, tmp_path, out):
    (tmp_path / "events/restored/_event-e.json").write_text(event_body(item_price="99"))
    dimension_args = "--resource-lines @resources.jsonl --envelope @envelope.json"
    run(f"royalties --event-files @events {dimension_args} --out @out")
    assert_rows(STATEMENTS.read(spark, out), EXPECTED_STATEMENT)


@pytest.mark.parametrize("requests, events", [("", 0), ("--inbox @event-inbox", 1)])
def test_upkeep_writes_bucket_audit_and_events(
    spark, run, tmp_path, out, requests, events
):
    (tmp_path / "bucket/events").mkdir(parents=True)
    (tmp_path / "bucket/events/.hidden").write_text("{}")
    run(f"upkeep --bucket @bucket {requests} --out @out")
    statuses = spark.read.parquet(f"{out}/audit").select("status")
    assert_rows(statuses, [("misnamed",)] + [("ok",)] * events)
    assert spark.read.parquet(f"{out}/events").count() == 1 + events


def test_stale_days_are_listed_without_publishing(spark, run, tmp_path, out):
    run("stale-days --tables @ --out @out --result @unpublished")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/unpublished"), [("2024-01-19", 0, 0, 1)]
    )
    assert not Path(out).exists()
    dimension_args = "--resource-lines @resources.jsonl --envelope @envelope.json"
    run(f"top-ten --feed @usage_events.parquet {dimension_args} --out @out")
    run("stale-days --tables @ --out @out --result @renamed")
    assert_rows(spark.read.parquet(f"{tmp_path}/renamed"), [("2024-01-19", 0, 1, 1)])


def test_named_loads(spark, run, out):
    run("merge-sales --feed @usage_events.parquet --name First --out @out/sales")
    assert_rows(
        sales_table(spark, f"{out}/sales").read(), [("2024-01-19", "map", 1, 1)]
    )
    run(
        "restate-usage --feed @usage_events.parquet --name First --out @out --result @out/changes"
    )
    assert_rows(
        spark.read.parquet(f"{out}/changes"), [("2024-01", "map", "added", None, 25)]
    )


def test_check_dumps(spark, run, out):
    run(
        "check-dumps --dump resource_docs @resources.jsonl --quarantine @misfits --result @out"
    )
    name_stats = spark.read.parquet(out).where("column_name = 'name'")
    assert_rows(name_stats, [("resource_docs", "name", 2, 0, 2, 6)])


def test_sql_prints_query_result(run, capsys):
    from_clause = (
        "usage JOIN resources USING (resource_id) JOIN top_sellers USING (resource_id)"
    )
    run(
        "sql --tables @",
        f"SELECT percent_of(position, month_total * 32) FROM {from_clause}",
    )
    assert "0.125" in capsys.readouterr().out


def test_run_passes_options_to_job(spark, run, out):
    run("run royalties_monthly --tables @ --out @out --run-date 2024-03-01")
    assert STATEMENTS.read(spark, out).isEmpty()
    run("run royalties_monthly --tables @ --out @out --run-date 2024-02-01")
    assert_rows(
        STATEMENTS.read(spark, out).select("provider_id", "royalty"), [("ink", 1.25)]
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    assert "approx_heavy_sellers" in capsys.readouterr().out
