"""Tests for published reports, state tables and materialized intermediate results."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_rows, list_data_files
from tests.samples import make_df, settings
from tillroll.schemas import INT, LONG, TEXT, build_schema
from tillroll.sinks.batches import MAX_BATCHES_SETTING, BatchLog, RecentBatch
from tillroll.sinks.files import glob, label_of
from tillroll.sinks.periods import PIPE_CSV_OPTIONS, PeriodReport
from tillroll.sinks.tables import KeyedTable, RunningTotals, VersionLog
from tillroll.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_cleanup,
    release,
    get_shared_root,
)

REPORT_ROW_SCHEMA = "day string, number int, name string"
REPORTS = {
    "csv": PeriodReport(
        "names",
        "day",
        build_schema(number=INT, name=TEXT),
        "csv",
        PIPE_CSV_OPTIONS,
        ["number"],
    ),
    "parquet": PeriodReport("names", "day", build_schema(number=INT, name=TEXT)),
}


@pytest.fixture(params=REPORTS)
def report(request) -> PeriodReport:
    return REPORTS[request.param]


@pytest.fixture(params=["2", "99"], ids=["compacted", "appended"])
def any_compaction(spark, request):
    with settings(spark, {MAX_BATCHES_SETTING: request.param}):
        yield


def test_report_round_trips_edge_case_strings(spark, report, out):
    names = [
        "a|b",
        '"',
        '""',
        ' "x" ',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#",
        " ",
        "",
        None,
    ]
    names += ["null", "é😀", "\ufeffx", "\0", "x" * 100_000]
    rows = [("2024-01-19", number, name) for number, name in enumerate(names)]
    report.publish(make_df(spark, REPORT_ROW_SCHEMA, rows), out)
    assert_rows(report.read(spark, out), rows)


def test_each_non_null_period_gets_its_own_partition(spark, report, out):
    days = ["", " ", "../..", "a/b", "A", "a", "007", "7", "%41", "hex_41", "😀" * 10]
    rows = [(day, 1, "x") for day in days]
    report.publish(
        make_df(spark, REPORT_ROW_SCHEMA, [*rows, (None, 1, "no period")]), out
    )
    assert report.labels(spark, out) == set(map(label_of, days))
    assert_rows(report.read(spark, out), rows)


def test_publish_overwrites_or_clears_only_covered_partitions(spark, report, out):
    report.publish(
        make_df(
            spark, REPORT_ROW_SCHEMA, [(day, n, "old") for day in "abc" for n in (1, 2)]
        ),
        out,
    )
    original_files = list_data_files(f"{out}/names/day=a")
    report.publish(
        make_df(spark, REPORT_ROW_SCHEMA, [("b", 1, "new")]),
        out,
        covering={"b", "c", "d"},
    )
    assert_rows(
        report.read(spark, out), [("a", 1, "old"), ("a", 2, "old"), ("b", 1, "new")]
    )
    assert list_data_files(f"{out}/names/day=a") == original_files


@pytest.mark.parametrize(
    "limit, sizes", [(2000, [1000]), (1000, [1000]), (400, [400, 400, 200])]
)
def test_each_partition_splits_into_ordered_files_by_row_count(
    spark, out, monkeypatch, limit, sizes
):
    monkeypatch.setattr("tillroll.sinks.periods.LINES_PER_FILE", limit)
    rows = [
        (day, -n, "x") for day, count in (("a", 1000), ("b", 300)) for n in range(count)
    ]
    REPORTS["csv"].publish(make_df(spark, REPORT_ROW_SCHEMA, rows), out)
    files = [
        file.read_text().splitlines()[1:]
        for file in sorted(list_data_files(f"{out}/names/day=a"))
    ]
    assert (
        list(map(len, files)) == sizes
        and len(list_data_files(f"{out}/names/day=b")) == 1
    )
    assert [line for file in files for line in file] == [
        f"{n}|x" for n in range(-999, 1)
    ]


def test_rows_stay_sorted_when_one_task_writes_many_partitions(spark, out):
    numbers = Random(0).sample(range(3000), 3000)
    REPORTS["csv"].publish(
        make_df(spark, REPORT_ROW_SCHEMA, [(f"d{n % 30}", n, "x") for n in numbers]),
        out,
    )
    for day in range(30):
        (file,) = list_data_files(f"{out}/names/day=d{day}")
        assert file.read_text().splitlines()[1:] == [
            f"{n}|x" for n in range(day, 3000, 30)
        ]


def test_appending_recent_batch_lists_only_latest_partitions(spark, out, monkeypatch):
    for number, name in ((1, "old"), (600, "whole"), (1100, "x"), (1600, "whole")):
        batch_dir = Path(
            out, f"shelf={number // 500:06d}", f"batch={number:09d}-{name}"
        )
        batch_dir.mkdir(parents=True)
        (batch_dir / "_SUCCESS").touch()
    glob_patterns = []
    log = BatchLog(spark, out, build_schema(id=LONG))
    monkeypatch.setattr(
        "tillroll.sinks.batches.glob",
        lambda *args: glob_patterns.append(args[1]) or glob(*args),
    )
    assert log.append(RecentBatch("new"), spark.range(1)).endswith(
        "batch=000001601-new"
    )
    assert len(log.live_folders()) == 2
    assert not [
        pattern
        for pattern in glob_patterns
        if "=000000/" in pattern or "=000001/" in pattern
    ]
    assert log.folder_of("old")


def test_keyed_table_upsert_keeps_highest_sequence_per_key(spark, out, any_compaction):
    table = KeyedTable(
        BatchLog(spark, out, build_schema(key=TEXT, at=INT)), ["key"], "at"
    )
    batches = [
        ("1", [("a", 5), (None, 1)]),
        ("2", [("a", 3), (None, 2)]),
        ("3", [("b", 1)]),
    ]
    for batch_name, rows in [
        *batches,
        ("1", [("offered again", 9)]),
        ("4", [("b", 2), ("b", 0)]),
    ]:
        table.upsert(batch_name, make_df(spark, "key string, at int", rows))
    assert_rows(table.read(), [("a", 5), (None, 2), ("b", 2)])
    assert len(table.log.live_folders()) <= int(spark.conf.get(MAX_BATCHES_SETTING))


def test_version_log_retracts_superseded_versions(spark, out, any_compaction):
    versions = VersionLog(
        BatchLog(spark, out, build_schema(key=TEXT, at=INT, sign=INT)), ["key"], "at"
    )
    steps = [
        ("1", [("a", 1), ("a", 2), (None, 1)], [("a", 2, 1), (None, 1, 1)]),
        ("2", [("a", 2), (None, 0)], []),
        ("3", [(None, 3)], [(None, 3, 1), (None, 1, -1)]),
        ("3", [(None, 3)], [(None, 3, 1), (None, 1, -1)]),
        ("4", [("a", 4)], [("a", 4, 1), ("a", 2, -1)]),
    ]
    for batch_name, rows, expected_changes in steps:
        assert_rows(
            versions.apply(batch_name, make_df(spark, "key string, at int", rows)),
            expected_changes,
        )
    balance_df = versions.log.read().groupBy("key").agg(F.sum(col("at") * col("sign")))
    assert_rows(balance_df, [("a", 4), (None, 3)])


def test_running_totals_rewrite_affected_periods_and_drop_empty_ones(
    spark, out, any_compaction
):
    totals = RunningTotals(
        BatchLog(spark, out, build_schema(day=TEXT, n=LONG), "day"), "n"
    )
    steps = [
        ("1", {"a": 1, "b": 1, "c": 1}),
        ("2", {"a": -1}),
        ("3", {"b": 2}),
        ("3", {"b": 2}),
    ]
    for batch_name, deltas in steps:
        assert totals.add(
            batch_name, make_df(spark, "day string, n long", deltas.items())
        ) == set(deltas)
    assert_rows(totals.read(), [("b", 3), ("c", 1)])
    before_df, after_df = totals.around("3")
    assert_rows(before_df, [("b", 1)])
    assert_rows(after_df, [("b", 3)])


def test_cleanup_deletes_intermediates_and_release_deletes_result(spark):
    original_files = list_data_files(get_shared_root(spark))
    result_df = materialize_with_cleanup(
        spark, "last", lambda: materialize(spark.range(1), "step")
    )
    assert {
        file.parent.name[:4]
        for file in list_data_files(get_shared_root(spark)) - original_files
    } == {"last"}
    release(result_df, spark.range(1))
    assert list_data_files(get_shared_root(spark)) == original_files


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
