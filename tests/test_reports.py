"""Tests for the daily and monthly jobs: hand-computed results, output files and reruns."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_rows, executed_plan_of, list_data_files
from tests.samples import (
    CATEGORIES,
    NOON,
    RESOURCES,
    append_parquet_files,
    make_requests,
    deliveries,
    make_dimensions,
    event_body,
    feed,
    make_df,
    make_event_on,
    resource_body,
    stopping_at,
)
from tillroll.plans.charts import daily_job
from tillroll.plans.charts.daily_job import TOP_TEN, requests_to_top_ten
from tillroll.plans.charts.top_sellers import (
    rank_by_category,
    daily_sales,
    top_sellers_daily,
)
from tillroll.plans.ingest.landing import EventStore
from tillroll.plans.revenue.royalties import requests_to_royalties
from tillroll.plans.usage import monthly_job
from tillroll.plans.usage.monthly_job import read_usage, requests_to_usage
from tillroll.plans.usage.restatement import (
    RESOURCE_TOTALS,
    restate,
    usage_late_restatement,
)
from tillroll.plans.usage.shares import usage_by_country, compute_usage_shares, uses
from tillroll.workspace import materialize

IN_ITALY = {"country_code": "IT", "event_time": "2024-01-31T23:30:00-01:00"}
SONG = {"resource_id": "song"}
SALES = [{}, {}, SONG, IN_ITALY, IN_ITALY | SONG] * 2


def bucket(spark, *contents):
    objects = [
        (f"events/{index}.json", NOON, text) for index, text in enumerate(contents)
    ]
    return make_df(
        spark, "event_objects", [*objects, ("events_backup/0.json", NOON, event_body())]
    )


def test_unknown_resources_are_ranked_together_with_null_id_last(spark):
    sold_ids = ["map", "map", "atlas", "gone", None, None]
    events_df = feed(
        spark, *[{"resource_id": key} for key in sold_ids], {"process_time": None}
    )
    assert_rows(
        rank_by_category(daily_sales(events_df), *make_dimensions(spark)).drop(
            "report_date"
        ),
        [
            (1, "CAT.001", "Maps", "map", "Star Map", 2),
            (2, "CAT.001", "Maps", "atlas", "Sea Atlas", 1),
            (1, None, None, "gone", None, 1),
            (2, None, None, None, None, None),
        ],
    )


def test_ranking_keeps_top_ten_positions_including_ties(spark):
    counts = [*range(1, 13), 3, 12]
    sales = [("2024-01-19", f"r{index}", count) for index, count in enumerate(counts)]
    sales = make_df(
        spark, "report_date string, resource_id string, purchases long", sales
    )
    ranked_df = rank_by_category(sales, *make_dimensions(spark))
    assert_rows(ranked_df.select("position"), zip([*range(1, 11), 1, 10]))


def test_daily_job_writes_sorted_files_and_quarantines_malformed_objects(spark, out):
    sales = [event_body(**sale) for sale in [*SALES, {"resource_id": "atlas"}]]
    bad_bodies = ["null", event_body(duration=2.5)]
    daily_job.publish_from_bucket(
        bucket(spark, *bad_bodies, *sales), *make_dimensions(spark), out
    )
    parts = sorted(list_data_files(f"{out}/top_ten/report_date=2024-01-19"))
    lines_per_file = [part.read_text().splitlines() for part in parts]
    header = "position|categoryId|categoryName|resourceId|resourceName"
    assert {lines[0] for lines in lines_per_file} == {header}
    assert [line for lines in lines_per_file for line in lines[1:]] == [
        "1|CAT.001|Maps|map|Star Map",
        "2|CAT.001|Maps|atlas|Sea Atlas",
        "1|CAT.002|Music|song|Rain Song",
    ]
    assert_rows(
        spark.read.parquet(f"{out}/quarantine/objects").select("content"),
        zip(bad_bodies),
    )


def test_daily_rerun_overwrites_only_target_partition(spark, out):
    events = [make_event_on("2024-01-01"), make_event_on("2024-01-02")]
    daily_job.publish_from_feed(feed(spark, *events), *make_dimensions(spark), out)
    first_day_files = list_data_files(f"{out}/top_ten/report_date=2024-01-01")
    corrected_df = feed(spark, *[event | {"resource_id": "song"} for event in events])
    daily_job.publish_from_feed(
        corrected_df, *make_dimensions(spark), out, day="2024-01-02"
    )
    published_df = TOP_TEN.read(spark, out).select("report_date", "resource_id")
    assert_rows(published_df, [("2024-01-01", "map"), ("2024-01-02", "song")])
    assert list_data_files(f"{out}/top_ten/report_date=2024-01-01") == first_day_files


@pytest.mark.parametrize(
    "folder, area, relative, areas",
    [
        ("country", "countryCode", "usagePercentRelativeCountry", ("GB", "IT")),
        ("timezone", "timeZone", "usagePercentRelativeTz", ("-07:00", "-01:00")),
    ],
)
def test_monthly_job_writes_expected_columns_and_rows(
    spark, out, folder, area, relative, areas
):
    monthly_job.publish_from_bucket(
        bucket(spark, *[event_body(**sale) for sale in SALES]), out
    )
    report_df = spark.read.parquet(f"{out}/{folder}/report_month=2024-01")
    metric_columns = ["usagePercentTotal", relative, "totalDurationInSec"]
    assert report_df.columns == ["month", "resourceId", area, *metric_columns]
    assert set(report_df.collect()) == {
        ("2024-01", "map", areas[0], 60.0, 66.66666666666666, 150),
        ("2024-01", "map", areas[1], 60.0, 50.0, 150),
        ("2024-01", "song", areas[0], 40.0, 33.33333333333333, 100),
        ("2024-01", "song", areas[1], 40.0, 50.0, 100),
    }


def test_usage_with_null_key_counts_toward_totals_but_has_null_share(spark):
    events_df = feed(
        spark,
        {},
        {"country_code": None},
        {"resource_id": None, "duration": 50},
        {"event_time": None},
        make_event_on("2024-02-01", duration=0),
        make_event_on("2024-03-01", duration=None),
    )
    assert_rows(
        compute_usage_shares(uses(events_df), "country_code"),
        [
            ("2024-01", "map", "GB", 50.0, 100 / 3, 50),
            ("2024-01", "map", None, 50.0, None, 50),
            ("2024-01", None, "GB", None, None, None),
            ("2024-02", "map", "GB", None, None, 0),
            ("2024-03", "map", "GB", None, None, None),
        ],
    )


def test_monthly_rerun_overwrites_only_target_partition(spark, out):
    events = [make_event_on("2024-01-01"), make_event_on("2024-02-01")]
    monthly_job.publish_from_feed(feed(spark, *events), out)
    files_before = list_data_files(out)
    monthly_job.publish_from_feed(feed(spark, *events * 2), out, month="2024-02")
    published_df = read_usage(spark, out).select(
        "report_month", "total_duration_in_sec"
    )
    assert_rows(published_df, [("2024-01", 25), ("2024-02", 50)] * 2)
    assert {file.parent.name for file in files_before ^ list_data_files(out)} == {
        "report_month=2024-02"
    }


def test_restatement_rewrites_only_old_and_new_months_of_moved_event(spark, out):
    restate(
        feed(spark, make_event_on("2024-01-01"), make_event_on("2024-02-01")),
        "first",
        out,
    )
    january_files = list_data_files(f"{out}/resource_totals/report_month=2024-01")
    changes_df = restate(
        feed(spark, make_event_on("2024-03-01", event_id="e2"), first=3), "second", out
    )
    assert_rows(
        changes_df,
        [
            ("2024-02", "map", "removed", 25, None),
            ("2024-03", "map", "added", None, 25),
        ],
    )
    assert_rows(
        RESOURCE_TOTALS.read(spark, out),
        [("2024-01", "map", 25), ("2024-03", "map", 25)],
    )
    assert (
        list_data_files(f"{out}/resource_totals/report_month=2024-01") == january_files
    )


def test_restatement_rerun_includes_new_deliveries(spark, tmp_path, out):
    for delivery_id in (1, 2):
        tables = append_parquet_files(
            tmp_path, usage_events=deliveries({}, first=delivery_id)
        )
        changes_df = usage_late_restatement(
            spark, tables, out, last_run=date(2024, 1, 1)
        )
    assert_rows(changes_df, [("2024-01", "map", "changed", 25, 50)])


def test_restatement_without_new_rows_rewrites_no_files(spark, tmp_path, out):
    tables = append_parquet_files(
        tmp_path,
        usage_events=deliveries(
            make_event_on("2024-01-01"), make_event_on("2024-03-25")
        ),
    )
    changes = usage_late_restatement(spark, tables, out).collect()
    files_before = list_data_files(out)
    assert_rows(usage_late_restatement(spark, tables, out), changes)
    assert list_data_files(out) == files_before


@pytest.fixture
def tables(tmp_path: Path) -> str:
    return append_parquet_files(
        tmp_path,
        event_requests=make_requests(
            event_body(resource_id="song"), "[]", event_body()
        ),
        resource_requests=make_requests(resource_body("map"), "[]"),
        resource_docs=RESOURCES,
        categories=CATEGORIES,
        category_responses=make_requests(
            '{"content": [{"id": "CAT.02", "percent": 0.25}]}', "{}"
        ),
    )


def test_royalty_pipeline_recovers_from_failure_at_each_stage(spark, tables, out):
    for stage in ("events", "acknowledgements", "royalties"):
        with stopping_at(f"{out}/{stage}"):
            requests_to_royalties(spark, tables, out)
    assert_rows(
        requests_to_royalties(spark, tables, out), [("2024-01", "tone", 1, 0, 10, 2.5)]
    )
    assert_rows(EventStore(spark, out).versions().select("request_id"), [(1,), (3,)])


def test_daily_pipeline_recovers_from_failure_at_each_stage(spark, tables, out):
    for stage in ("resources", "quarantine/resource", "charts"):
        with stopping_at(f"{out}/{stage}"):
            requests_to_top_ten(spark, tables, out)
    expected_row = ("2024-01-19", 1, "CAT.002", "Music", "map", "New")
    assert_rows(requests_to_top_ten(spark, tables, out), [(*expected_row, 1)])
    assert_rows(TOP_TEN.read(spark, out), [expected_row])
    assert_rows(EventStore(spark, out).versions().select("request_id"), [(1,), (3,)])


def test_monthly_pipeline_recovers_and_clears_stale_month_after_correction(
    spark, tables, out
):
    with stopping_at(f"{out}/events"):
        requests_to_usage(spark, tables, out)
    assert_rows(
        requests_to_usage(spark, tables, out).select("report_month"), [("2024-01",)] * 2
    )
    append_parquet_files(
        Path(tables),
        event_requests=make_requests(event_body(event_time="2024-02"), first=4),
    )
    assert_rows(
        requests_to_usage(spark, tables, out).select("report_month"), [("2024-02",)] * 2
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (top_sellers_daily, "process_time,resource_id"),
        (usage_by_country, "event_time,resource_id,country_code,duration"),
    ],
)
def test_report_scans_feed_once_with_column_pruning(
    spark, data_dir, at_any_size, monkeypatch, job, columns
):
    dfs = []

    def record_and_materialize(df, label):
        dfs.append(df)
        return materialize(df, label)

    monkeypatch.setattr("tillroll.operators.sizing.materialize", record_and_materialize)
    dfs.append(job(spark, str(data_dir / "sf0.001")))
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", "".join(map(executed_plan_of, dfs))
    )
    assert [re.sub(r"#\d+", "", scan) for scan in scans if "_time" in scan] == [columns]
