"""Monthly jobs that publish the country and time zone usage reports as partitioned Parquet."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.concurrency import side_by_side
from tillroll.functions.times import received_before
from tillroll.jobs import job
from tillroll.plans.ingest.landing import land_events
from tillroll.plans.usage.shares import USAGE_FIELDS, compute_usage_shares
from tillroll.plans.usage.totals import usage_cells
from tillroll.schemas import DOUBLE, LONG, TEXT, column_name, build_schema
from tillroll.sinks.files import label_of
from tillroll.sinks.periods import PeriodReport
from tillroll.sinks.snapshots import write_snapshot
from tillroll.sources.bucket import summarize_objects
from tillroll.sources.dimensions import read_feed
from tillroll.sources.requests import EVENT_ENDPOINT
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, make_unique_path


@dataclass(frozen=True)
class UsageReport:
    """A usage report's folder and the output names of its area and relative share columns."""

    folder: str
    area: str
    relative: str

    @property
    def layout(self) -> PeriodReport:
        columns = {
            "month": TEXT,
            "resourceId": TEXT,
            self.area: TEXT,
            "usagePercentTotal": DOUBLE,
            self.relative: DOUBLE,
            "totalDurationInSec": LONG,
        }
        return PeriodReport(self.folder, "report_month", build_schema(**columns))

    def publish(
        self, aggregates: DataFrame, out: str, covering: Collection[str]
    ) -> None:
        shares = compute_usage_shares(aggregates, column_name(self.area)).withColumns(
            {
                "month": col("report_month"),
                column_name(self.relative): col("usage_percent_relative"),
            }
        )
        self.layout.publish(shares, out, covering)

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        return self.layout.read(spark, out).select(
            lit(self.folder).alias("report"),
            "report_month",
            "resource_id",
            col(column_name(self.area)).alias("area"),
            "usage_percent_total",
            col(column_name(self.relative)).alias("usage_percent_relative"),
            "total_duration_in_sec",
        )


BY_COUNTRY = UsageReport("country", "countryCode", "usagePercentRelativeCountry")
BY_ZONE = UsageReport("timezone", "timeZone", "usagePercentRelativeTz")


def publish_usage(
    aggregates: DataFrame, out: str, covering: Collection[str] = ()
) -> None:
    """Overwrite both reports for the months in ``aggregates``; it should be cheap to read twice."""
    tasks = [
        partial(report.publish, aggregates, out, covering)
        for report in (BY_COUNTRY, BY_ZONE)
    ]
    side_by_side(aggregates.sparkSession, *tasks)


def read_usage(spark: SparkSession, out: str) -> DataFrame:
    """Return the union of the published country and time zone reports."""
    return BY_COUNTRY.read(spark, out).unionByName(BY_ZONE.read(spark, out))


def _publish_months(aggregates: DataFrame, out: str, month: str | None) -> None:
    if month is None:
        publish_usage(aggregates, out)
    else:
        publish_usage(
            aggregates.where(col("report_month") == month), out, [label_of(month)]
        )


def publish_from_bucket(objects: DataFrame, out: str, month: str | None = None) -> None:
    """Publish one or all months from the bucket, quarantining objects that are not valid events."""
    aggregates, invalid_objects = summarize_objects(objects, usage_cells)
    side_by_side(
        objects.sparkSession,
        lambda: write_snapshot(invalid_objects, f"{out}/quarantine/objects"),
        lambda: _publish_months(aggregates, out, month),
    )


def publish_from_feed(feed: DataFrame, out: str, month: str | None = None) -> None:
    """Publish one or all months from typed events, pushing any month filter down to the scan."""
    if month is not None:
        feed = feed.where(col("event_time").startswith(month))
    _publish_months(materialize(usage_cells(feed), "usage-cells"), out, month)


@job
def platform_usage_reports(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Publish resource usage shares by country and by time zone from the bucket to Parquet."""
    out = out or make_unique_path(spark, "reports")
    publish_from_bucket(read_table(spark, tables_dir, "event_objects"), out)
    return read_usage(spark, out)


@job
def requests_to_usage(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Run the monthly pipeline end to end: ingest event requests and publish both usage reports.

    Rerunning with the same ``out`` after an interruption skips completed writes.
    """
    out = out or make_unique_path(spark, "monthly")
    store = land_events(read_table(spark, tables_dir, EVENT_ENDPOINT.table), out)
    aggregates = materialize(usage_cells(store.current(*USAGE_FIELDS)), "usage-cells")
    publish_usage(aggregates, out, store.months())
    return read_usage(spark, out)


@job
def usage_month_rerun(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    month: str = "2024-02",
    first_run: date = date(2024, 3, 1),
) -> DataFrame:
    """Rebuild both reports for ``month``, including late events, and return all published months.

    If either report is missing from ``out``, both are first built as of ``first_run``.
    """
    out = out or make_unique_path(spark, "reports")
    feed = read_feed(spark, tables_dir)
    if not all(report.layout.labels(spark, out) for report in (BY_COUNTRY, BY_ZONE)):
        publish_from_feed(feed.where(received_before(first_run)), out)
    publish_from_feed(feed, out, month)
    return read_usage(spark, out)
