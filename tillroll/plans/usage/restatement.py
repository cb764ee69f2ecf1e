"""Restatement of monthly totals affected by late-arriving or corrected events."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillroll.functions.times import received_before
from tillroll.jobs import job
from tillroll.operators.latest import SIGN
from tillroll.plans.ingest.feed import event_versions
from tillroll.plans.usage.shares import USAGE_FIELDS, uses
from tillroll.schemas import LONG, TEXT, build_schema
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.periods import PeriodReport
from tillroll.sinks.tables import RunningTotals
from tillroll.sources.dimensions import read_feed
from tillroll.workspace import make_unique_path

RESOURCE_TOTALS = PeriodReport(
    "resource_totals", "report_month", build_schema(resourceId=TEXT, seconds=LONG)
)


@dataclass(frozen=True)
class MonthlyUsageStore:
    """Usage totals by month and ``keys`` over each event's latest version, stored at ``path``."""

    spark: SparkSession
    path: str
    keys: Sequence[str]

    @property
    def _totals(self) -> RunningTotals:
        key_types = dict.fromkeys(["report_month", *self.keys], TEXT)
        schema = build_schema(**key_types, purchases=LONG, measured=LONG, seconds=LONG)
        log = BatchLog(self.spark, f"{self.path}/totals", schema, "report_month")
        return RunningTotals(log, "purchases", {"measured": F.sum, "seconds": F.sum})

    def apply(self, batch: str, feed: DataFrame) -> set[str]:
        """Add new event versions, retract superseded ones, and return the affected month labels."""
        versions = event_versions(self.spark, self.path, *USAGE_FIELDS)
        changes = uses(versions.apply(batch, feed), SIGN)
        sign = col(SIGN).cast("bigint")
        seconds = col("seconds")
        deltas = changes.select(
            "report_month",
            *self.keys,
            sign.alias("purchases"),
            when(seconds.isNotNull(), sign).alias("measured"),
            (sign * seconds).alias("seconds"),
        )
        return self._totals.add(batch, deltas)

    def read(self, months: set[str] | None = None) -> DataFrame:
        """Return the current totals; ``seconds`` is null where no current event has a duration."""
        return self._usage(self._totals.read(months))

    def around(self, batch: str) -> list[DataFrame]:
        """Return the totals just before and after ``batch`` for the months it affected."""
        return [self._usage(totals) for totals in self._totals.around(batch)]

    def _usage(self, totals: DataFrame) -> DataFrame:
        seconds = when(col("measured") > 0, col("seconds")).alias("seconds")
        return totals.select("report_month", *self.keys, seconds)


def restate(feed: DataFrame, batch: str, out: str) -> DataFrame:
    """Apply a batch, republish only the affected months, and return the changed totals."""
    store = MonthlyUsageStore(
        feed.sparkSession, f"{out}/state/resource_totals", ["resource_id"]
    )
    months = store.apply(batch, feed)
    has_resource = col("resource_id").isNotNull()
    publish_log = BatchLog(
        store.spark, f"{store.path}/published", build_schema(batch=TEXT)
    )
    if not publish_log.folder_of(batch):
        RESOURCE_TOTALS.publish(store.read(months).where(has_resource), out, months)
        publish_log.write(
            batch, store.spark.range(0, 1, 1, 1).select(lit(batch).alias("batch"))
        )
    old, new = (totals.where(has_resource) for totals in store.around(batch))
    return _diff_usage(old, new)


def _diff_usage(old: DataFrame, new: DataFrame) -> DataFrame:
    join_keys = ["report_month", "resource_id"]
    before = old.select(*join_keys, struct("seconds").alias("old"))
    after = new.select(*join_keys, struct("seconds").alias("new"))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, join_keys, "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            *join_keys,
            change_type.alias("change"),
            col("old.seconds").alias("old_seconds"),
            col("new.seconds").alias("new_seconds"),
        )
    )


@job
def usage_late_restatement(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    last_run: date = date(2024, 3, 23),
) -> DataFrame:
    """Report the monthly resource totals changed by events received since ``last_run``."""
    out = out or make_unique_path(spark, "restatement")
    feed = read_feed(spark, tables_dir)
    restate(feed.where(received_before(last_run)), f"before-{last_run}", out)
    max_delivery_id = feed.agg(F.max("delivery_id")).first()[0] or 0
    return restate(
        feed.where(~received_before(last_run)),
        f"since-{last_run}-to-{max_delivery_id}",
        out,
    )
