"""Parquet tables that are updated incrementally, one named batch at a time.

Writes are idempotent, so the jobs that use these tables can be restarted safely.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, isnotnull, lit, transform

from tillroll.operators.joins import null_safe_join, prefilter_by_keys
from tillroll.operators.latest import SIGN, latest_per_key, version_changes
from tillroll.sinks.batches import UNPARTITIONED_LABEL, BatchLog, batch_name
from tillroll.sinks.files import folder_label
from tillroll.workspace import materialize_with_metric, temporary_results

SEEN_BEFORE = "seen_before"

_MIN_ID = -(2**63)


@dataclass(frozen=True)
class IdempotentAppendTable:
    """Append-only table that skips existing rows, regardless of batch boundaries or replays.

    Rows are identified by ``keys``, the first of which is a roughly increasing id. Each batch is
    named after the maximum id so far, so batches that cannot contain an incoming id are skipped.
    """

    log: BatchLog
    keys: Sequence[str]

    def add(self, df: DataFrame, id_range: range) -> None:
        """Append the new rows of ``df``; ``id_range`` comes from :func:`get_id_range`."""
        if folders := self._reaching(id_range):
            df = self._without(df, folders, id_range)
            if df.isEmpty():
                return
        batch_names = (
            name
            for name in map(batch_name, self.log.newest_first())
            if name != UNPARTITIONED_LABEL
        )
        self.log.write(str(max(id_range[-1], int(next(batch_names, _MIN_ID)))), df)

    def missing(self, df: DataFrame, id_range: range) -> DataFrame:
        """Return the rows of ``df`` that are not in the table yet."""
        folders = self._reaching(id_range)
        return self._without(df, folders, id_range) if folders else df

    def _reaching(self, id_range: range) -> list[str]:
        folders, snapshot_folders = [], []
        for folder in self.log.newest_first():
            if batch_name(folder) == UNPARTITIONED_LABEL:
                snapshot_folders = snapshot_folders or [folder]
            elif int(batch_name(folder)) < id_range[0]:
                break
            elif snapshot_folders:
                return folders + snapshot_folders
            else:
                folders.append(folder)
        return folders

    def _without(self, df: DataFrame, folders: list[str], id_range: range) -> DataFrame:
        id_col = col(self.keys[0])
        existing = self.log.read(folders).where(
            id_col.between(id_range[0], id_range[-1]) | id_col.isNull()
        )
        return null_safe_join(df, existing.select(*self.keys), self.keys, "left_anti")


def get_id_range(df: DataFrame, column: str) -> range:
    """Return a non-empty range covering all ids in ``column``; nulls count as the minimum bigint."""
    id_col = coalesce(column, lit(_MIN_ID))
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    return range(_MIN_ID, _MIN_ID + 1) if min_id is None else range(min_id, max_id + 1)


@dataclass(frozen=True)
class KeyedTable:
    """Table that keeps the row with the highest ``sequence`` per key, regardless of arrival order.

    Upserts are appended and deduplicated at read time (merge-on-read).
    """

    log: BatchLog
    keys: Sequence[str]
    sequence: Column | str

    def start_as(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist yet; ``df`` must be unique by key."""
        if not self.log.is_begun():
            self.log.replace(df)

    def upsert(self, batch_id: str, df: DataFrame, unique: bool = False) -> None:
        """Upsert ``df``; set ``unique`` to skip the shuffle if it already has one row per key."""
        self.log.append(batch_id, df if unique else self._resolved(df))
        self.log.compact_if_due(self.read)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key.

        ``matching`` is an optional best-effort filter: a DataFrame with a single column that never
        changes for a given key. Unmatched rows may be omitted, and files and pages outside its
        min/max range are skipped.
        """
        folders = self.log.live_folders()
        df = self.log.read(folders)
        if matching is not None and folders:
            (column,) = matching.columns
            min_value, max_value = matching.agg(F.min(column), F.max(column)).first()
            if min_value is None:
                return df.limit(0)
            df = prefilter_by_keys(
                df.where(col(column).between(min_value, max_value)), matching, [column]
            )
        return self._resolved(df) if len(folders) > 1 else df

    def _resolved(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df.select(*self.log.schema.names), self.keys, self.sequence
        )


@dataclass(frozen=True)
class VersionLog:
    """Changelog with ``sign`` 1 when a version becomes current and -1 when it is superseded.

    The signed rows always net out to the current versions, which are all that compaction retains.
    """

    log: BatchLog
    keys: Sequence[str]
    sequence: str

    def apply(self, batch_id: str, df: DataFrame) -> DataFrame:
        """Record a batch and return its signed changes; a replayed batch returns the same changes.

        If ``df`` has a ``seen_before`` column, the log is scanned back only as far as the latest
        versions of the flagged keys and is never compacted. Otherwise the entire log is scanned.
        """
        with temporary_results(self.log.spark):
            folder = self.log.folder_of(batch_id) or self.log.write(
                batch_id, self._changes(df)
            )
        if SEEN_BEFORE not in df.columns:
            self.log.compact_if_due(lambda: self._current(self.log.read()))
        return self.log.read([folder])

    def _current(self, entries: DataFrame) -> DataFrame:
        return latest_per_key(entries.where(col(SIGN) == 1), self.keys, self.sequence)

    def _changes(self, df: DataFrame) -> DataFrame:
        columns = [name for name in self.log.schema.names if name != SIGN]
        incoming = latest_per_key(df.select(*columns), self.keys, self.sequence)
        if not self.log.is_begun():
            return incoming.withColumn(SIGN, lit(1))
        if SEEN_BEFORE in df.columns:
            current = self._last_versions(df.where(SEEN_BEFORE).select(*self.keys))
        else:
            current = self._current(prefilter_by_keys(self.log.read(), df, self.keys))
        return version_changes(current, incoming, self.keys, self.sequence)

    def _last_versions(self, wanted: DataFrame) -> DataFrame:
        """Scan the log newest first, in exponentially growing chunks, until every key is found."""
        folders = self.log.live_newest_first()
        latest = self.log.read([])
        key_count = wanted.count()
        found_count = 0
        chunk_size = 2
        while found_count < key_count and (chunk := list(islice(folders, chunk_size))):
            entries = prefilter_by_keys(self.log.read(chunk), wanted, self.keys)
            latest = self._current(
                latest.union(null_safe_join(entries, wanted, self.keys, "left_semi"))
            )
            latest, found_count = materialize_with_metric(
                latest, "versions", F.count("*")
            )
            chunk_size *= 4
        return latest


@dataclass(frozen=True)
class RunningTotals:
    """Aggregates partitioned by period, where each batch rewrites only the affected periods.

    ``measures`` maps each measure column to the aggregate function that merges it. The other
    columns, except ``count``, form the grouping key. Groups whose ``count`` reaches zero are dropped.
    """

    log: BatchLog
    count: str
    measures: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def add(self, batch_id: str, deltas: DataFrame) -> set[str]:
        """Merge ``deltas`` into the totals and return the labels of the affected periods."""
        folder = self.log.folder_of(batch_id) or self._write(
            batch_id, self._merged(deltas)
        )
        self.log.compact_if_due(self.read)
        return set(self.log.period_folders(folder))

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Return the current totals for all periods, or only for those in ``labels``."""
        return self._as_of(self.log.live_folders(), labels)

    def read_from(self, start_label: str) -> DataFrame:
        """Return the current totals for periods whose label is at or after ``start_label``."""
        latest_paths = self._newest(self.log.live_folders(), None)
        return self._read(
            [path for label, path in latest_paths.items() if label >= start_label]
        )

    def around(self, batch_id: str) -> tuple[DataFrame, DataFrame]:
        """Return the totals of the affected periods immediately before and after the given batch."""
        batch_folder = self.log.folder_of(batch_id)
        affected = self.log.period_folders(batch_folder)
        return self._as_of(
            self.log.live_folders(before=batch_folder), affected
        ), self._as_of([batch_folder], affected)

    def _as_of(
        self, folders: Sequence[str], labels: Collection[str] | None
    ) -> DataFrame:
        latest_paths = self._newest(folders, labels)
        return self._read(
            [
                path
                for label, path in latest_paths.items()
                if labels is None or label in labels
            ]
        )

    def _newest(
        self, folders: Sequence[str], labels: Collection[str] | None
    ) -> dict[str, str]:
        latest_paths: dict[str, str] = {}
        for folder in reversed(folders):
            latest_paths = self.log.period_folders(folder) | latest_paths
            if labels is not None and latest_paths.keys() >= set(labels):
                break
        return latest_paths

    def _read(self, paths: Sequence[str]) -> DataFrame:
        # Zero-count groups are written once as tombstones, so an emptied period supersedes its old folder.
        return self.log.read(paths).where(col(self.count) != 0)

    def _write(self, batch_id: str, deltas: DataFrame) -> str:
        if not self.log.is_begun():
            return self.log.write(batch_id, deltas)
        # Collects only one value per partition folder.
        labels = transform(collect_set(self.log.period), folder_label)
        with temporary_results(self.log.spark):
            deltas, affected = materialize_with_metric(deltas, "change", labels)
            return self.log.write(
                batch_id, self._merged(self.read(affected).unionByName(deltas))
            )

    def _merged(self, df: DataFrame) -> DataFrame:
        measures = {self.count: F.sum, **self.measures}
        keys = [name for name in self.log.schema.names if name not in measures]
        with_period = df.where(isnotnull(self.log.period))
        return with_period.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name, agg_func in measures.items()]
        )
