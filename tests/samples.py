"""Builders for small test inputs. All values are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.skew import MIN_SLICE_ROWS_SETTING
from tillroll.schemas import TABLE_SCHEMAS, json_key
from tillroll.sinks.batches import BatchLog
from tillroll.sinks.files import PartitionedFolder
from tillroll.sources.dimensions import clean_catalog, clean_categories

# Disable automatic broadcast joins and treat keys with a few dozen rows as hot keys.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "10",
}

NOON = datetime(2024, 1, 19, 12)
EVENT = {
    "event_id": "e",
    "event_time": "2024-01-19T04:30:00-07:00",
    "process_time": "2024-01-19T11:30:05+00:00",
    "resource_id": "map",
    "user_id": "u",
    "country_code": "GB",
    "duration": 25,
    "item_price": "10.00",
}
RESOURCES = [
    {"id": "map", "name": "Star Map", "category_id": "CAT.001", "provider_id": "ink"},
    {
        "id": "atlas",
        "name": "Sea Atlas",
        "category_id": "CAT.001",
        "provider_id": "ink",
    },
    {
        "id": "song",
        "name": "Rain Song",
        "category_id": "CAT.002",
        "provider_id": "tone",
    },
]
CATEGORIES = [
    {"line_no": 1, "id": "CAT.01", "name": "Maps", "percent": "0.125"},
    {"line_no": 2, "id": "CAT.02", "name": "Music", "percent": "0.5"},
]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def stopping_at(folder: str) -> Iterator[None]:
    """Make writes under ``folder`` fail just before commit, and assert that the block raises."""
    original_write = BatchLog.write
    original_replace = PartitionedFolder.replace

    def failing_write(log: BatchLog, batch: str, df: DataFrame) -> str:
        batch_path = original_write(log, batch, df)
        if not batch_path.startswith(folder):
            return batch_path
        Path(batch_path, "_SUCCESS").unlink()
        raise OSError("stopped by the test")

    def failing_replace(table: PartitionedFolder, df: DataFrame, covering=()) -> None:
        failing_filter = assert_true(
            spark_partition_id() < 0, "stopped by the test"
        ).isNull()
        if table.path.startswith(folder):
            df = df.union(df.where(failing_filter))
        original_replace(table, df, covering)

    with (
        patch.object(BatchLog, "write", failing_write),
        patch.object(PartitionedFolder, "replace", failing_replace),
        pytest.raises(Exception, match="stopped by the"),
    ):
        yield


@contextmanager
def batches_read() -> Iterator[list[str]]:
    """Record the batch folders read through ``BatchLog.read`` within the block."""
    read_folders, original_read = [], BatchLog.read

    def spy_read(log: BatchLog, folders=None) -> DataFrame:
        read_folders.extend(log.live_folders() if folders is None else folders)
        return original_read(log, folders)

    with patch.object(BatchLog, "read", spy_read):
        yield read_folders


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples or dicts. ``schema`` is a table name or DDL, e.g. ``a int``."""
    struct = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def append_parquet_files(folder: Path, **tables: Iterable) -> str:
    """Append one Parquet file to each named table under ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        # A running stream must not see the file before it is complete.
        pq.write_table(
            _to_arrow_table(TABLE_SCHEMAS[name], rows), table_dir / "_unfinished"
        )
        (table_dir / "_unfinished").rename(table_dir / f"{file_index}.parquet")
    return str(folder)


def deliveries(*overrides: dict, first: int = 1) -> list[dict]:
    """Build feed rows in arrival order, each with a unique ``event_id`` unless overridden."""
    return [
        {
            **EVENT,
            "event_id": f"e{n}",
            "delivery_id": n,
            "received_at": NOON,
            **override,
        }
        for n, override in enumerate(overrides, first)
    ]


def feed(spark: SparkSession, *overrides: dict, first: int = 1) -> DataFrame:
    return make_df(spark, "usage_events", deliveries(*overrides, first=first))


def make_event_on(day: str, **overrides) -> dict:
    """Build event overrides with the event, processing and arrival times all on ``day``."""
    ts = f"{day}T12:00:00+00:00"
    received_at = datetime.fromisoformat(ts[:19])
    return {
        "event_time": ts,
        "process_time": ts,
        "received_at": received_at,
        **overrides,
    }


def event_body(**overrides) -> str:
    return json.dumps(
        {json_key(name): value for name, value in {**EVENT, **overrides}.items()}
    )


def resource_body(resource_id, **overrides) -> str:
    defaults = {
        "name": "New",
        "categoryId": "CAT.002",
        "providerId": "tone",
        "promotion": False,
    }
    return json.dumps({"id": resource_id, **defaults, **overrides})


def make_requests(*bodies: str | None, first: int = 1) -> list[tuple]:
    """Build request rows with timestamps one minute apart."""
    return [
        (n, NOON + timedelta(minutes=n), body) for n, body in enumerate(bodies, first)
    ]


def requests(spark: SparkSession, *bodies: str | None, first: int = 1) -> DataFrame:
    return make_df(spark, "event_requests", make_requests(*bodies, first=first))


def make_dimensions(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned catalog and category dimension tables."""
    return (
        clean_catalog(make_df(spark, "resource_docs", RESOURCES)),
        clean_categories(make_df(spark, "categories", CATEGORIES)),
    )
