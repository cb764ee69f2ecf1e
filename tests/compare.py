"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from tillroll.schemas import TABLE_SCHEMAS


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(frame: DataFrame, expected) -> None:
    """Assert that the DataFrame's rows match ``expected``, ignoring order and float rounding."""
    actual = sorted(map(tuple, frame.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(frame: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the result of ``sql`` in DuckDB."""
    with connect_duckdb(tables_dir) as connection:
        result = connection.sql(sql)
        assert (
            frame.columns == result.columns
        ), f"{frame.columns} is not {result.columns}"
        assert_rows(frame, result.fetchall())


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    utils = frame.sparkSession._jvm.PythonSQLUtils
    return utils.explainString(frame._jdf.queryExecution(), "formatted")


def executed_plan_of(frame: DataFrame) -> str:
    """Run the query and return the final AQE plan, in which reused shuffles have no scan."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().executedPlan().toString()


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written in the block, one line per operator."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def list_data_files(directory: str) -> set[Path]:
    """List data files recursively. Spark gives each file it writes a unique name."""
    return set(Path(directory).rglob("part-*"))
