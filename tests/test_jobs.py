"""Run every job on sample, edge-case and empty tables; compare exact results with reference SQL."""

import importlib
import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.compare import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables
from tests.samples import LARGE_SCALE_CONF, append_parquet_files, settings
from tillroll.jobs import all_jobs
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.workspace import materialize

JOBS = all_jobs()
MODULES_WITHOUT_SQL = (
    "tillroll.plans.models",
    "tillroll.plans.sketches",
    "tillroll.plans.ingest.repairs",
)
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def checked_writes() -> Iterator[None]:
    """Check the physical plan of every DataFrame a job writes, including intermediate results."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield


def test_plan_check_rejects_unscalable_intermediate_write(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")


def check(spark, name: str, tables: str) -> None:
    result_df = JOBS[name](spark, tables)
    assert_scalable(result_df)
    module = JOBS[name].__module__
    if module.startswith(MODULES_WITHOUT_SQL):
        values = [value for row in result_df.collect() for value in row]
        assert all(math.isfinite(value) for value in values if isinstance(value, float))
    else:
        sql_module = importlib.import_module("..duckdb_sql", module)
        assert_matches_sql(result_df, getattr(sql_module, name.upper()), tables)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def checks(request, spark, data_dir, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since query planning dominates a small job's runtime."""
    kind = request.param
    if kind == "sample":
        tables = str(data_dir / "sf0.001")
    else:
        rows = (
            generate_edge_case_tables()
            if kind == "odd"
            else dict.fromkeys(TABLE_SCHEMAS, ())
        )
        tables = append_parquet_files(tmp_path_factory.mktemp(kind), **rows)
    selected_tests = {item.name for item in request.session.items}
    job_names = [name for name in JOBS if f"test_job[{kind}-{name}]" in selected_tests]
    with settings(spark, LARGE_SCALE_CONF if kind == "odd" else {}), ThreadPoolExecutor(
        6
    ) as pool:
        yield {name: pool.submit(check, spark, name, tables) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()
