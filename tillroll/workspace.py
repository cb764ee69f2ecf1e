"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.sinks.files import get_fs_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/tillroll/{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size
    statistics for deciding whether to use a broadcast join.
    """
    path = make_unique_path(rows.sparkSession, label)
    rows.write.parquet(path)
    _temporary_folders.get([]).append(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folder_by_df[materialized_df] = path
    return materialized_df


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return them with an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


def release(*dfs: DataFrame) -> None:
    """Delete the folders backing the given :func:`materialize` results; do not read them again."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            _delete_folder(df.sparkSession, folder)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its materialized intermediate results."""
    with temporary_results(spark):
        result_df = materialize(build_df(), label)
        _temporary_folders.get().remove(_folder_by_df[result_df])
    _temporary_folders.get([]).append(_folder_by_df[result_df])
    return result_df


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that :func:`materialize` created within this context."""
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = get_fs_and_path(spark, folder)
    file_system.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes within this context; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
