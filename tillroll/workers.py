"""Make the library importable on Spark's Python workers."""

import os
from pathlib import Path

from pyspark.sql import SparkSession


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the repository root to the workers' ``PYTHONPATH``.

    If workers cannot access the checkout, ship the code with ``--py-files`` instead.
    """
    worker_env = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[1])
    existing_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in existing_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*existing_paths, repo_root])
