"""Spark session configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default open cost limits each task to 32 small files from a streaming input directory.
    "spark.sql.files.openCostInBytes": "256k",
    # Keep the last value of a duplicate JSON key; by default the object is rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Use RocksDB because one state row per event does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming and iterative jobs reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings; master and sizing are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
