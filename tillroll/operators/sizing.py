"""Size-based heuristics for partitioning, broadcasting and materialization."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.workspace import materialize

# Compressed sizes: the minimum that justifies a task, and the size at which scans already split.
_MIN_TASK_BYTES = 256 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20

_MIN_TASK_ROWS = 25_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for iterative jobs, where each partition adds overhead per step."""
    return min(shuffle_partitions(spark), 1 + row_count // _MIN_TASK_ROWS)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size as reported by ``explain("cost")``; very large if unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check ``table`` against the broadcast threshold, assuming it is no larger than its inputs."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(table) <= threshold


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` if its inputs are large, to get its actual size and allow reuse."""
    return df if fits_broadcast(df) else materialize(df, label)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it is so small that its scan would leave most cores idle.

    Use this when processing a row costs far more than shuffling it.
    """
    if df.isStreaming:
        return df
    input_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, input_bytes // _MIN_TASK_BYTES)
    scan_partitions = 1 + input_bytes // _ROW_GROUP_BYTES
    return (
        df.repartition(num_partitions) if num_partitions >= 4 * scan_partitions else df
    )
