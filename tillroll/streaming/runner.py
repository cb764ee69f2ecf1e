"""Helpers for starting and awaiting ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.latest import latest_per_key
from tillroll.sinks.batches import RecentBatch
from tillroll.sinks.tables import SEEN_BEFORE
from tillroll.workspace import materialize, temporary_results


def start(
    stream: DataFrame,
    name: str,
    out: str,
    batch_handler: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, batch_id)`` for each micro-batch, checkpointing under ``out``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as "5 minutes".
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with temporary_results(batch_df.sparkSession):
            batch_handler(batch_df, RecentBatch(f"{name}-{epoch_id}"))

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{out}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_versioned_stream(
    feed: DataFrame,
    name: str,
    out: str,
    batch_handler: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Like :func:`start`, but each batch holds the current version of every event delivered in it.

    Spark's state store keeps one row per event and provides the ``seen_before`` flag, so new
    events never require a history lookup.
    """
    seen_before_agg = {SEEN_BEFORE: F.min("_batch_time") != F.max("_batch_time")}
    timestamped = feed.withColumn("_batch_time", current_timestamp())
    versions = latest_per_key(
        timestamped, ["event_id"], "delivery_id", **seen_before_agg
    )

    def materialize_and_process(batch_df: DataFrame, batch_id: str) -> None:
        # Evaluating a batch commits its state, so materialize it to evaluate it exactly once.
        batch_handler(materialize(batch_df.drop("_batch_time"), "versions"), batch_id)

    return start(
        versions, name, out, materialize_and_process, every, output_mode="update"
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate; if one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
