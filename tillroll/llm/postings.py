"""Bucketed shuffle that groups occurrences of hashed keys (about one per word in the corpus).

One Spark row per occurrence would cost more than the text itself. Tasks instead emit one row of
packed arrays per bucket, and the bucket count scales with the corpus so that each fits in memory.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc

from tillroll.llm.arrays import from_binary, sizes_to_offsets, find_runs, to_binary
from tillroll.llm.corpus import total_bytes
from tillroll.llm.texts import Texts, slices
from tillroll.operators.sizing import shuffle_partitions

BUCKET_BYTES_SETTING = "spark.tillroll.llm.bucketBytes"
DEFAULT_BUCKET_BYTES = 8 * 2**20
MAX_HEAVY_KEYS = 2**18

_MIN_SAMPLE_HITS = 32
_SAMPLE_LAYOUT = {"key": np.uint32, "whole_key": np.int64, "doc_id": np.int64}

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning of keys into ``count`` buckets, each covering ``share`` bytes of text."""

    count: int
    share: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Buckets":
        spark = docs.sparkSession
        corpus_bytes = total_bytes(docs)
        max_bucket_bytes = int(
            spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        n_buckets = max(
            3 * shuffle_partitions(spark), -(-corpus_bytes // max_bucket_bytes)
        )
        return cls(n_buckets, corpus_bytes // n_buckets)

    def heavy_keys(
        self,
        docs: DataFrame,
        extract_keys: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
    ) -> Broadcast:
        """Sample the corpus and broadcast the keys frequent enough to skew their bucket.

        ``extract_keys`` returns the row index and key of every occurrence. The broadcast holds up
        to :data:`MAX_HEAVY_KEYS` entries sorted by ``key``, each with its sample count (``hits``)
        and lowest sampled document id (``first``). It only affects partitioning, never results.
        """

        def extract_occurrences(texts: Texts) -> Columns:
            rows, keys = extract_keys(texts)
            return {"key": keys, "whole_key": keys, "doc_id": texts.ids[rows]}

        sample = docs.sample(
            _MIN_SAMPLE_HITS / max(self.share // 128, 2 * _MIN_SAMPLE_HITS), seed=0
        )
        frequent_keys = (
            self.deal(sample, extract_occurrences, _SAMPLE_LAYOUT)
            .applyInArrow(_filter_frequent_keys, "key long, hits long, first long")
            .orderBy(desc("hits"), "key")
            .limit(MAX_HEAVY_KEYS)
            .toArrow()
        )
        columns = {
            name: frequent_keys[name].to_numpy() for name in frequent_keys.column_names
        }
        columns["key"] = columns["key"].view(np.uint64)
        return docs.sparkSession.sparkContext.broadcast(
            take(columns, np.argsort(columns["key"]))
        )

    def deal(
        self, docs: DataFrame, extract_records: Callable[[Texts], Columns], layout: dict
    ) -> GroupedData:
        """Apply ``extract_records`` to all texts and group the packed records by bucket."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                self.pack,
                coalesce_parts(map(extract_records, map(Texts.of, slices(batches)))),
            )

        return docs.mapInArrow(pack_batches, packed_schema(layout)).groupBy("bucket")

    def pack(self, records: Columns) -> pa.RecordBatch:
        """Pack one row per bucket, partitioning on the high 32 key bits and keeping the low 32."""
        payload = records | {"key": records["key"].astype(np.uint32)}
        return pack(payload, (records["key"] >> 32) % self.count)


def pack(records: Columns, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per non-empty ``bucket``, with each field as a binary array."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, sizes = find_runs(buckets[order])
    packed = {
        name: to_binary(values[order], sizes_to_offsets(sizes))
        for name, values in records.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **packed}
    )


def packed_schema(layout: dict) -> str:
    """Return the Spark schema for packed records with the given fields."""
    return ", ".join(["bucket long", *(f"{name} binary" for name in layout)])


def unpack(bucket: pa.Table, layout: dict) -> Columns:
    """Unpack all records in a bucket; ``layout`` maps each field to its NumPy dtype."""
    return {
        name: from_binary(bucket[name])[0].view(dtype) for name, dtype in layout.items()
    }


def take(records: Columns, indexer: np.ndarray) -> Columns:
    """Select records by boolean mask or index array."""
    return {name: values[indexer] for name, values in records.items()}


def coalesce_parts(
    parts: Iterable[Columns], size: int = 16 * 2**20
) -> Iterator[Columns]:
    """Merge consecutive parts into chunks of about ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += sum(values.nbytes for values in part.values())
        if buffered_bytes >= size:
            yield _concat_parts(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield _concat_parts(buffer)


def _filter_frequent_keys(bucket: pa.Table) -> pa.Table:
    records = unpack(bucket, _SAMPLE_LAYOUT)
    order = np.lexsort((records["doc_id"], records["whole_key"]))
    keys = records["whole_key"][order]
    doc_ids = records["doc_id"][order]
    run_starts, hits = find_runs(keys)
    key_stats = {"key": keys[run_starts], "hits": hits, "first": doc_ids[run_starts]}
    return pa.table(take(key_stats, hits >= _MIN_SAMPLE_HITS))


def _concat_parts(parts: list[Columns]) -> Columns:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
