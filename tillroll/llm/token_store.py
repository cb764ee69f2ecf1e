"""Corpus storage as a single array of token ids, with Elias-Fano encoded document boundaries.

The array is sorted by ascending ``doc_id`` and stored in segments of whole documents, which tasks
write and read independently. A store is a directory with two Parquet tables:

``segments``
    ``first_doc_id`` and ``last_doc_id``; the ``tokens``, as little-endian integers of
    ``token_bytes`` bytes; and two Elias-Fano sequences: ``doc_ids`` relative to the first id, and
    ``bounds``, the document offsets within ``tokens``.
``index``
    ``first_doc_id`` and ``first_token``, the global token offset of each segment. It is written
    last, so its presence marks the store as complete.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32

from tillroll.llm import arrays, elias_fano
from tillroll.llm.corpus import document_bytes, read_corpus, without_leftover_shuffles
from tillroll.llm.encoding import broadcast_encoder, tokenizer_path
from tillroll.operators.ordered import OrderedGroups, running_sum
from tillroll.workspace import make_unique_path

SEGMENT_TOKENS = 2**18
MAX_BROADCAST_SEGMENTS = 2**21

_SEGMENT_SCHEMA = (
    "first_doc_id long, last_doc_id long, n_tokens long, token_bytes long, "
    "doc_ids binary, bounds binary, tokens binary"
)
_INDEX_SCHEMA = "first_doc_id long, first_token long"
# Limit row group size: rows are large, and readers hold a whole row group in memory.
_PARQUET_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize all documents into a new store at ``path``, which must not already contain one.

    Every document ends with token id 0, so a null or empty text has only that token. Segments grow
    as needed so that documents are never split. Rows with a null id are dropped, and rows are
    deduplicated by id.
    """
    spark = docs.sparkSession
    encode_partition = partial(
        _encode_segments,
        encoder=broadcast_encoder(spark, tokenizer_file),
        size=segment_tokens,
    )
    sorted_docs = (
        document_bytes(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    with without_leftover_shuffles(spark):
        segments = sorted_docs.mapInArrow(encode_partition, _SEGMENT_SCHEMA)
        segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")
    sizes = _read_segments(spark, path).select("first_doc_id", "n_tokens")
    end_offsets = OrderedGroups.of(sizes, [], ["first_doc_id"]).with_columns(
        end=running_sum("n_tokens")
    )
    first_token = (col("end") - col("n_tokens")).alias("first_token")
    end_offsets.rows.select("first_doc_id", first_token).write.parquet(f"{path}/index")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or only ``doc_ids``.

    ``start`` is the global token offset, and ``ids`` holds little-endian 32-bit integers. Only
    files that may contain a requested document are read.
    """
    segments = _read_segments(spark, path)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    if doc_ids is not None:
        min_id = min(doc_ids, default=0)
        max_id = max(doc_ids, default=0)
        segments = segments.where(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
    if index.count() <= MAX_BROADCAST_SEGMENTS:
        index = broadcast(index)
    return segments.join(index, "first_doc_id").mapInArrow(
        partial(_decode_segments, wanted=doc_ids),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def token_store_digests(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset and checksum."""
    path = output_path or make_unique_path(spark, "tokens")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(read_corpus(spark, tables_dir), path, tokenizer_file)
    return (
        read_token_store(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _encode_segments(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, size: int
) -> Iterator[pa.RecordBatch]:
    for encoded in encoder.value.encode(batches):
        for start, n_docs in zip(*arrays.find_runs(encoded.offsets[:-1] // size)):
            doc_ids = encoded.ids[start : start + n_docs]
            bounds = encoded.offsets[start : start + n_docs + 1]
            tokens = encoded.tokens[bounds[0] : bounds[-1]]
            tokens = tokens.astype("<u2" if tokens.max() < 2**16 else "<u4")
            segment = {
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "n_tokens": len(tokens),
                "token_bytes": tokens.itemsize,
                "doc_ids": elias_fano.encode(doc_ids - doc_ids[0]),
                "bounds": elias_fano.encode(bounds - bounds[0]),
                "tokens": tokens.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([segment])


def _decode_segments(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[int] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            (segment,) = batch.slice(row, 1).to_pylist()
            relative_ids, bounds = (
                elias_fano.EliasFano(segment[name]) for name in ("doc_ids", "bounds")
            )
            doc_ids = (
                relative_ids[np.arange(len(relative_ids))].view(np.int64)
                + segment["first_doc_id"]
            )
            selected = (
                np.arange(len(doc_ids))
                if wanted is None
                else np.flatnonzero(np.isin(doc_ids, wanted))
            )
            starts, ends = bounds[selected].view(np.int64), bounds[selected + 1].view(
                np.int64
            )
            tokens = np.frombuffer(
                segment["tokens"], f"<u{segment['token_bytes']}"
            ).astype("<u4")
            doc_tokens = [
                tokens[start:end].tobytes() for start, end in zip(starts, ends)
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[selected],
                    "start": segment["first_token"] + starts,
                    "n_tokens": ends - starts,
                    "ids": pa.array(doc_tokens, pa.binary()),
                }
            )
