"""Exact Jaccard similarity self-join of documents on their word shingles.

Spark groups the corpus into blocks so that every pair of similar documents shares a block, and a
signature tree self-joins each block:

1. Prefix filtering: shingles are counted over the corpus and ordered by ascending frequency. Two
   similar documents must share a shingle among the first few of each, their *prefixes*. Most
   documents have only unique shingles in their prefix and are pruned.
2. Blocking: the remaining documents are assigned to the block of each prefix shingle. The blocking
   key, or *hub*, is the first document that contains the shingle, so a cluster of near duplicates
   produces a few blocks rather than one per shingle.
3. Documents with identical sets are deduplicated to one representative. A block too large for one
   task is split into tiles.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm import arrays
from tillroll.llm.corpus import document_bytes, join_by_id, read_corpus
from tillroll.llm.postings import Buckets, Columns, unpack
from tillroll.llm.signature_tree import SignatureTree
from tillroll.llm.texts import Texts, ngrams, slices
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup, prefilter_by_keys
from tillroll.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metric,
)

SHINGLE_WORDS = 5
MIN_PERCENT = 80
TILE_SHINGLES = 2**16

# Added to each set's shingle count to give its weight, which bounds the number of sets per tile.
_SET_OVERHEAD = 64
# Heavy-hitter shingles are not counted exactly; they rank last, ordered by their sample counts.
_HEAVY_KEY_FREQUENCY = 2**62
_POSTINGS_LAYOUT = {"key": np.uint32, "doc_id": np.int64}
_EDGES_SCHEMA = "doc_id long, other_id long"
_SHINGLE_COUNTS_SCHEMA = "doc_id long, frequency long, hub long, shingles long"


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its cluster.

    A document's shingle set is its distinct n-grams of ``words`` words, after ASCII lowercasing; a
    shorter text is one shingle. Clusters are connected components, where two documents share an
    edge if their Jaccard similarity is at least ``min_percent`` percent. Text that is null or has
    no words matches nothing. Rows with a null id are dropped, and documents are deduplicated by id.
    ``tile_shingles`` controls task size and never affects the result.
    """

    def build() -> DataFrame:
        join = _Join.of(docs, words, min_percent, tile_shingles)
        return (
            join.sizes.join(join.copies, "doc_id", "left")
            .withColumn("node", coalesce("original", "doc_id"))
            .transform(lookup, join.components(), ["node"])
            .select(
                "doc_id",
                "n_shingles",
                coalesce("component", "node").alias("component_id"),
            )
        )

    return materialize_with_cleanup(docs.sparkSession, "groups", build)


def find_similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the edges of the similarity graph behind :func:`cluster_near_duplicates`.

    Each edge is a ``doc_id`` and a smaller ``other_id``. A document with the same shingle set as a
    smaller id is paired only with the minimum such id, with ``same_set`` true. All edges between
    the remaining documents are returned, so the output is quadratic in the cluster size.
    """

    def build() -> DataFrame:
        join = _Join.of(docs, words, min_percent, tile_shingles)
        duplicates = join.copies.where(col("doc_id") != col("original"))
        edges = join.all_links().withColumn("same_set", lit(False))
        return edges.union(duplicates.withColumn("same_set", lit(True)))

    return materialize_with_cleanup(docs.sparkSession, "pairs", build)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document in the corpus to its near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus(spark, tables_dir))


@dataclass(frozen=True)
class _Join:
    """A corpus grouped into blocks for the similarity self-join."""

    sizes: DataFrame
    """``doc_id`` and ``n_shingles`` of all documents."""
    copies: DataFrame
    """``doc_id`` of each candidate and its ``original``, the minimum id with the same set."""
    sets: DataFrame
    """``doc_id`` and packed ``shingles`` of each candidate."""
    members: DataFrame
    """``hub``, ``doc_id`` and ``weight`` of each original in each of its blocks."""
    percent: int
    tile_shingles: int

    @classmethod
    def of(
        cls, docs: DataFrame, words: int, min_percent: int, tile_shingles: int
    ) -> "_Join":
        if words < 1 or not 0 < min_percent <= 100:
            raise ValueError("words must be positive and min_percent from 1 to 100")
        docs = document_bytes(docs)
        prefixes = materialize(
            _prefix_hubs(_count_shingles(docs, words), min_percent), "prefixes"
        )
        candidates = materialize(prefixes.where(size("hubs") > 0), "linkable")
        shingle_sets = prefilter_by_keys(docs, candidates, ["doc_id"]).mapInArrow(
            partial(_pack_shingle_sets, words=words), "doc_id long, shingles binary"
        )
        shingle_sets = materialize(
            shingle_sets.withColumn("digest", unhex(sha2("shingles", 256))), "sets"
        )
        digests = shingle_sets.select("doc_id", "digest")
        originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
        originals = materialize(originals, "originals")
        members = join_by_id(
            originals.select(col("original").alias("doc_id")), candidates, "inner"
        )
        weight = (col("n_shingles") + _SET_OVERHEAD).alias("weight")
        return cls(
            prefixes.select("doc_id", "n_shingles"),
            lookup(digests, originals, ["digest"]).select("doc_id", "original"),
            shingle_sets.select("doc_id", "shingles"),
            materialize(
                members.select(explode("hubs").alias("hub"), "doc_id", weight), "blocks"
            ),
            min_percent,
            tile_shingles,
        )

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for each original connected to a smaller id.

        In a large block, each member is first hashed to two small tiles, which connects a cluster
        of near duplicates in linear time. Only members outside the block's largest component are
        then compared with all others.
        """
        size_aggs = self._tiles().alias("tiles"), count("*").alias("n")
        blocks = self.members.groupBy("hub").agg(*size_aggs)
        blocks, max_tiles = materialize_with_metric(
            blocks.where(col("n") > 1).drop("n"), "tiles", F.max("tiles")
        )
        members = lookup(self.members, blocks, ["hub"], how="inner")
        n_small_tiles = when(col("tiles") > 1, 8 * col("tiles")).otherwise(1)
        tile_ids = array_distinct(
            array(*(_assign_tile(n_small_tiles, seed) for seed in (1, 2)))
        )
        cells = members.select("hub", explode(tile_ids).alias("cell"), "doc_id")
        initial_components = connected_components(
            self._join_cells(cells, spanning=True)
        )
        if (max_tiles or 0) <= 1:
            return initial_components
        large_blocks = (
            members.where(col("tiles") > 1)
            .join(initial_components.toDF("doc_id", "component"), "doc_id", "left")
            .select(
                "hub",
                "doc_id",
                "weight",
                coalesce("component", "doc_id").alias("component"),
            )
        )
        large_blocks = materialize(large_blocks, "large-blocks")
        component_weights = large_blocks.groupBy("hub", "component").agg(
            F.sum("weight").alias("weight")
        )
        max_by_weight = F.max(struct("weight", "component"))
        largest_components = component_weights.groupBy("hub").agg(
            max_by_weight.alias("largest")
        )
        flagged_members = lookup(
            large_blocks, materialize(largest_components, "largest"), ["hub"]
        ).withColumn("open", col("component") != col("largest.component"))
        extra_edges = self._join_cells(self._tile_pairs(flagged_members), spanning=True)
        return connected_components(initial_components.union(extra_edges))

    def all_links(self) -> DataFrame:
        """Return all similarity edges between originals."""
        cells = self._tile_pairs(self.members.withColumn("open", lit(True)))
        return self._join_cells(cells, spanning=False).distinct()

    def _tiles(self, condition: Column | None = None) -> Column:
        """Return an aggregate for the number of tiles needed by members matching ``condition``.

        Weights are capped so that a tile fits several sets of any size.
        """
        weight = least("weight", lit(max(self.tile_shingles // 16, 1)))
        weight = weight if condition is None else when(condition, weight).otherwise(0)
        return ceil(F.sum(weight) / self.tile_shingles)

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Pair tiles into cells so that every ``open`` member is compared with its whole block."""
        is_open = col("open")
        n_open_tiles = col("open_tiles")
        n_other_tiles = col("other_tiles")
        tile_counts = members.groupBy("hub").agg(
            self._tiles(is_open).alias("open_tiles"),
            self._tiles(~is_open).alias("other_tiles"),
        )
        tile_counts = materialize(tile_counts.where(n_open_tiles > 0), "tiles")
        own_tile = when(is_open, _assign_tile(n_open_tiles, 0)).otherwise(
            n_open_tiles + _assign_tile(n_other_tiles, 0)
        )
        partner_tiles = sequence(
            lit(0),
            when(is_open, n_open_tiles + n_other_tiles).otherwise(n_open_tiles) - 1,
        )
        cell_id = greatest("own", "partner") * n_open_tiles + least("own", "partner")
        return (
            lookup(members, tile_counts, ["hub"], like=self.members, how="inner")
            .withColumns({"own": own_tile, "partner": explode(partner_tiles)})
            .select("hub", cell_id.alias("cell"), "doc_id")
        )

    def _join_cells(self, cells: DataFrame, spanning: bool) -> DataFrame:
        min_percent = self.percent
        return (
            cells.join(self.sets, "doc_id")
            .groupBy("hub", "cell")
            .applyInArrow(
                lambda cell: _find_cell_edges(cell, min_percent, spanning),
                _EDGES_SCHEMA,
            )
        )


def _assign_tile(n_tiles: Column, seed: int) -> Column:
    return pmod(xxhash64("doc_id", "hub", lit(seed)), n_tiles)


def _find_cell_edges(cell: pa.Table, min_percent: int, spanning: bool) -> pa.Table:
    """Return all edges in a cell or, if ``spanning``, one per set to its component's minimum id."""
    cell = cell.sort_by("doc_id")
    ids, (data, offsets) = cell["doc_id"].to_numpy(), arrays.from_binary(
        cell["shingles"]
    )
    tree = SignatureTree(
        np.split(data.view(np.uint64), offsets[1:-1] // 8), min_percent
    )
    pairs = list(enumerate(tree.components())) if spanning else tree.links()
    low, high = np.sort(ids[np.array(pairs, np.int64).reshape(-1, 2)], axis=1).T
    return pa.table({"doc_id": high[low != high], "other_id": low[low != high]})


def _hash_shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles, sorted by row and hash."""
    texts = texts.lowered()
    spans = texts.words()
    hashes = texts.hashes(spans)
    counts = np.bincount(spans.rows, minlength=len(texts))
    # Zero-pad short texts to the length of one shingle.
    padding = np.where(counts > 0, np.maximum(words - counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(counts), padding), 0)
    rows = np.repeat(np.arange(len(texts)), counts + padding)
    starts, keys = ngrams(hashes, rows, words)
    return arrays.distinct_per_row(rows[starts], keys)


def _pack_shingle_sets(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for texts in map(Texts.of, slices(batches)):
        rows, keys = _hash_shingles(texts, words)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        yield pa.record_batch(
            {"doc_id": texts.ids, "shingles": arrays.to_binary(keys, offsets)}
        )


def _count_shingles(docs: DataFrame, words: int) -> DataFrame:
    """Count each document's ``shingles`` by ``frequency`` and ``hub``, for frequencies above 1.

    An extra row per document, with frequency 0, holds the size of its shingle set.
    """
    buckets = Buckets.of(docs)
    heavy_keys = buckets.heavy_keys(docs, partial(_hash_shingles, words=words))

    def build_light_key_postings(texts: Texts) -> Columns:
        rows, keys = _hash_shingles(texts, words)
        is_light = arrays.lookup_sorted(heavy_keys.value["key"], keys) < 0
        return {"key": keys[is_light], "doc_id": texts.ids[rows[is_light]]}

    def count_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in map(Texts.of, slices(batches)):
            rows, keys = _hash_shingles(texts, words)
            zeros = np.zeros_like(texts.ids)
            sizes = np.bincount(rows, minlength=len(texts))
            yield pa.record_batch(
                {
                    "doc_id": texts.ids,
                    "frequency": zeros,
                    "hub": zeros,
                    "shingles": sizes,
                }
            )
            indices = arrays.lookup_sorted(heavy_keys.value["key"], keys)
            rows = rows[indices >= 0]
            indices = indices[indices >= 0]
            frequencies = _HEAVY_KEY_FREQUENCY + heavy_keys.value["hits"][indices]
            hubs = heavy_keys.value["first"][indices]
            yield from _aggregate_shingle_counts(
                texts.ids[rows], frequencies, hubs
            ).to_batches()

    return (
        buckets.deal(docs, build_light_key_postings, _POSTINGS_LAYOUT)
        .applyInArrow(_count_bucket_shingles, _SHINGLE_COUNTS_SCHEMA)
        .union(docs.mapInArrow(count_map_side, _SHINGLE_COUNTS_SCHEMA))
        .groupBy("doc_id", "frequency", "hub")
        .agg(F.sum("shingles").alias("shingles"))
    )


def _count_bucket_shingles(bucket: pa.Table) -> pa.Table:
    postings = unpack(bucket, _POSTINGS_LAYOUT)
    order = np.argsort(postings["key"])
    run_starts, counts = arrays.find_runs(postings["key"][order])
    ids = postings["doc_id"][order]
    is_shared = counts > 1
    hubs = np.minimum.reduceat(ids, run_starts)[is_shared]
    frequencies = counts[is_shared]
    ids = ids[np.repeat(is_shared, counts)]
    return _aggregate_shingle_counts(
        ids, np.repeat(frequencies, frequencies), np.repeat(hubs, frequencies)
    )


def _aggregate_shingle_counts(
    ids: np.ndarray, frequencies: np.ndarray, hubs: np.ndarray
) -> pa.Table:
    table = pa.table({"doc_id": ids, "frequency": frequencies, "hub": hubs})
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "shingles"})


def _prefix_hubs(shingle_counts: DataFrame, min_percent: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the ``hubs`` of the shared shingles in each prefix.

    In both of two similar sets, their first common shingle precedes all the other common ones. A
    shingle is therefore in the prefix if the suffix starting at it is long enough to meet the
    similarity threshold.
    """
    doc_window = Window.partitionBy("doc_id").orderBy(desc("frequency"), desc("hub"))
    full_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_size = F.sum("shingles").over(doc_window)
    set_size = last("shingles").over(full_window)
    ranked = shingle_counts.withColumns({"left": suffix_size, "n_shingles": set_size})
    in_prefix = (col("frequency") > 0) & (
        100 * col("left") >= min_percent * col("n_shingles")
    )
    hubs = collect_set(when(in_prefix, col("hub")))
    return ranked.groupBy("doc_id", "n_shingles").agg(hubs.alias("hubs"))
