"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

Each byte is decomposed into eight binary decisions. Each of the 255 possible decisions has a tree
that branches on the preceding bytes, most recent first. A node gives equal prior weight to its own
Krichevsky-Trofimov (KT) estimate and to the product of its children, so the root is a mixture over
all prunings of the tree.

A *gram* packs a byte and its context into one integer: the byte in the lowest bits, then the
preceding byte, and so on. A node's *key* has the same layout, with the decision replacing the byte.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.arrays import mix64
from tillroll.llm.postings import pack, packed_schema, unpack

MIN_DEPTH = 2
MAX_DEPTH = 6

COUNTS_LAYOUT = {"key": np.int64, "count": np.int64}
VALUES_LAYOUT = {"key": np.int64, "value": np.float64}

# The key of a node at depth 1 is two bytes.
_TOP_KEYS = 2**16


class _Nodes(NamedTuple):
    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray | None
    """Log of the weighted probability of each node's observations; None below the leaves."""


def assign_shards(grams: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash-partition grams into shards, keeping each subtree rooted at depth 2 in one shard."""
    return mix64((grams >> 8) % _TOP_KEYS) % num_shards


def gram_probabilities(grams: DataFrame, depth: int, num_buckets: int) -> DataFrame:
    """Return the log10 probability of each gram's byte, in :data:`VALUES_LAYOUT` bucketed by gram hash.

    ``grams`` holds training counts in :data:`COUNTS_LAYOUT`, bucketed by :func:`assign_shards`;
    grams that only need scoring have a count of 0. Each shard is processed by one task, and only
    the depth-1 sums (at most 65,536 rows) are collected to the driver.
    """
    shards = grams.groupBy("bucket")

    def compute_shard_weights(shard: pa.Table) -> Iterator[tuple]:
        """Yield the grams' keys, bits and :func:`_weight_levels` results for each bit position."""
        gram, counts = unpack(shard, COUNTS_LAYOUT).values()
        for shift in range(8):
            key = gram & -256 | (256 | gram & 255) >> shift + 1
            bit = gram >> shift & 1
            nodes = _Nodes(key, counts * (1 - bit), counts * bit, None)
            yield key, bit, *_weight_levels(nodes, depth, MIN_DEPTH)

    def compute_subtree_roots(shard: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(roots._asdict())
            for _, _, roots, *_ in compute_shard_weights(shard)
        )

    sums = (
        shards.applyInArrow(
            compute_subtree_roots,
            "key long, zeros double, ones double, weighted double",
        )
        .groupBy((col("key") % _TOP_KEYS).alias("key"))
        .sum("zeros", "ones", "weighted")
        .toArrow()
    )
    child_totals = _Nodes(*(column.to_numpy() for column in sums.columns))
    mixture = np.zeros((2, _TOP_KEYS))
    mixture[:, child_totals.key] = _weight_levels(child_totals, MIN_DEPTH - 1, 0)[1:]
    mixture_broadcast = grams.sparkSession.sparkContext.broadcast(mixture)

    def predict(shard: pa.Table) -> pa.Table:
        log_probs = 0.0
        gram = unpack(shard, COUNTS_LAYOUT)["key"]
        for key, bit, _, subtree_prob, _ in compute_shard_weights(shard):
            top_contribution, subtree_weight = mixture_broadcast.value[
                :, key % _TOP_KEYS
            ]
            prob_one = top_contribution + subtree_weight * subtree_prob
            log_probs += np.log10(np.where(bit, prob_one, 1 - prob_one))
        return pa.table(
            pack({"key": gram, "value": log_probs}, mix64(gram) % num_buckets)
        )

    return shards.applyInArrow(predict, packed_schema(VALUES_LAYOUT))


def _weight_levels(
    nodes: _Nodes, max_depth: int, min_depth: int
) -> tuple[_Nodes, np.ndarray, np.ndarray]:
    """Weight the levels above ``nodes`` bottom-up and return the nodes at ``min_depth``.

    For each input node, also return those levels' contribution to the probability of a 1 bit in
    its context, and the mixture weight remaining for deeper levels.
    """
    ancestors = np.arange(len(nodes.key))
    prob_one = np.zeros(len(ancestors))
    remaining_weight = np.ones(len(ancestors))
    for depth in range(max_depth, min_depth - 1, -1):
        keys, parents = np.unique(nodes.key % 256 ** (depth + 1), return_inverse=True)
        zeros = np.bincount(parents, nodes.zeros)
        ones = np.bincount(parents, nodes.ones)
        log_kt = _log_kt_estimate(zeros, ones)
        if nodes.weighted is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(keys))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(parents, nodes.weighted))
            log_weighted = log_total - math.log(2)
            kt_weight = np.exp(log_kt - log_total)
        ancestors = parents[ancestors]
        contribution = kt_weight * (ones + 0.5) / (zeros + ones + 1)
        child_weight = (1 - kt_weight)[ancestors]
        prob_one = contribution[ancestors] + child_weight * prob_one
        remaining_weight = child_weight * remaining_weight
        nodes = _Nodes(keys, zeros, ones, log_weighted)
    return nodes, prob_one, remaining_weight


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    args = np.concatenate([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    unique_args = np.unique(args)
    lgammas = np.array([math.lgamma(value) for value in unique_args])
    lgamma_zeros, lgamma_ones, lgamma_total = np.split(
        lgammas[np.searchsorted(unique_args, args)], 3
    )
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
