"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over many small arrays."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import uint64_windows, sizes_to_offsets

SHALLOW_BYTES = 16

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by group, then by their first ``depth`` bytes.

    Ties share the minimum rank. Groups must be numbered from 0, and every suffix must be at least
    ``depth`` bytes long.
    """
    ranks = sizes_to_offsets(np.bincount(groups))[groups]
    shallow_depth = min(SHALLOW_BYTES, depth // 8 * 8)
    _multikey_quicksort(data, starts, ranks, shallow_depth)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied) and shallow_depth < depth:
        tails = sliding_window_view(data, depth - shallow_depth)[
            starts[tied] + shallow_depth
        ]
        ranks[tied] += _BlindTries(
            tails, np.unique(ranks[tied], return_inverse=True)[1]
        ).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, max_depth: int
) -> None:
    """Refine ``ranks`` in place by the first ``max_depth`` bytes, comparing eight bytes at a time.

    Each pass partitions every unsorted range around a random pivot; only suffixes equal to the
    pivot advance to the next eight bytes.
    """
    windows = uint64_windows(data)
    pivots = np.empty(len(starts), np.uint64)
    suffixes = np.random.default_rng(0).permutation(len(starts) if max_depth else 0)
    depths = np.zeros(len(suffixes), np.int64)
    keys = windows[starts[suffixes]].byteswap()
    ranges = ranks[suffixes]
    while len(suffixes):
        pivots[ranges] = keys
        pivot = pivots[ranges]
        equal, greater = keys == pivot, keys > pivot
        partitions = 3 * ranges + equal + 2 * greater
        sizes = np.bincount(partitions, minlength=3 * len(starts))
        ranges = (
            ranges
            + (equal | greater) * sizes[3 * ranges]
            + greater * sizes[3 * ranges + 1]
        )
        ranks[suffixes] = ranges
        depths += 8 * equal
        is_active = (sizes[partitions] > 1) & (depths < max_depth)
        advancing = np.flatnonzero(is_active & equal)
        keys[advancing] = windows[
            starts[suffixes[advancing]] + depths[advancing]
        ].byteswap()
        active = np.flatnonzero(is_active)
        suffixes = suffixes[active]
        depths = depths[active]
        keys = keys[active]
        ranges = ranges[active]


class _BlindTries:
    """One binary blind trie per group of strings. Each node stores only its branching bit position.

    Edge ``g`` points to the root of group ``g``. An internal node is identified by the first of its
    two adjacent edges, and a leaf by the bitwise complement of its string's index.
    """

    def __init__(self, strings: np.ndarray, groups: np.ndarray):
        self.strings, self.groups = strings, groups
        self.edges = groups.max() + 1
        self.target = np.zeros(self.edges + 2 * len(strings), np.int64)
        self.branch_bit = np.zeros_like(self.target)
        pending = np.random.default_rng(0).permutation(len(strings))
        self.target[groups[pending]] = ~pending
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """For each string, return the number of lexicographically smaller strings in its group."""
        string_ids = np.arange(len(self.strings))
        subtree_sizes = np.zeros_like(self.target)
        ranks = np.zeros_like(string_ids)
        for _, nodes, branches in self._walk(string_ids):
            np.add.at(subtree_sizes, nodes + branches, 1)
        for active, nodes, branches in self._walk(string_ids):
            ranks[active] += branches * subtree_sizes[nodes]
        return ranks

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Compare each string with the leaf it reaches, and insert at most one new leaf per edge.

        Returns the indices of strings to retry. Strings equal to their leaf need no insertion.
        """
        xor = (
            self.strings[pending] ^ self.strings[~self.target[self._last_edge(pending)]]
        )
        mismatch_offsets = (xor != 0).argmax(axis=1)
        mismatch_xor = xor[np.arange(len(pending)), mismatch_offsets]
        is_new = mismatch_xor != 0
        pending = pending[is_new]
        bits = (8 * mismatch_offsets + _LEADING_ZEROS[mismatch_xor])[is_new]
        edges, selected = np.unique(self._last_edge(pending, bits), return_index=True)
        nodes = self.edges + 2 * np.arange(len(edges))
        branches = self._bit(pending[selected], bits[selected])
        self.target[nodes + branches] = ~pending[selected]
        self.target[nodes + 1 - branches] = self.target[edges]
        self.target[edges], self.branch_bit[nodes] = nodes, bits[selected]
        self.edges += 2 * len(edges)
        return np.delete(pending, selected)

    def _last_edge(
        self, string_ids: np.ndarray, bit_limits: np.ndarray | None = None
    ) -> np.ndarray:
        edges = self.groups[string_ids]
        for active, nodes, branches in self._walk(string_ids, bit_limits):
            edges[active] = nodes + branches
        return edges

    def _walk(
        self, string_ids: np.ndarray, bit_limits: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Descend level by level, stopping at leaves or nodes branching at or past ``bit_limits``."""
        active = np.arange(len(string_ids))
        nodes = self.target[self.groups[string_ids]]
        while len(active):
            can_descend = nodes >= 0
            if bit_limits is not None:
                can_descend &= self.branch_bit[nodes] < bit_limits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            branches = self._bit(string_ids[active], self.branch_bit[nodes])
            yield active, nodes, branches
            nodes = self.target[nodes + branches]

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self.strings[string_ids, bits >> 3] >> (7 - (bits & 7))) & 1
