"""Jaccard similarity self-join of a bounded number of sets, by dual traversal of a signature tree."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np


@dataclass(slots=True)
class _Node:
    """A subtree of sets, summarized by the union of their bitmaps and bounds on their sizes."""

    bitmap: int
    smallest: int
    largest: int
    most_shared: int
    """The maximum popcount of any leaf bitmap in the subtree."""
    member: int
    """The index of a representative set."""
    children: tuple["_Node", ...] = ()
    looseness: int = -1
    """The union's popcount minus ``most_shared``; the node with the higher value is expanded."""
    united: bool = False
    """Whether all sets in the subtree are known to be in the same connected component."""


class SignatureTree:
    """A balanced tree that finds pairs of token sets with Jaccard similarity of at least ``percent``.

    Each token that occurs in two or more sets is assigned its own bit. The intersection of two node
    bitmaps thus gives an upper bound on the overlap of any two sets below them, and the exact
    overlap for two leaves.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.comparisons = 0
        self._parents = list(range(len(sets)))
        self._leaves = list(_leaves(sets))
        self._root = _build_subtree(
            sorted(self._leaves, key=lambda leaf: (leaf.bitmap, leaf.smallest))
        )

    def links(self) -> list[tuple[int, int]]:
        """Return the index pairs of all similar sets."""
        return [
            pair
            for siblings in _iter_sibling_pairs(self._root)
            for pair in self._between(*siblings)
        ]

    def components(self) -> list[int]:
        """Return the lowest set index in each set's connected component.

        Nodes that are already connected are skipped, so near-duplicates take linear time.
        """
        for left, right in _iter_sibling_pairs(self._root):
            representative_pairs = self._between(
                self._leaves[left.member], self._leaves[right.member]
            )
            for left_idx, right_idx in chain(
                representative_pairs, self._between(left, right)
            ):
                min_root, max_root = sorted(
                    (self._find(left_idx), self._find(right_idx))
                )
                self._parents[max_root] = min_root
        return [self._find(member) for member in range(len(self._parents))]

    def _between(self, left: _Node, right: _Node) -> Iterator[tuple[int, int]]:
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            if self._connected(left, right) or not self._may_link(left, right):
                continue
            if left.looseness < right.looseness:
                left, right = right, left
            if left.children:
                stack += [(child, right) for child in left.children]
            else:
                yield left.member, right.member

    def _may_link(self, left: _Node, right: _Node) -> bool:
        self.comparisons += 1
        if 100 * min(left.largest, right.largest) < self.percent * max(
            left.smallest, right.smallest
        ):
            return False
        max_overlap = min(
            (left.bitmap & right.bitmap).bit_count(),
            left.most_shared,
            right.most_shared,
        )
        return 100 * max_overlap >= self.percent * (
            left.smallest + right.smallest - max_overlap
        )

    def _connected(self, left: _Node, right: _Node) -> bool:
        same_root = self._find(left.member) == self._find(right.member)
        return same_root and self._is_united(left) and self._is_united(right)

    def _is_united(self, node: _Node) -> bool:
        node.united = node.united or self._connected(*node.children)
        return node.united

    def _find(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member


def _iter_sibling_pairs(node: _Node) -> Iterator[tuple[_Node, ...]]:
    """Yield the two children of every internal node, in post-order."""
    if node.children:
        for child in node.children:
            yield from _iter_sibling_pairs(child)
        yield node.children


def _leaves(sets: list[np.ndarray]) -> Iterator[_Node]:
    """Yield a leaf per set. Frequent tokens get high bits, so a bitmap sort groups similar sets."""
    _, tokens, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    n_shared = np.count_nonzero(counts > 1)
    bits = np.empty(len(counts), np.int64)
    bits[np.argsort(counts, kind="stable")] = np.arange(
        n_shared - len(counts), n_shared
    )
    for member, member_bits in enumerate(
        np.split(bits[tokens], np.cumsum([len(s) for s in sets])[:-1])
    ):
        is_present = np.zeros(n_shared, bool)
        is_present[member_bits[member_bits >= 0]] = True
        bitmap = int.from_bytes(
            np.packbits(is_present, bitorder="little").tobytes(), "little"
        )
        yield _Node(
            bitmap,
            len(member_bits),
            len(member_bits),
            bitmap.bit_count(),
            member,
            united=True,
        )


def _build_subtree(leaves: list[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_subtree(leaves[: len(leaves) // 2])
    right = _build_subtree(leaves[len(leaves) // 2 :])
    bitmap = left.bitmap | right.bitmap
    max_popcount = max(left.most_shared, right.most_shared)
    return _Node(
        bitmap,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        max_popcount,
        left.member,
        (left, right),
        bitmap.bit_count() - max_popcount,
    )
