"""Approximate string matching with the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each step
emits the current byte, then advances or stays based on a random bit derived from the byte and step.
Two walks that diverge at an edit soon resynchronize, so a small edit distance gives a small Hamming
distance, and a few sampled steps are likely to match.

Strings are bucketed by length. A bucket's window width is two thirds of its shortest string's
length and its stride is one third, so every occurrence contains a full window. The strings' own
windows are indexed at every offset, so one of them aligns with that window.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm import arrays

SAMPLES_PER_EMBEDDING = 6
MAX_EMBEDDINGS = 256

_RECALL_TRIALS = 1000
_WINDOW_BATCH_SIZE = 2**14
_LANES = 128


@dataclass(frozen=True)
class Windows:
    """Fixed-width sliding windows over a sequence of strings."""

    tiles: np.ndarray
    """Zero-terminated window bytes, indexed by (tile, position in window, lane).

    Walks advance at similar rates, so interleaving 128 windows improves memory locality.
    """
    rows: np.ndarray
    """Index of each window's source string."""
    places: np.ndarray
    """Start offset of each window within its source string."""

    @classmethod
    def of(cls, strings: Sequence[bytes], width: int, stride: int) -> "Windows":
        sizes = np.array([len(string) for string in strings], np.int64)
        rows, window_idx = arrays.segment_indices(
            np.maximum((sizes - width) // stride + 1, 0)
        )
        starts = np.pad(
            arrays.sizes_to_offsets(sizes)[rows] + window_idx * stride,
            (0, -len(rows) % _LANES),
        )
        data = np.frombuffer(b"".join([*strings, bytes(width + 1)]), np.uint8)
        tiles = sliding_window_view(data, width + 1)[
            starts.reshape(-1, _LANES)
        ].mT.copy()
        tiles[:, -1] = 0
        return cls(tiles, rows, window_idx * stride)


class CgkEmbedding:
    """A random CGK embedding of windows, with several LSH functions that sample its steps."""

    def __init__(self, width: int, steps_per_key: int, rng: np.random.Generator):
        self.width, num_steps = width, 2 * width
        self._factors = rng.integers(0, 256, num_steps, np.uint8) | 1
        self._addends = rng.integers(0, 256, num_steps, np.uint8)
        # Use stratified sampling, since adjacent steps often emit the same byte.
        positions = np.arange(steps_per_key)[:, None] + rng.random(
            (steps_per_key, SAMPLES_PER_EMBEDDING)
        )
        self._sampled = (positions * num_steps / steps_per_key).astype(np.int64)
        self._weights = rng.integers(0, 256, (*self._sampled.shape, 1), np.uint8) | 1

    def embed(self, tiles: np.ndarray) -> np.ndarray:
        """Return the byte emitted per step and window. Walks stop at the zero terminator."""
        embedded = np.empty((len(self._factors), len(tiles) * _LANES), np.uint8)
        data = tiles.ravel()
        cursors = (
            np.arange(len(tiles))[:, None] * tiles[0].size + np.arange(_LANES)
        ).ravel()
        ends = cursors + self.width * _LANES
        for step, row in enumerate(embedded):
            data.take(cursors, out=row, mode="wrap")
            # The hash's top bit is the random bit; its value, 128, is also the stride to the next byte.
            cursors += row * self._factors[step] + self._addends[step] & _LANES
            if step >= self.width:
                np.minimum(cursors, ends, out=cursors)
        return embedded

    def keys(self, tiles: np.ndarray) -> np.ndarray:
        """Return a 32-bit hash of the sampled steps for each LSH function and window."""
        embedded = self.embed(tiles)
        key_bytes = np.zeros((4, SAMPLES_PER_EMBEDDING, embedded.shape[1]), np.uint8)
        for i, (steps, weights) in enumerate(zip(self._sampled, self._weights)):
            key_bytes[i % 4] += embedded[steps] * weights
        halves = key_bytes[:2].astype(np.uint16) << 8 | key_bytes[2:]
        return halves[0].astype(np.uint32) << 16 | halves[1]


class _HashTable:
    """LSH table mapping one embedding's window keys to the indexed strings."""

    def __init__(self, embedding: CgkEmbedding, windows: Windows):
        self._walk = embedding
        string_idx = windows.rows.astype(np.uint64)
        entries = [
            keys.astype(np.uint64) << 32 | string_idx[window_idx]
            for window_idx, keys in self._keys(windows)
        ]
        entries = np.unique(np.concatenate(entries, axis=None))
        self._sorted = (entries >> 32).astype(np.uint32)
        self._strings = entries.astype(np.uint32)
        # A sparse bitmap filters out nearly all absent keys before the binary search.
        self._shift = max(32 - (128 * len(entries)).bit_length(), 0)
        self._bitmap = np.zeros(1 << 29 - self._shift, np.uint8)
        np.bitwise_or.at(self._bitmap, *self._bits(self._sorted))

    def matches(self, windows: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window indices, string indices) for pairs that share a key."""
        for window_idx, keys in self._keys(windows):
            keys = keys.ravel()
            byte_idx, bit_masks = self._bits(keys)
            candidates = np.flatnonzero(self._bitmap.take(byte_idx) & bit_masks != 0)
            starts = np.searchsorted(self._sorted, keys[candidates])
            is_match = self._sorted.take(starts, mode="clip") == keys[candidates]
            candidates = candidates[is_match]
            starts = starts[is_match]
            ends = np.searchsorted(self._sorted, keys[candidates], "right")
            match_idx, offsets = arrays.segment_indices(ends - starts)
            yield window_idx[candidates[match_idx] % len(window_idx)], self._strings[
                starts[match_idx] + offsets
            ]

    def _keys(self, windows: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(windows.rows), _WINDOW_BATCH_SIZE):
            window_idx = np.arange(
                start, min(start + _WINDOW_BATCH_SIZE, len(windows.rows))
            )
            tiles = windows.tiles[start // _LANES : window_idx[-1] // _LANES + 1]
            yield window_idx, self._walk.keys(tiles)[:, : len(window_idx)]

    def _bits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = keys * np.uint32(0x9E3779B1) >> self._shift
        return hashes >> 3, np.uint8(1) << (hashes.astype(np.uint8) & 7)


@dataclass
class _LengthBucket:
    members: np.ndarray
    width: int
    stride: int
    tables: list[_HashTable] = field(default_factory=list)


class CgkIndex:
    """LSH index for finding copies of strings with up to ``edit_share`` of their bytes edited.

    Embeddings are added to each length bucket until it reaches ``target_recall`` on synthetic
    copies with the maximum allowed number of random edits. Exact matches are always found.
    """

    def __init__(
        self, strings: Sequence[bytes], edit_share: float, target_recall: float
    ):
        self._classes: list[_LengthBucket] = []
        sizes = np.array([len(string) for string in strings])
        rng = np.random.default_rng(0)
        remaining = np.arange(len(strings))
        while len(remaining):
            min_size = sizes[remaining].min()
            members, remaining = (
                remaining[sizes[remaining] < 2 * min_size],
                remaining[sizes[remaining] >= 2 * min_size],
            )
            min_size -= int(edit_share * min_size)
            stride = max(int(min_size) // 3, 1)
            bucket = _LengthBucket(members, int(min_size) - stride + 1, stride)
            _add_embeddings(
                bucket,
                [strings[member] for member in members],
                edit_share,
                target_recall,
                rng,
            )
            self._classes.append(bucket)

    def candidates(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, string index, text offset), where the offset may lie within a match."""
        for bucket in self._classes:
            windows, num_strings = Windows.of(texts, bucket.width, bucket.stride), len(
                bucket.members
            )
            pair_ids = [
                i * num_strings + j
                for table in bucket.tables
                for i, j in table.matches(windows)
            ]
            if pair_ids:
                window_idx, string_idx = np.divmod(
                    np.unique(np.concatenate(pair_ids)), num_strings
                )
                columns = (
                    windows.rows[window_idx],
                    bucket.members[string_idx],
                    windows.places[window_idx],
                )
                yield from zip(*(column.tolist() for column in columns))


def _add_embeddings(
    bucket: _LengthBucket,
    strings: list[bytes],
    edit_share: float,
    target_recall: float,
    rng: np.random.Generator,
) -> None:
    indexed_windows = Windows.of(strings, bucket.width, 1)
    source_idx = rng.integers(0, len(strings), _RECALL_TRIALS)
    edited_copies = [
        rng.bytes(int(rng.integers(bucket.stride)))
        + _apply_random_edits(strings[i], edit_share, rng)
        for i in source_idx
    ]
    trial_windows = Windows.of(edited_copies, bucket.width, bucket.stride)
    is_found = np.zeros(_RECALL_TRIALS, bool)
    # Text has about three bits of entropy per byte; twelve extra bits keep false positives rare.
    steps_per_key = math.ceil((math.log2(len(indexed_windows.rows)) + 12) / 3)
    margin = 2 * math.sqrt(target_recall * (1 - target_recall) / _RECALL_TRIALS)
    while not bucket.tables or is_found.mean() < min(target_recall + margin, 1):
        if len(bucket.tables) == MAX_EMBEDDINGS:
            raise ValueError(
                f"{MAX_EMBEDDINGS} walks do not reach the recall; allow fewer edits"
            )
        bucket.tables.append(
            _HashTable(CgkEmbedding(bucket.width, steps_per_key, rng), indexed_windows)
        )
        for window_idx, string_idx in bucket.tables[-1].matches(trial_windows):
            is_found[
                trial_windows.rows[window_idx][
                    source_idx[trial_windows.rows[window_idx]] == string_idx
                ]
            ] = True


def _apply_random_edits(
    string: bytes, edit_share: float, rng: np.random.Generator
) -> bytes:
    """Return a copy of ``string`` with random insertions, deletions and substitutions."""
    edited = bytearray(string)
    for op_draw, position_draw, byte_draw in rng.random(
        (int(edit_share * len(string)), 3)
    ):
        position = int(position_draw * len(edited))
        new_byte = string[int(byte_draw * len(string))]
        edited[position : position + int(op_draw > 1 / 3)] = (
            [new_byte] if op_draw < 2 / 3 else []
        )
    return bytes(edited)
