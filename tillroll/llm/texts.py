"""Text batches stored as a single byte array, for vectorized word and line splitting."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    HASH_MULTIPLIER,
    from_binary,
    mix64,
    find_runs,
    span_hashes,
    stretches,
)

SLICE_BYTES = 2**19
LINE_BREAK = ord("\n")


def byte_set(members: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_set(b" \t\n\v\f\r")
DIGITS = byte_set(b"0123456789")
UPPERCASE = byte_set(range(ord("A"), ord("Z") + 1))
# All non-ASCII bytes are treated as letters.
LETTERS = (
    UPPERCASE | byte_set(range(ord("a"), ord("z") + 1)) | byte_set(range(128, 256))
)
ALPHANUMERIC = LETTERS | DIGITS


class Spans(NamedTuple):
    """Byte ranges of :attr:`Texts.data` in ascending order, with the row index of each."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each followed by an added newline separator."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Texts":
        """Build from a batch's ``doc_id`` and binary ``text`` columns."""
        texts = batch["text"]
        empty, newline = (pa.scalar(value, texts.type) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(texts, empty, newline)
        return cls(batch["doc_id"].to_numpy(), *from_binary(terminated))

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each text, which is the position of its newline separator."""
        return self.offsets[1:] - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each byte position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return replace(self, data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def words(self, alphabet: np.ndarray = NOT_SPACE) -> Spans:
        """Return the maximal runs of bytes in ``alphabet``."""
        starts, ends = stretches(self.among(alphabet))
        return Spans(self.rows_at(starts), starts, ends)

    def lines(self) -> Spans:
        """Return the span of each line, excluding the newline. An empty text has one empty line."""
        ends = np.flatnonzero(self.data == LINE_BREAK)
        return Spans(self.rows_at(ends), np.concatenate([[0], ends + 1])[:-1], ends)

    def among(self, alphabet: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``alphabet``."""
        return np.frombuffer(self.data.tobytes().translate(alphabet.tobytes()), bool)

    def count(self, alphabet: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Count the bytes in ``alphabet`` for each span delimited by ``starts``."""
        return np.add.reduceat(self.among(alphabet), starts, dtype=np.int64)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return span_hashes(self.data, spans.starts, spans.ends)


def slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        for start, count in zip(*find_runs((np.cumsum(lengths) - lengths) // size)):
            yield batch.slice(start, count)


def ngrams(
    hashes: np.ndarray, groups: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each word n-gram within a group. ``groups`` must be sorted."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, n):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    starts = np.flatnonzero(groups[:count] == groups[n - 1 :])
    return starts, mix64(combined[starts])
