"""Elias-Fano encoding: ``n`` sorted integers below ``u`` take ``2 + log2(u / n)`` bits each.

The binary layout is little-endian:

- a header of three 32-bit integers: value count, low-part width in bits and high-part word count;
- the high parts in 64-bit words, where value ``i`` sets bit ``i + (value >> width)``;
- the 32-bit position of every 64th set bit, used as starting points for *select* queries;
- the bit-packed low parts.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<3I")
_SAMPLE_STEP = 64


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of unsigned 64-bit integers."""
    values, count = values.astype(np.uint64), len(values)
    width = max((int(values[-1]) // count).bit_length() - 1, 0)
    set_positions = (values >> width).astype(np.int64) + np.arange(count)
    high = np.zeros((set_positions[-1] // 64 + 1) * 64, bool)
    high[set_positions] = True
    low = (values[:, None] >> np.arange(width, dtype=np.uint64) & 1).astype(bool)
    return (
        _HEADER.pack(count, width, len(high) // 64)
        + np.packbits(high, bitorder="little").tobytes()
        + set_positions[::_SAMPLE_STEP].astype("<u4").tobytes()
        + np.packbits(low, bitorder="little").tobytes()
    )


class EliasFano:
    """Random access to an Elias-Fano sequence without fully decoding it."""

    def __init__(self, encoded: bytes):
        self._count, self._width, num_words = _HEADER.unpack_from(encoded)
        self._high = np.frombuffer(encoded, "<u8", num_words, _HEADER.size)
        samples_offset = _HEADER.size + self._high.nbytes
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_STEP), samples_offset
        )
        self._low = np.frombuffer(encoded, np.uint8)[
            samples_offset + self._samples.nbytes :
        ]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = (self._select(indices) - indices).astype(np.uint64)
        positions = indices[:, None] * self._width + np.arange(self._width)
        bits = (self._low[positions >> 3] >> (positions & 7) & 1).astype(np.uint64)
        return high << self._width | (
            bits << np.arange(self._width, dtype=np.uint64)
        ).sum(axis=1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given zero-based ``ranks``."""
        sample_idx, remaining = np.divmod(ranks, _SAMPLE_STEP)
        word_idx, bit_offset = np.divmod(self._samples[sample_idx], 64)
        bits = self._high[word_idx] >> bit_offset << bit_offset
        active = np.arange(len(ranks))
        while len(
            active := active[np.bitwise_count(bits[active]) <= remaining[active]]
        ):
            remaining[active] -= np.bitwise_count(bits[active])
            word_idx[active] += 1
            bits[active] = self._high[word_idx[active]]
        unpacked = np.unpackbits(
            bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        before_target = unpacked.cumsum(axis=1, dtype=np.uint8) <= remaining[:, None]
        return 64 * word_idx.astype(np.int64) + before_target.sum(axis=1)
