"""NumPy helpers for ragged arrays, and conversions to and from Arrow."""

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its index within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def distinct_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (row, value) pairs. ``rows`` must already be sorted."""
    values = values.copy()
    for start, size in zip(*find_runs(rows)):
        values[start : start + size].sort()
    run_starts = find_runs(rows, values)[0]
    return rows[run_starts], values[run_starts]


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    indices = np.searchsorted(table, keys).clip(max=len(table) - 1)
    return np.where(table[indices] == keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    span_idx, chunk_idx = segment_indices(chunk_counts)
    offsets = starts[long_spans][span_idx] + 8 * (chunk_idx + 1)
    chunk_hashes = mix64(
        windows[offsets]
        & LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_idx] - offsets, 8)]
    )
    chunk_hashes = mix64(
        chunk_hashes + (chunk_idx + 1).astype(np.uint64) * HASH_MULTIPLIER
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64) * HASH_MULTIPLIER)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as one contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column without nulls."""
    column = whole(column.cast(pa.large_binary()))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of ``values`` between consecutive element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Explode a list column into row indices and values. Null lists are treated as empty."""
    column = whole(column)
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(
        zero_copy_only=False
    )


def to_lists(
    rows: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.Array:
    """Build a list column of ``num_rows`` rows from sorted row indices and their values."""
    offsets = np.searchsorted(rows, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
