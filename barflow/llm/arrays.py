"""Vectorized NumPy helpers for ragged arrays, hashing and whitespace tokenization.

A ragged array is a flat array of values plus ``offsets``, where row i spans offsets i to i + 1.
This matches Arrow's layout for strings and lists, so conversions are zero-copy.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each ``seed`` gives a different bijection."""
    values = values + np.uint64(int(GOLDEN_GAMMA) * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def scale_hashes(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map hashes to ``[0, size)``, preserving sort order. ``size`` must be less than 2**32."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.asarray(size, np.uint64) >> shift).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    return concat_ranges(0, np.diff(run_offsets(values)))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def bounded_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_values, "right")) - 1
        )
        yield slice(start, start := max(end, start + 1))


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``min_rows`` rows. The last may be smaller."""
    pending: list[np.ndarray] = []
    for array in arrays:
        pending.append(array)
        if sum(map(len, pending)) >= min_rows:
            pending = [np.concatenate(pending)]
            yield pending.pop()
    if pending:
        yield np.concatenate(pending)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array without nulls to a ragged byte array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_byte_planes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of 64-bit integers as byte planes: all first bytes, all second bytes, etc.

    This groups the identical high bytes of small or sorted values, improving shuffle compression.
    """
    packed = np.zeros(8 * len(values), np.uint8)
    for plane, indices in zip(
        values.view(np.uint8).reshape(-1, 8).T, _iter_plane_indices(offsets)
    ):
        packed[indices] = plane
    return to_binary_array(packed, 8 * offsets)


def from_byte_planes(rows: pa.Array) -> np.ndarray:
    """Decode the output of :func:`to_byte_planes` into a flat uint64 array."""
    packed, offsets = to_ragged_bytes(rows)
    planes = [packed[indices] for indices in _iter_plane_indices(offsets // 8)]
    return np.column_stack(planes).view(np.uint64).ravel()


def _iter_plane_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    lengths = np.diff(offsets)
    indices = concat_ranges(8 * offsets[:-1], lengths)
    strides = np.repeat(lengths, lengths)
    for _ in range(8):
        yield indices
        indices += strides


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array without nulls to a ragged array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in 8-byte blocks."""
    if not len(starts):
        return np.empty(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (lengths >> 3) + 1
    offsets = lengths_to_offsets(block_counts)
    block_idx = concat_ranges(0, block_counts)
    blocks = sliding_view[np.repeat(starts, block_counts) + 8 * block_idx]
    last_idx = offsets[1:] - 1
    sentinel_bit = np.uint64(1) << ((lengths & 7) * 8).astype(np.uint64)
    blocks[last_idx] = blocks[last_idx] & (sentinel_bit - np.uint64(1)) | sentinel_bit
    return np.add.reduceat(
        mix64(blocks + block_idx.view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text on ASCII whitespace and return the word hashes as a ragged array."""
    data, offsets = to_ragged_bytes(texts)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
