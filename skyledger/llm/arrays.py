"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2**20


def iter_slice_bounds(
    values: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges covering about ``max_bytes`` each, to bound memory usage. Values are never split."""
    byte_lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pairwise(
        [
            *find_run_starts(
                lengths_to_offsets(byte_lengths)[:-1] // max_bytes
            ).tolist(),
            len(values),
        ]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``max_bytes`` of data in ``column``."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch[column], max_bytes):
            yield batch[start:end]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array that shares memory with ``data``. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def interval_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open intervals."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Combine two hashes into one. The result depends on argument order."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes, using recursive doubling."""
    if len(hashes) < window_size:
        return hashes[:0]
    if window_size == 1:
        return hashes
    half_size = (window_size + 1) // 2
    half_hashes = window_hashes(hashes, half_size)
    shift = window_size - half_size
    return combine_hashes(half_hashes[:-shift], half_hashes[shift:])
