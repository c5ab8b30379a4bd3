"""Helpers for converting between Arrow columns and flat NumPy arrays inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column. Nulls are treated as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column by splitting ``data`` at the element offsets in ``bounds``."""
    byte_offsets = bounds.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def in_ranges_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions inside any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def outside_ranges_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the inverse of :func:`in_ranges_mask` for sorted, disjoint ranges, using one byte per position."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)


def count_between(chosen: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive offsets in ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(chosen), bounds))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into slices of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(values), 0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end
