"""Ragged arrays within a task, stored as a flat NumPy array plus row offsets (`bounds`).

Row `i` is `values[bounds[i]:bounds[i + 1]]`, as in Arrow, which allows zero-copy conversion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive rows to row offsets."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_slices(bounds: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most `max_values` values. A longer row is yielded alone, unsplit."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def from_binary(column: ArrowColumn, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary or string column to flat values and row offsets. Nulls become empty rows."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column containing the bytes of each row."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def factorize(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each value's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()
