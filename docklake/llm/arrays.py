"""Ragged NumPy arrays: flat values with offsets, such that row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and integer values."""
    offsets = lengths_to_offsets(stops - starts)
    range_indices = offsets_to_row_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def bounded_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each with a total weight below ``limit`` excluding its last item."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(weights)])
    ]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into a binary value, which Spark transfers much faster than a numeric array."""
    offsets_buffer = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def unpack(
    rows: pa.Array | pa.ChunkedArray, dtype: type | np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string rows into flat values and offsets. The input must not contain nulls."""
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, rows.offset + len(rows) + 1)[
        rows.offset :
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating null lists as empty."""
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        rows.value_lengths().fill_null(0).to_numpy()
    )
