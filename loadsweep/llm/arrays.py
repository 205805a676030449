"""NumPy and Arrow helpers that the operators use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges defined by `starts`, `lengths` and `step` into one array."""
    offsets = lengths_to_offsets(lengths)
    return (
        np.repeat(starts - offsets[:-1] * step, lengths) + np.arange(offsets[-1]) * step
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`; an oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_single_row_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap `values` in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def get_list_values(
    batch: pa.RecordBatch | pa.Table, column: str, row_index: int
) -> np.ndarray:
    """Return one row of a list column as a NumPy array."""
    return batch[column][row_index].values.to_numpy(zero_copy_only=False)


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column, split into rows at `offsets`. Spark transfers these as opaque bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> list[np.ndarray]:
    """Unpack a column created by `pack_binary_column` into one NumPy array per row."""
    return [np.frombuffer(buffer, dtype) for buffer in column.to_pylist()]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def iter_vector_blocks(
    batch: pa.RecordBatch, max_rows: int, max_elements: int = 1 << 18
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of consecutive rows with the same `dimension`, each with its `vector` matrix.

    Blocks are limited to `max_rows` rows and `max_elements` matrix elements, but hold at least one row.
    """
    dimensions = batch["dimension"].to_numpy()
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(dimensions)), len(batch)]
    ):
        block_size = max(
            1, min(max_rows, max_elements // max(1, int(dimensions[start])))
        )
        for block_start in range(start, stop, block_size):
            block = batch[block_start : min(block_start + block_size, stop)]
            yield block, to_matrix(block["vector"])
