"""NumPy helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and each row that differs from the one before it."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return first


def index_in_run(first: np.ndarray) -> np.ndarray:
    """How many rows lie between each row and the start of its run."""
    rows = np.arange(len(first))
    return rows - np.maximum.accumulate(rows * first)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct non-negative key with its row numbers, both in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def sliding_view(data: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """A view of the value of type ``dtype`` that starts at each byte of ``data``."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column whose rows are the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    """An Arrow column with the bytes of each row of a matrix."""
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """An Arrow column with each row of a matrix as a list."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
