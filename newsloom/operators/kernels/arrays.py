"""Helpers for working with Arrow list columns as dense NumPy matrices and sparse rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Score matrices are computed in blocks of this many cells so that each block fits in the CPU cache.
MATRIX_CELLS = 2**19


def explode_list_column(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and value of each element in a list column."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lengths)), lengths), pc.list_flatten(column)


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix."""
    values = (
        pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float, copy=False)
    )
    return values.reshape(len(column), len(values) // max(len(column), 1))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def locate_sparse_rows(
    row_offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths of the selected CSR rows and the storage indices of their entries."""
    starts = row_offsets[row_indices]
    lengths = row_offsets[row_indices + 1] - starts
    return lengths, concat_ranges(starts, lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``lengths``. Empty segments sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (lengths.cumsum() - lengths)[non_empty], dtype=float
    )
    return sums


def compute_row_offsets(row_indices: np.ndarray, count: int) -> np.ndarray:
    return np.concatenate([[0], np.bincount(row_indices, minlength=count).cumsum()])


def to_coo(
    table: pa.Table, terms: str, weights: str | None
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Convert sparse vectors to COO (row, term, weight) arrays. Without a ``weights`` column, all weights are 1."""
    row_indices, term_ids = explode_list_column(table[terms])
    return (
        row_indices,
        term_ids,
        (
            pc.list_flatten(table[weights]).to_numpy()
            if weights
            else np.ones(len(row_indices))
        ),
    )
