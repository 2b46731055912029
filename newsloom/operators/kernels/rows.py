"""Row-wise linear algebra kernels for Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.operators.kernels.arrays import (
    matrix_to_list_array,
    to_matrix,
    segment_sums,
)


def mean_vectors(vector_lists: pa.Array, dim: int) -> pa.Array:
    """Return the mean of each list of vectors, summing in input order. An empty list gives ``dim`` zeros."""
    sizes = pc.list_value_length(vector_lists).to_numpy()
    vectors = to_matrix(pc.list_flatten(vector_lists)).reshape(sizes.sum(), dim)
    return matrix_to_list_array(
        segment_sums(vectors, sizes) / np.maximum(sizes, 1)[:, None]
    )


def solve_ridge(
    upper_triangles: pa.Array, targets: pa.Array, penalties: pa.Array
) -> pa.Array:
    """Solve (symmetric matrix + penalty * identity) x = target for each row."""
    rhs = to_matrix(targets)
    num_rows, rank = rhs.shape
    i, j = np.triu_indices(rank)
    lhs = np.empty((num_rows, rank, rank))
    lhs[:, i, j] = lhs[:, j, i] = to_matrix(upper_triangles)
    lhs += penalties.to_numpy()[:, None, None] * np.eye(rank)
    return matrix_to_list_array(
        np.linalg.solve(lhs, rhs[:, :, None]).astype(np.float32)
    )
