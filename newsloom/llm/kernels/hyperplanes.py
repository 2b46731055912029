"""Random hyperplane LSH. Pairs within a tile are prefiltered by sketch, then verified by exact cosine similarity."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.kernels.batches import (
    to_list_array,
    offsets_from_sizes,
    concat_ranges,
)
from newsloom.llm.kernels.forest import UnionFind

EDGE_SCHEMA = "node long, other long, links long"
_ROWS_PER_BATCH = 1024


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize finite, nonzero vectors in double precision and return flat values and offsets."""
    dims = pc.list_value_length(vectors).to_numpy()
    offsets = offsets_from_sizes(dims)
    values = vectors.flatten().to_numpy().astype(np.float64)
    # Scale by the largest magnitude first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), dims)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, offsets[:-1])), dims)
    return values, offsets


def compute_lsh_keys(
    vectors: pa.Array, num_tables: int, num_bits: int, seed: tuple[int, ...]
) -> pa.Array:
    """Compute one LSH key per vector and table. Each bit records which side of a random hyperplane the vector is on."""
    values, offsets = _normalize_vectors(vectors)
    dims = np.diff(offsets)
    keys = np.zeros((len(vectors), num_tables), np.int32)
    for dim in np.unique(dims):
        normals = np.random.default_rng([*seed, dim]).standard_normal(
            (dim, num_tables * num_bits)
        )
        rows_with_dim = np.flatnonzero(dims == dim)
        for rows in np.split(
            rows_with_dim, range(_ROWS_PER_BATCH, len(rows_with_dim), _ROWS_PER_BATCH)
        ):
            sign_bits = (
                values[concat_ranges(offsets[rows], dims[rows])].reshape(-1, dim)
                @ normals
                > 0
            )
            keys[rows] = sign_bits.reshape(-1, num_tables, num_bits) @ (
                1 << np.arange(num_bits)
            )
    return to_list_array(keys.ravel(), np.arange(len(vectors) + 1) * num_tables)


def _find_tile_starts(rows: pa.RecordBatch) -> list[int]:
    is_boundary = (np.diff(rows["cell"].to_numpy()) != 0) | (
        np.diff(rows["tile"].to_numpy()) != 0
    )
    return [0, *(np.flatnonzero(is_boundary) + 1).tolist()]


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_starts(rows)[-1]
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _find_close_pairs(
    rows: pa.RecordBatch,
    values: np.ndarray,
    offsets: np.ndarray,
    is_close: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield each tile's row range and the tile-local index pairs satisfying ``is_close``, skipping tiles with none."""
    side = rows["second"].cast(pa.int8()).fill_null(-1).to_numpy()
    for start, stop in pairwise([*_find_tile_starts(rows), len(rows)]):
        if stop - start < 2:
            continue
        matrix = values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        split = 0 if side[start] < 0 else np.searchsorted(side[start:stop], 1)
        i, j = np.nonzero(
            is_close(matrix if side[start] < 0 else matrix[:split], matrix[split:])
        )
        if (is_ordered := i < j + split).any():
            yield start, stop, i[is_ordered], j[is_ordered] + split


def filter_by_sketch(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return ``node`` and ``table`` of rows whose ``sketch`` is within ``max_distance`` bits of another in the tile."""

    def is_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            sum(np.bitwise_count(a[:, None] ^ b) for a, b in zip(left.T, right.T))
            <= max_distance
        )

    sketches = rows["sketch"]
    is_candidate = np.zeros(len(rows), bool)
    offsets = offsets_from_sizes(pc.list_value_length(sketches).to_numpy())
    for start, _, i, j in _find_close_pairs(
        rows, sketches.flatten().to_numpy(), offsets, is_close
    ):
        is_candidate[start + i] = is_candidate[start + j] = True
    return rows.select(["node", "table"]).filter(is_candidate)


def find_tile_edges(rows: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return each matched vector's component root within its tile and its number of matching rows, including copies.

    To avoid double counting, a pair is counted only in the first table where its LSH keys collide.
    """
    keys = rows["keys"].flatten().to_numpy().reshape(len(rows), -1)
    nodes, copies, table = (
        rows[name].to_numpy() for name in ("node", "copies", "table")
    )
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start, stop, i, j in _find_close_pairs(
        rows, *_normalize_vectors(rows["vector"]), lambda a, b: a @ b.T >= threshold
    ):
        for prior_keys in keys[start:stop, : table[start]].T:
            keys_differ = prior_keys[i] != prior_keys[j]
            i, j = i[keys_differ], j[keys_differ]
            if not len(i):
                break
        else:
            np.add.at(
                link_counts, start + np.append(i, j), copies[start + np.append(j, i)]
            )
            union_find = UnionFind(stop - start)
            union_find.link(i, j)
            roots[start:stop] = start + union_find.root
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
