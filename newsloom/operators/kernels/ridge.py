"""Ridge regression kernels for one block of users or articles. A block contains all of their training cells."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from newsloom.operators.kernels.arrays import matrix_to_list_array
from newsloom.operators.kernels.batches import (
    find_equal_runs,
    flatten_to_numpy,
    iter_batch_groups,
    to_single_row_table,
    serialize_table,
    unpacked,
)

# Number of factor values gathered per batch, sized to fit in the CPU cache.
VALUES_PER_BATCH = 2**16

# Approximate number of cells a task buffers while partitioning them by block.
CELLS_PER_SHUFFLE_BATCH = 2**20


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def deal_cells(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Partition cells by block into compressed payloads, which shuffle far less data than one row per cell."""
    for cells in _rebatch(batches, CELLS_PER_SHUFFLE_BATCH):
        block_ids = (cells["solved"].to_numpy() % blocks).astype(
            np.min_scalar_type(blocks)
        )
        order = np.argsort(block_ids, kind="stable")
        sorted_cells = cells.take(order)
        block_ids = block_ids[order].astype(np.int32)
        for start, stop in find_equal_runs(block_ids):
            yield pa.record_batch(
                {
                    "block": block_ids[start : start + 1],
                    "parcel": serialize_table(sorted_cells[start:stop]),
                }
            )


def pack_cells(parcels: pa.Table) -> pa.Table:
    """Merge a block's serialized cells into one row, along with the sorted ``given`` ids whose factors it needs.

    Ids with the same cell count are stored contiguously so their equations can use one batched matrix multiplication.
    """
    cells = pa.concat_tables(map(unpacked, parcels["parcel"]))
    given_ids, factor_idx = np.unique(cells["given"].to_numpy(), return_inverse=True)
    solved_ids, solved_idx, sizes = np.unique(
        cells["solved"].to_numpy(), return_inverse=True, return_counts=True
    )
    size_order = np.argsort(sizes, kind="stable")
    order = np.argsort(np.argsort(size_order)[solved_idx] * len(given_ids) + factor_idx)
    columns = {
        "places": factor_idx,
        "n": cells["n"].to_numpy(),
        "clicks": cells["clicks"].to_numpy(),
    }
    downcast = {
        name: values.astype(np.min_scalar_type(values.max()))[order]
        for name, values in columns.items()
    }
    payload = serialize_table(
        to_single_row_table(
            ids=solved_ids[size_order], sizes=sizes[size_order], **downcast
        )
    )
    return pa.table(
        {
            "block": parcels["block"][:1],
            "given": matrix_to_list_array(given_ids[None]),
            "cells": payload,
        }
    )


def _solve_batch(
    factors: np.ndarray,
    factor_idx: np.ndarray,
    counts: np.ndarray,
    clicks: np.ndarray,
    reg: float,
) -> np.ndarray:
    """Solve the normal equations for a batch of ids, one per row of ``factor_idx``, ``counts`` and ``clicks``."""
    rank = factors.shape[1]
    lhs = reg * counts.sum(axis=1, dtype=float)[:, None, None] * np.eye(rank)
    rhs = np.zeros((len(factor_idx), rank, 1))
    chunk_size = max(VALUES_PER_BATCH // rank, 1)
    for start in range(0, factor_idx.shape[1], chunk_size):
        chunk = slice(start, start + chunk_size)
        chunk_factors = factors.take(factor_idx[:, chunk], axis=0).astype(float)
        transposed = chunk_factors.transpose(0, 2, 1)
        lhs += transposed @ (chunk_factors * counts[:, chunk, None].astype(float))
        rhs += transposed @ clicks[:, chunk, None].astype(float)
    return np.linalg.solve(lhs, rhs)[:, :, 0].astype(np.float32)


def _solve_block(
    block: pa.Table, factors: np.ndarray, reg: float
) -> Iterator[np.ndarray]:
    sizes, *columns = (
        flatten_to_numpy(block[name]) for name in ("sizes", "places", "n", "clicks")
    )
    offsets = np.append(0, sizes.cumsum())
    rank = factors.shape[1]
    for start, stop in find_equal_runs(sizes):
        cells_per_id = sizes[start]
        batch_size = max(VALUES_PER_BATCH // (max(cells_per_id, rank) * rank), 1)
        for batch_start in range(start, stop, batch_size):
            span = slice(
                offsets[batch_start], offsets[min(batch_start + batch_size, stop)]
            )
            yield _solve_batch(
                factors,
                *(column[span].reshape(-1, cells_per_id) for column in columns),
                reg
            )


def solve_blocks(
    batches: Iterator[pa.RecordBatch], reg: float
) -> Iterator[pa.RecordBatch]:
    """Compute the ``factors`` for each ``solved`` id.

    Each block must arrive as consecutive rows holding the ``factors`` of its ``given`` ids in order, with the
    block's ``cells`` in the first row.
    """
    for _, group in iter_batch_groups(batches, "block"):
        rows = pa.Table.from_batches(group)
        block = unpacked(rows["cells"][0])
        factors = flatten_to_numpy(rows["factors"]).reshape(len(rows), -1)
        solutions = np.concatenate(list(_solve_block(block, factors, reg)))
        yield pa.record_batch(
            {
                "solved": flatten_to_numpy(block["ids"]),
                "factors": matrix_to_list_array(solutions),
            }
        )
