"""Helpers for serialising small Arrow tables as single Spark values and grouping sorted record batches."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.operators.kernels.arrays import matrix_to_list_array


def serialize_table(table: pa.Table) -> pa.Array:
    """Serialise a table to compressed Arrow IPC, returned as a single-row binary column."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def unpacked(value: pa.Scalar) -> pa.Table:
    """Deserialise a table written by :func:`serialize_table`."""
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def to_single_row_table(**arrays: np.ndarray) -> pa.Table:
    """Build a single-row table with one list column per array. The arrays may differ in length."""
    return pa.table(
        {name: matrix_to_list_array(values[None]) for name, values in arrays.items()}
    )


def flatten_to_numpy(column: pa.Array) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def find_equal_runs(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the ``(start, stop)`` indices of each run of equal values."""
    return (
        pairwise([0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)])
        if len(values)
        else ()
    )


def iter_batch_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield ``(key, batches)`` for each value of an integer column. Rows with the same key must be contiguous."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            yield from (
                (int(keys[start]), batch[start:stop])
                for start, stop in find_equal_runs(keys)
            )

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_keyed_slices(), itemgetter(0))
    )
