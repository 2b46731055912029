"""Sorted runs of score *levels*, where a level is a distinct score with its positive and negative label counts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from newsloom.operators.kernels.batches import (
    find_equal_runs,
    serialize_table,
    unpacked,
)

_SIGN_BIT = np.uint64(2**63)


def to_sort_keys(scores: pa.Array) -> np.ndarray:
    """Encode doubles as uint64 keys that match Spark's sort order: null first, NaN last and -0.0 equal to 0.0."""
    values = scores.to_numpy(zero_copy_only=False)
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.uint64)
    return np.where(
        bits >= _SIGN_BIT, ~bits, bits | _SIGN_BIT
    ) * scores.is_valid().to_numpy(zero_copy_only=False)


def _to_signed_keys(keys: np.ndarray) -> np.ndarray:
    """Convert unsigned keys to Spark's signed longs, preserving their order."""
    return (keys ^ _SIGN_BIT).view(np.int64)


def _merge_levels(levels: np.ndarray) -> np.ndarray:
    """Sort (key, positives, negatives) rows by key and sum the counts for each key."""
    levels = levels[np.argsort(levels[:, 0])]
    key_starts = np.flatnonzero(np.append(True, np.diff(levels[:, 0]) != 0))
    return np.column_stack(
        [levels[key_starts, 0], np.add.reduceat(levels[:, 1:], key_starts)]
    )


def _compress_levels(levels: np.ndarray) -> pa.Array:
    """Delta-encode keys, byte-shuffle and compress. Deltas and counts are small, so leading zeros compress well."""
    encoded = np.column_stack(
        [np.diff(levels[:, 0], prepend=np.uint64(0)), levels[:, 1:]]
    )
    return serialize_table(
        pa.table({"bytes": np.ascontiguousarray(encoded).view(np.uint8).T.ravel()})
    )


def _decompress_levels(payload: pa.Scalar) -> np.ndarray:
    levels = (
        unpacked(payload)["bytes"]
        .to_numpy()
        .reshape(3 * 8, -1)
        .T.copy()
        .view(np.uint64)
    )
    levels[:, 0] = levels[:, 0].cumsum()
    return levels


def _rebatch(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def build_sorted_runs(
    batches: Iterator[pa.RecordBatch], rows_per_sort: int, run_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs of up to ``run_size`` levels from one ``group``, with their ``size`` and ``middle`` key."""
    for examples in _rebatch(batches, rows_per_sort):
        groups = examples["group"].combine_chunks().dictionary_encode("encode")
        group_ids = groups.indices.to_numpy()
        labels = examples["label"].to_numpy()
        rows = np.column_stack(
            [to_sort_keys(examples["score"]), labels == 1, labels == 0]
        )
        order = np.argsort(group_ids, kind="stable")
        for start, stop in find_equal_runs(group_ids[order]):
            group = groups.dictionary.slice(group_ids[order[start]], 1)
            levels = _merge_levels(rows[order[start:stop]])
            for run in np.array_split(levels, -(-len(levels) // run_size)):
                median_key = _to_signed_keys(run[[len(run) // 2], 0])
                yield pa.record_batch(
                    {
                        "group": group,
                        "size": [len(run)],
                        "middle": median_key,
                        "content": _compress_levels(run),
                    }
                )


def split_runs_by_range(
    batches: Iterator[pa.RecordBatch], bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split each run at the sorted ``bounds`` so that every output row falls within one key ``range``."""
    for batch in batches:
        for row_index, payload in enumerate(batch["content"]):
            group = batch["group"].slice(row_index, 1)
            run = _decompress_levels(payload)
            range_ids = bounds.searchsorted(_to_signed_keys(run[:, 0]))
            for start, stop in find_equal_runs(range_ids):
                yield pa.record_batch(
                    {
                        "group": group,
                        "range": [range_ids[start]],
                        "content": _compress_levels(run[start:stop]),
                    }
                )


def evaluate_range(runs: pa.Table, threshold: float) -> pa.Table:
    """Compute label counts, true and false positives at ``threshold``, and Mann-Whitney U for one group and range."""
    keys, positives, negatives = _merge_levels(
        np.concatenate([_decompress_levels(payload) for payload in runs["content"]])
    ).T
    predicted_positive = keys >= to_sort_keys(pa.array([threshold], pa.float64()))
    counts = {
        "positives": positives,
        "negatives": negatives,
        "hits": positives[predicted_positive],
        "false_alarms": negatives[predicted_positive],
    }
    u_statistic = (positives * (negatives.cumsum() - negatives / 2)).sum()
    totals = {name: [int(values.sum())] for name, values in counts.items()}
    return pa.table(
        {
            "group": runs["group"][:1],
            "range": runs["range"][:1],
            "wins": [u_statistic],
            **totals,
        }
    )
