"""Kernels for scoring the queries and items of one tile and selecting the top-k matches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.operators.kernels.arrays import (
    MATRIX_CELLS,
    to_matrix,
    locate_sparse_rows,
    explode_list_column,
    lookup_indices,
    compute_row_offsets,
    to_coo,
)
from newsloom.operators.kernels.batches import find_equal_runs

# A scorer takes items and returns a function that maps queries to a query-by-item score matrix.
Scorer = Callable[[pa.Table], Callable[[pa.Table], np.ndarray]]

_HITS_PER_BATCH = 2**21
# Maximum score matrix width. A wider matrix would have too few rows to amortize reading its items.
_ITEMS_AT_ONCE = 4096


def dense_products(items: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Build a scorer that computes dot products of the ``vector`` columns."""
    item_vectors = to_matrix(items["vector"])
    return lambda queries: to_matrix(queries["vector"]) @ item_vectors.T


def build_sparse_scorer(
    items: pa.Table, terms: str = "terms", weights: str | None = "weights"
) -> Callable[[pa.Table], np.ndarray]:
    """Build a sparse dot product scorer, using a dense matrix for frequent terms and an inverted index for the rest."""
    rows, term_ids, values = to_coo(items, terms, weights)
    vocabulary = pc.unique(term_ids)
    columns = lookup_indices(term_ids, vocabulary)
    is_frequent = np.bincount(columns, minlength=len(vocabulary)) * 16 > max(
        len(items), 64
    )
    dense_columns = is_frequent.cumsum() - 1

    def densify(
        num_rows: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        dense = np.zeros((num_rows, is_frequent.sum()))
        mask = is_frequent[columns]
        dense[rows[mask], dense_columns[columns[mask]]] = values[mask]
        return dense

    dense_items = densify(len(items), rows, columns, values)
    postings = np.flatnonzero(~is_frequent[columns])
    postings = postings[np.argsort(columns[postings])]
    offsets = compute_row_offsets(columns[postings], len(vocabulary))
    posting_rows = rows[postings]
    posting_values = values[postings]

    def score(queries: pa.Table) -> np.ndarray:
        rows, term_ids, values = to_coo(queries, terms, weights)
        columns = lookup_indices(term_ids, vocabulary)
        rows, columns, values = (
            rows[columns >= 0],
            columns[columns >= 0],
            values[columns >= 0],
        )
        scores = densify(len(queries), rows, columns, values) @ dense_items.T
        sizes, posting_idx = locate_sparse_rows(offsets, columns)
        flat_idx = np.repeat(rows * len(items), sizes) + posting_rows[posting_idx]
        np.add.at(
            scores.ravel(),
            flat_idx,
            np.repeat(values, sizes) * posting_values[posting_idx],
        )
        return scores

    return score


def knowledge_scores(
    items: pa.Table, cosine_share: float, overlap_share: float
) -> Callable[[pa.Table], np.ndarray]:
    """Build a scorer that blends cosine and entity Jaccard similarity. Pairs with no shared entity score -inf."""
    cosine_scorer = dense_products(items)
    intersection_scorer = build_sparse_scorer(items, "entities", None)
    entity_counts = pc.list_value_length(items["entities"]).to_numpy()

    def score(queries: pa.Table) -> np.ndarray:
        intersection = intersection_scorer(queries)
        union = (
            pc.list_value_length(queries["entities"]).to_numpy()[:, None]
            + entity_counts
            - intersection
        )
        return np.where(
            intersection > 0,
            cosine_share * cosine_scorer(queries)
            + overlap_share * (intersection / union),
            -np.inf,
        )

    return score


def _find_top_k_candidates(
    scores: np.ndarray, k: np.ndarray, floor: np.ndarray, step: float
) -> tuple[np.ndarray, np.ndarray]:
    """Locate scores that may meet their row's ``floor`` and rank in its top ``k`` after rounding to the nearest ``step``."""
    threshold = floor - 0.6 * step
    num_rows, num_columns = scores.shape
    if k.min() < num_columns:
        # With many column groups, the k-th largest group maximum is a tight lower bound on the k-th largest
        # score and is much cheaper to compute.
        num_groups = min(num_columns, max(4 * int(k.max()), 128))
        maxima = np.sort(
            scores[:, : num_columns - num_columns % num_groups]
            .reshape(num_rows, -1, num_groups)
            .max(axis=1)
        )
        lower_bound = maxima[np.arange(num_rows), np.maximum(num_groups - k, 0)]
        threshold = np.maximum(threshold, lower_bound - 1.1 * step)
    return np.divmod(np.flatnonzero(scores >= threshold[:, None]), scores.shape[1])


def select_top_k_hits(
    queries: pa.Table,
    item_ids: pa.Array,
    rows: np.ndarray,
    columns: np.ndarray,
    scores: np.ndarray,
) -> list[pa.RecordBatch]:
    """Select each query's top ``k`` pairs that score at least its ``floor``. ``item_ids`` must be sorted."""
    order = np.lexsort((columns, -scores, rows))
    rows, k = rows[order], queries["k"].to_numpy()
    ranks = np.arange(1, len(rows) + 1) - compute_row_offsets(rows, len(queries))[rows]
    is_selected = (ranks <= k[rows]) & (
        scores[order] >= queries["floor"].to_numpy()[rows]
    )
    query_idx, starts = np.unique(rows[is_selected], return_index=True)
    offsets = np.append(starts, is_selected.sum()).astype(np.int32)
    order = order[is_selected]
    output_columns = {
        "query_id": queries["query_id"].take(query_idx),
        "k": k[query_idx],
        "item_ids": pa.ListArray.from_arrays(offsets, item_ids.take(columns[order])),
        "scores": pa.ListArray.from_arrays(offsets, scores[order] + 0.0),
    }
    return pa.table(output_columns).to_batches()


def best_matches(
    queries: pa.Table, items: pa.Table, scorer: Scorer, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` items that meet its ``floor`` and aren't ``excluded``, breaking ties by lowest id."""
    if not len(queries) or not len(items):
        return
    items = items.sort_by("item_id")
    item_ids = items["item_id"].combine_chunks()
    item_batch_size = min(len(items), _ITEMS_AT_ONCE)
    scorers = {
        item_start: scorer(items.slice(item_start, item_batch_size))
        for item_start in range(0, len(items), item_batch_size)
    }
    query_batch_size = max(1, MATRIX_CELLS // item_batch_size)
    for query_start in range(0, len(queries), query_batch_size):
        batch = queries.slice(query_start, query_batch_size)
        hits = []
        for item_start, score_fn in scorers.items():
            scores = score_fn(batch)
            if "excluded" in batch.column_names:
                rows, excluded_ids = explode_list_column(batch["excluded"])
                columns = lookup_indices(
                    excluded_ids, item_ids[item_start : item_start + item_batch_size]
                )
                scores[rows[columns >= 0], columns[columns >= 0]] = -np.inf
            rows, columns = _find_top_k_candidates(
                scores,
                batch["k"].to_numpy(),
                batch["floor"].to_numpy(),
                10.0**-decimals,
            )
            hits.append(
                (rows, item_start + columns, scores[rows, columns].round(decimals))
            )
        yield from select_top_k_hits(batch, item_ids, *map(np.concatenate, zip(*hits)))


class CellVectorIndex:
    """An index of dense vectors grouped by cell. Input items must be sorted by ``cell``."""

    def __init__(self, items: Iterable[pa.RecordBatch], decimals: int):
        self._decimals = decimals
        self._cells = {}
        id_chunks = []
        num_items = 0
        for batch in items:
            cells = batch["cell"].to_numpy()
            vectors = to_matrix(batch["vector"])
            for start, stop in find_equal_runs(cells):
                self._cells.setdefault(cells[start], []).append(
                    (num_items + start, vectors[start:stop])
                )
            id_chunks.append(batch["item_id"])
            num_items += len(batch)
        self._ids = pa.concat_arrays(id_chunks)
        order = pc.sort_indices(self._ids).to_numpy()
        self._sorted_ids = self._ids.take(order)
        self._ranks = np.argsort(order)

    def _scores(
        self, queries: pa.Table
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (query row indices, item offset, score matrix) for the item chunks in each probed cell."""
        query_vectors, (query_idx, cells) = to_matrix(
            queries["vector"]
        ), explode_list_column(queries["visits"])
        cells = cells.to_numpy()
        in_range_idx = np.flatnonzero(
            (cells >= min(self._cells)) & (cells <= max(self._cells))
        )
        order = in_range_idx[np.argsort(cells[in_range_idx], kind="stable")]
        query_idx, cells = query_idx[order], cells[order]
        for start, stop in find_equal_runs(cells):
            for item_offset, item_vectors in self._cells.get(cells[start], ()):
                batch_size = max(1, MATRIX_CELLS // len(item_vectors))
                for batch_start in range(start, stop, batch_size):
                    rows = query_idx[batch_start : min(batch_start + batch_size, stop)]
                    yield rows, item_offset, query_vectors[rows] @ item_vectors.T

    def _excluded(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and item indices of the excluded pairs, sorted by item index."""
        if "excluded" not in queries.column_names:
            return np.zeros(0, int), np.zeros(0, int)
        rows, excluded_ids = explode_list_column(queries["excluded"])
        item_idx = lookup_indices(excluded_ids, self._ids)
        order = np.argsort(item_idx)
        return rows[order], item_idx[order]

    def matches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Like :func:`best_matches`, but probe only the cells in ``visits``. A query may yield several result lists."""
        queries = pa.table(batch)
        hits = []
        num_buffered = 0
        k, min_scores, (excluded_rows, excluded_items) = (
            queries["k"].to_numpy(),
            queries["floor"].to_numpy(),
            self._excluded(queries),
        )
        for rows, item_offset, scores in self._scores(queries):
            if len(excluded_items):
                span = slice(
                    *excluded_items.searchsorted(
                        [item_offset, item_offset + scores.shape[1]]
                    )
                )
                positions = np.minimum(
                    rows.searchsorted(excluded_rows[span]), len(rows) - 1
                )
                in_batch = rows[positions] == excluded_rows[span]
                scores[
                    positions[in_batch], excluded_items[span][in_batch] - item_offset
                ] = -np.inf
            i, j = _find_top_k_candidates(
                scores, k[rows], min_scores[rows], 10.0**-self._decimals
            )
            hits.append(
                (
                    rows[i],
                    self._ranks[item_offset + j],
                    scores[i, j].round(self._decimals),
                )
            )
            num_buffered += len(i)
            if num_buffered >= _HITS_PER_BATCH:
                yield from select_top_k_hits(
                    queries, self._sorted_ids, *map(np.concatenate, zip(*hits))
                )
                hits, num_buffered = [], 0
        if hits:
            yield from select_top_k_hits(
                queries, self._sorted_ids, *map(np.concatenate, zip(*hits))
            )
