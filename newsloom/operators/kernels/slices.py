"""Kernels for partitioning article features into slices, computing partial scores per slice and merging them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.operators.kernels.arrays import (
    matrix_to_list_array,
    to_matrix,
    explode_list_column,
    lookup_indices,
    compute_row_offsets,
    segment_sums,
    concat_ranges,
    to_coo,
)
from newsloom.operators.kernels.batches import (
    flatten_to_numpy,
    to_single_row_table,
    serialize_table,
)
from newsloom.operators.kernels.requests import (
    Mentions,
    build_candidate_rows,
    safe_divide,
    get_weights_column,
)

MENTIONS_PER_BATCH = 4096


def _slice_dense(articles: pa.RecordBatch, count: int) -> Iterator[dict]:
    vectors = to_matrix(articles["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    return (
        {"length": norms, "vector": matrix_to_list_array(chunk)}
        for chunk in np.array_split(vectors, count, axis=1)
    )


def _slice_sparse(articles: pa.RecordBatch, count: int, kind: str) -> Iterator[dict]:
    rows, names, weights = to_coo(articles, kind, get_weights_column(kind))
    norms = np.sqrt(np.bincount(rows, weights**2, len(articles)))
    slice_ids = pd.util.hash_array(names.to_numpy(zero_copy_only=False)) % count
    for slice_id in range(count):
        entry_idx = np.flatnonzero(slice_ids == slice_id)
        offsets = compute_row_offsets(rows[entry_idx], len(articles)).astype(np.int32)
        entries = {"names": names.take(entry_idx), "weights": weights[entry_idx]}
        yield {
            "length": norms,
            **{
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in entries.items()
            },
        }


def cut_features(
    batches: Iterator[pa.RecordBatch], kind: str, first: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch's features into ``count`` slices numbered from ``first``. Chunks keep the full-vector norms."""
    for articles in filter(len, batches):
        chunks = (
            _slice_dense(articles, count)
            if kind == "vector"
            else _slice_sparse(articles, count, kind)
        )
        for slice_id, chunk in enumerate(chunks, first):
            payload = serialize_table(pa.table({"number": articles["number"], **chunk}))
            yield pa.record_batch({"slice": [slice_id], "content": payload})


class DenseSlice:
    """A subset of the vector dimensions of ``count`` articles."""

    are_sets = False

    def __init__(self, chunks: Iterable[pa.Table], count: int):
        self.lengths = np.zeros(count)
        self._vectors = np.zeros((count, 0))
        for chunk in chunks:
            article_idx = chunk["number"].to_numpy()
            vectors = to_matrix(chunk["vector"])
            if not self._vectors.size:
                self._vectors = np.zeros((count, vectors.shape[1]))
            self.lengths[article_idx], self._vectors[article_idx] = (
                chunk["length"].to_numpy(),
                vectors,
            )

    def sums(self, mentions: Mentions, requests: int) -> np.ndarray:
        """Sum the article vectors for each request."""
        return segment_sums(
            self._vectors.take(mentions.article, axis=0),
            np.bincount(mentions.request, minlength=requests),
        )

    def products(
        self, history: Mentions, candidates: Mentions, requests: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dot products of each request's summed history with itself and with each of its candidates."""
        profiles = self.sums(history, requests)
        candidate_vectors = self._vectors.take(candidates.article, axis=0)
        return np.einsum("ij,ij->i", profiles, profiles), np.einsum(
            "ij,ij->i", profiles[candidates.request], candidate_vectors
        )


class SparseSlice:
    """A subset of the terms or entities of ``count`` articles. If ``are_sets``, they are deduplicated per history."""

    def __init__(self, chunks: Iterable[pa.Table], count: int, are_sets: bool):
        self.are_sets = are_sets
        self.lengths = np.zeros(count)
        self.sizes = np.zeros(count, np.int32)
        self._firsts = np.zeros(count, np.int64)
        names, weights, num_entries = [], [np.zeros(0)], 0
        for chunk in chunks:
            article_idx = chunk["number"].to_numpy()
            sizes = pc.list_value_length(chunk["names"]).to_numpy()
            self.lengths[article_idx], self.sizes[article_idx] = (
                chunk["length"].to_numpy(),
                sizes,
            )
            self._firsts[article_idx] = num_entries + sizes.cumsum() - sizes
            names.append(chunk["names"].combine_chunks().flatten())
            weights.append(flatten_to_numpy(chunk["weights"]))
            num_entries += sizes.sum()
        encoded = pa.concat_arrays(
            names or [pa.array([], pa.string() if are_sets else pa.int32())]
        ).dictionary_encode()
        self._names = encoded.dictionary
        self._columns = encoded.indices.to_numpy()
        self._weights = np.concatenate(weights)

    def _cells(self, mentions: Mentions) -> tuple[np.ndarray, np.ndarray]:
        """Return the composite (request, column) key and the weight of each sparse entry of ``mentions``."""
        sizes = self.sizes[mentions.article]
        entry_idx = concat_ranges(self._firsts[mentions.article], sizes)
        return (
            np.repeat(mentions.request * len(self._names), sizes)
            + self._columns[entry_idx],
            self._weights[entry_idx],
        )

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the request and column of each distinct key in first-seen order, and every key's dictionary index."""
        encoded = pa.array(keys).dictionary_encode()
        return (
            *np.divmod(encoded.dictionary.to_numpy(), len(self._names)),
            encoded.indices.to_numpy(),
        )

    def sums(self, mentions: Mentions) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Sum the sparse vectors per request, returning (request, name, total weight) arrays sorted by request."""
        keys, weights = self._cells(mentions)
        request_idx, columns, key_idx = self._slots(keys)
        return request_idx, self._names.take(columns), np.bincount(key_idx, weights)

    def products(
        self, history: Mentions, candidates: Mentions, requests: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dot products of each request's summed history with itself and with each of its candidates."""
        (history_keys, history_weights), (candidate_keys, candidate_weights) = (
            self._cells(history),
            self._cells(candidates),
        )
        request_idx, _, key_idx = self._slots(
            np.concatenate([history_keys, candidate_keys])
        )
        profiles = np.bincount(
            key_idx[: len(history_keys)], history_weights, len(request_idx)
        )
        if self.are_sets:
            profiles = np.minimum(profiles, 1)
        dots = segment_sums(
            profiles[key_idx[len(history_keys) :]] * candidate_weights,
            self.sizes[candidates.article],
        )
        return np.bincount(request_idx, profiles**2, requests).astype(float), dots


Slice = DenseSlice | SparseSlice

# Partial results for one block, keyed by feature kind and listed in slice order.
Parts = dict[str, list[pa.Table]]


def load_slice(kind: str, chunks: Iterable[pa.Table], count: int) -> Slice:
    """Assemble a feature slice for ``count`` articles from its chunks."""
    return (
        DenseSlice(chunks, count)
        if kind == "vector"
        else SparseSlice(chunks, count, are_sets=kind == "entities")
    )


def encode_mentions(id_lists: pa.Array, articles: pa.Table) -> pa.Array:
    """Replace each id in the lists with its article's ``number``, or -1 if the article is unknown."""
    rows, news_ids = explode_list_column(id_lists)
    article_idx = np.append(articles["number"].to_numpy(), -1).astype(np.int32)
    offsets = compute_row_offsets(rows, len(id_lists)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, article_idx[lookup_indices(news_ids, articles["news_id"])]
    )


def mark_known(encoded_lists: pa.ListArray) -> pa.Array:
    """Replace every known article in :func:`encode_mentions` output with 0 so the lists compress well."""
    return pa.ListArray.from_arrays(
        encoded_lists.offsets,
        np.minimum(flatten_to_numpy(encoded_lists), 0).astype(np.int8),
    )


def iter_request_batches(block: pa.Table) -> Iterator[pa.Table]:
    """Split a block's requests into batches whose working set fits in the CPU cache."""
    num_mentions = len(block) + sum(
        len(pc.list_flatten(col)) for col in block.columns if pa.types.is_list(col.type)
    )
    batch_size = max(MENTIONS_PER_BATCH * len(block) // num_mentions, 1)
    return (
        block.slice(start, batch_size) for start in range(0, len(block), batch_size)
    )


def _get_known_mentions(encoded_lists: pa.Array) -> Mentions:
    request_idx, article_idx = explode_list_column(encoded_lists)
    article_idx = article_idx.to_numpy()
    return Mentions(request_idx[article_idx >= 0], article_idx[article_idx >= 0])


def _count_known_mentions(encoded_lists: pa.Array) -> np.ndarray:
    return np.bincount(
        _get_known_mentions(encoded_lists).request, minlength=len(encoded_lists)
    )


def partial_measures(held: Slice, requests: pa.Table) -> pa.Table:
    """Compute a slice's contribution to each profile's squared norm and its dot product with each known candidate."""
    candidates = _get_known_mentions(requests["candidates"])
    sq_norms, dots = held.products(
        _get_known_mentions(requests["history"]), candidates, len(requests)
    )
    if held.are_sets:
        return to_single_row_table(
            squares=sq_norms, dots=dots, sizes=held.sizes[candidates.article]
        )
    return to_single_row_table(
        squares=sq_norms, dots=safe_divide(dots, held.lengths[candidates.article])
    )


def merge_measures(
    requests: pa.Table,
    numbers: pa.Table,
    parts: Parts,
    keys: list[str],
    names: dict[str, str],
    gathered: bool = False,
) -> pa.Table:
    """Merge partial results into one row per candidate: cosine similarity for vectors, Jaccard index for sets.

    ``names`` maps each feature kind to its output column.
    """
    request_idx = _get_known_mentions(numbers["candidates"]).request
    is_known = flatten_to_numpy(numbers["candidates"]) >= 0
    has_profile = _count_known_mentions(numbers["history"])[request_idx] > 0
    scores = {}
    for kind, tables in parts.items():
        sums = {
            name: sum(flatten_to_numpy(table[name]) for table in tables)
            for name in tables[0].column_names
        }
        sq_norms = sums["squares"][request_idx]
        dots = sums["dots"]
        if "sizes" in sums:
            values = np.where(
                sq_norms * sums["sizes"] > 0,
                safe_divide(dots, sq_norms + sums["sizes"] - dots),
                np.nan,
            )
        else:
            values = safe_divide(dots, np.sqrt(sq_norms))
        scores[names[kind]] = np.full(len(is_known), np.nan)
        scores[names[kind]][is_known] = np.where(has_profile, values, np.nan)
    return build_candidate_rows(requests, keys, scores, gathered)


def partial_sums(held: Slice, requests: pa.Table) -> pa.Table:
    """Compute a slice's partial vector sum or set union, as ``sum``, for each row of a single list column."""
    mentions = _get_known_mentions(requests.column(0))
    if not held.are_sets:
        return pa.table(
            {"sum": matrix_to_list_array(held.sums(mentions, len(requests)))}
        )
    request_idx, names, _ = held.sums(mentions)
    return pa.table(
        {
            "sum": pa.ListArray.from_arrays(
                compute_row_offsets(request_idx, len(requests)).astype(np.int32), names
            )
        }
    )


def _mean_vectors(parts: Parts, counts: np.ndarray) -> np.ndarray:
    means = np.hstack([to_matrix(part["sum"]) for part in parts["vector"]])
    means /= np.maximum(counts, 1)[:, None]
    return means


def merge_entity_vectors(
    articles: pa.Table, numbers: pa.Table, parts: Parts
) -> pa.Table:
    """Add the ``known_count`` and mean ``vector`` of each article's ``entities``."""
    counts = _count_known_mentions(numbers["entities"])
    return pa.table(
        {
            **dict(zip(articles.column_names, articles.columns)),
            "entities": articles["entities"].cast(pa.list_(pa.string())),
            "known_count": counts.astype(np.int32),
            "vector": matrix_to_list_array(_mean_vectors(parts, counts)),
        }
    )


def merge_histories(requests: pa.Table, numbers: pa.Table, parts: Parts) -> pa.Table:
    """Return the article ids, per-slice entity sets and mean vector for each user with known articles in their history."""
    counts = _count_known_mentions(numbers["history"])
    user_idx = np.flatnonzero(counts)
    num_slices = len(parts["entities"])
    known_ids = (
        requests["history"]
        .combine_chunks()
        .flatten()
        .filter(flatten_to_numpy(numbers["history"]) >= 0)
    )
    entity_sets = pa.concat_tables(parts["entities"])["sum"].combine_chunks()
    user_sets = entity_sets.take(
        (user_idx[:, None] + len(requests) * np.arange(num_slices)).ravel()
    )
    return pa.table(
        {
            "user_id": requests["user_id"].take(user_idx),
            "history": pa.ListArray.from_arrays(
                np.append(0, counts[user_idx].cumsum()).astype(np.int32), known_ids
            ),
            "entities": pa.ListArray.from_arrays(
                np.arange(len(user_idx) + 1, dtype=np.int32) * num_slices, user_sets
            ),
            "vector": matrix_to_list_array(_mean_vectors(parts, counts)[user_idx]),
        }
    )


def mean_terms(held: SparseSlice, requests: pa.Table) -> pa.Table:
    """Return one row per user and ``bucket`` in the slice, with its mean ``weight`` over known history articles."""
    user_idx, buckets, sums = held.sums(_get_known_mentions(requests["history"]))
    means = sums / _count_known_mentions(requests["history"])[user_idx]
    return pa.table(
        {
            "user_id": requests["user_id"].take(user_idx),
            "bucket": buckets,
            "weight": means,
        }
    )
