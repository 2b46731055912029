"""Kernels for building the history profiles of one block of requests and scoring candidates against them."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.operators.kernels.arrays import (
    matrix_to_list_array,
    to_matrix,
    locate_sparse_rows,
    explode_list_column,
    lookup_indices,
    compute_row_offsets,
    segment_sums,
    to_coo,
)

REQUESTS_PER_BATCH = 32


class Mentions(NamedTuple):
    """Exploded histories or candidate lists as (request, article) row indices, sorted by request."""

    request: np.ndarray
    article: np.ndarray


class _Lookup(NamedTuple):
    """The number of sparse entries per mention, and each entry's weight in its article and in the request's profile."""

    sizes: np.ndarray
    own: np.ndarray
    profile: np.ndarray


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(numerator.shape), where=denominator > 0
    )


def _build_profile_lookup(
    articles: pa.Table, terms: str, weights: str | None
) -> Callable:
    """Build a function that sums each history's sparse vectors and looks up history and candidate entries in the sum."""
    rows, term_ids, values = to_coo(articles, terms, weights)
    vocabulary = pc.unique(term_ids)
    offsets = compute_row_offsets(rows, len(articles))
    columns = lookup_indices(term_ids, vocabulary)
    profiles = np.zeros(REQUESTS_PER_BATCH * len(vocabulary))

    def gather_entries(mentions: Mentions) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, entry_idx = locate_sparse_rows(offsets, mentions.article)
        return (
            sizes,
            values[entry_idx],
            np.repeat(mentions.request * len(vocabulary), sizes) + columns[entry_idx],
        )

    def lookup_weights(history: Mentions, candidates: Mentions) -> list[_Lookup]:
        entries = gather_entries(history), gather_entries(candidates)
        _, history_values, history_idx = entries[0]
        np.add.at(profiles, history_idx, history_values)
        lookups = [
            _Lookup(sizes, article_weights, profiles[idx])
            for sizes, article_weights, idx in entries
        ]
        profiles[history_idx] = 0
        return lookups

    return lookup_weights


def get_weights_column(kind: str) -> str | None:
    """Return the weights column name for a terms column, e.g. ``weights_2`` for ``terms_2``."""
    return kind.replace("terms", "weights") if kind.startswith("terms") else None


def text_cosine(
    articles: pa.Table, terms: str = "terms"
) -> Callable[[Mentions, Mentions], np.ndarray]:
    """Build a scorer for the cosine similarity between a candidate's text vector and the history's mean vector."""
    lookup_weights = _build_profile_lookup(articles, terms, get_weights_column(terms))

    def score(history_mentions: Mentions, candidate_mentions: Mentions) -> np.ndarray:
        history, candidates = lookup_weights(history_mentions, candidate_mentions)
        profile_sq_norms = np.bincount(
            history_mentions.request,
            segment_sums(history.own * history.profile, history.sizes),
        )
        sq_norm_products = profile_sq_norms[candidate_mentions.request] * segment_sums(
            candidates.own**2, candidates.sizes
        )
        return safe_divide(
            segment_sums(candidates.own * candidates.profile, candidates.sizes),
            np.sqrt(sq_norm_products),
        )

    return score


def entity_overlap(articles: pa.Table) -> Callable[[Mentions, Mentions], np.ndarray]:
    """Build a scorer for the Jaccard index of the candidate and history entity sets (NaN if either is empty)."""
    lookup_weights = _build_profile_lookup(articles, "entities", None)

    def score(history_mentions: Mentions, candidate_mentions: Mentions) -> np.ndarray:
        history, candidates = lookup_weights(history_mentions, candidate_mentions)
        # Count distinct entities: one that occurs n times in a history contributes 1/n per occurrence.
        num_distinct = np.bincount(
            history_mentions.request, segment_sums(1 / history.profile, history.sizes)
        ).round()[candidate_mentions.request]
        num_shared = segment_sums(candidates.profile > 0, candidates.sizes)
        return np.where(
            num_distinct * candidates.sizes > 0,
            safe_divide(num_shared, num_distinct + candidates.sizes - num_shared),
            np.nan,
        )

    return score


def entity_cosine(articles: pa.Table) -> Callable[[Mentions, Mentions], np.ndarray]:
    """Build a scorer for the cosine similarity between a candidate's entity vector and the history's mean vector."""
    vectors = to_matrix(articles["vector"])
    norms = np.linalg.norm(vectors, axis=1)

    def score(history: Mentions, candidates: Mentions) -> np.ndarray:
        request_idx, starts = np.unique(history.request, return_index=True)
        profiles = np.add.reduceat(vectors[history.article], starts)
        profile_idx = np.searchsorted(request_idx, candidates.request)
        dots = np.einsum("ij,ij->i", profiles[profile_idx], vectors[candidates.article])
        return safe_divide(
            dots,
            np.linalg.norm(profiles, axis=1)[profile_idx] * norms[candidates.article],
        )

    return score


def _get_known_history(requests: pa.Table, articles: pa.Table) -> Mentions:
    request_idx, news_ids = explode_list_column(requests["history"])
    article_idx = lookup_indices(news_ids, articles["news_id"])
    return Mentions(request_idx[article_idx >= 0], article_idx[article_idx >= 0])


def measure_candidates(
    requests: pa.Table,
    articles: pa.Table,
    keys: list[str],
    measures: list[Callable],
    gathered: bool = False,
) -> pa.Table:
    """Return one row per candidate and one column per measure, null if the article or the entire history is unknown."""
    history_requests, history_articles = _get_known_history(requests, articles)
    candidate_requests, candidate_ids = explode_list_column(requests["candidates"])
    candidate_articles = lookup_indices(candidate_ids, articles["news_id"])
    valid_idx = np.flatnonzero(
        (candidate_articles >= 0) & np.isin(candidate_requests, history_requests)
    )
    valid_requests = candidate_requests[valid_idx]

    scorers = [measure(articles) for measure in measures]
    scores = np.full((len(measures), len(candidate_articles)), np.nan)
    for start in range(0, len(requests), REQUESTS_PER_BATCH):
        bounds = [start, start + REQUESTS_PER_BATCH]
        history_span = slice(*np.searchsorted(history_requests, bounds))
        batch_idx = valid_idx[slice(*np.searchsorted(valid_requests, bounds))]
        if len(batch_idx):
            mentions = Mentions(
                history_requests[history_span] - start, history_articles[history_span]
            ), Mentions(
                candidate_requests[batch_idx] - start, candidate_articles[batch_idx]
            )
            scores[:, batch_idx] = [scorer(*mentions) for scorer in scorers]
    return build_candidate_rows(
        requests,
        keys,
        {measure.__name__: row for measure, row in zip(measures, scores)},
        gathered,
    )


def build_candidate_rows(
    requests: pa.Table,
    keys: list[str],
    scores: dict[str, np.ndarray],
    gathered: bool = False,
) -> pa.Table:
    """Build one row per candidate with its position and one column per ``scores`` array, converting NaN to null.

    If ``gathered`` is set, return one row per request with its candidates nested in the ``scored`` list column.
    """
    request_idx, candidate_ids = explode_list_column(requests["candidates"])
    offsets = compute_row_offsets(request_idx, len(requests))
    fields = {
        "pos": (np.arange(len(request_idx)) - offsets[request_idx] + 1).astype(
            np.int32
        ),
        "news_id": candidate_ids,
        **{name: pa.array(values, from_pandas=True) for name, values in scores.items()},
    }
    if not gathered:
        return pa.table({key: requests[key].take(request_idx) for key in keys} | fields)
    candidates = pa.StructArray.from_arrays(
        [col.combine_chunks() for col in pa.table(fields).columns], list(fields)
    )
    scored = pa.ListArray.from_arrays(offsets.astype(np.int32), candidates)
    return pa.table({key: requests[key] for key in keys} | {"scored": scored})


def summarize_histories(requests: pa.Table, articles: pa.Table) -> pa.Table:
    """Return the article ids, entity sets and mean vector for each user with known articles in their history."""
    request_idx, article_idx = _get_known_history(requests, articles)
    user_idx, starts, counts = np.unique(
        request_idx, return_index=True, return_counts=True
    )
    offsets = np.append(starts, len(article_idx)).astype(np.int32)
    vectors = to_matrix(articles["vector"])
    sums = np.zeros((len(user_idx), vectors.shape[1]))
    for start in range(0, len(user_idx), REQUESTS_PER_BATCH):
        stop = min(start + REQUESTS_PER_BATCH, len(user_idx))
        sums[start:stop] = segment_sums(
            vectors[article_idx[offsets[start] : offsets[stop]]], counts[start:stop]
        )
    return pa.table(
        {
            "user_id": requests["user_id"].take(user_idx),
            "history": pa.ListArray.from_arrays(
                offsets, articles["news_id"].combine_chunks().take(article_idx)
            ),
            "entities": pa.ListArray.from_arrays(
                offsets, articles["entities"].combine_chunks().take(article_idx)
            ),
            "vector": matrix_to_list_array(sums / counts[:, None]),
        }
    )
