"""Ranking metrics for a single list, given as an array of relevance values in rank order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, lit, log2, sort_array, transform

from newsloom.functions.common import ratio_or_zero
from newsloom.functions.vectors import array_sum

CUTOFFS = (5, 10)


def dcg_at(relevances: Column, k: Column | int) -> Column:
    """Compute discounted cumulative gain: the sum of relevance / log2(rank + 1) over the top ``k`` items."""
    return array_sum(
        transform(
            F.slice(relevances, 1, k), lambda relevance, i: relevance / log2(i + 2)
        )
    )


def ndcg_at(relevances: Column, k: Column | int) -> Column:
    """Compute NDCG@k: DCG divided by the DCG of the same list in ideal order."""
    return ratio_or_zero(
        dcg_at(relevances, k), dcg_at(sort_array(relevances, asc=False), k)
    )


def reciprocal_rank(relevances: Column) -> Column:
    """Compute 1 / rank of the first relevant item, or 0 if there is none."""
    return ratio_or_zero(
        lit(1), array_position(transform(relevances, lambda value: value > 0), True)
    )


def precision_at(relevances: Column, k: Column | int) -> Column:
    """Compute precision@k. The denominator is ``k`` even if the list is shorter."""
    return ratio_or_zero(array_sum(F.slice(relevances, 1, k)), lit(k))


def recall_at(relevances: Column, relevant_count: Column, k: Column | int) -> Column:
    """Compute recall@k: the fraction of all relevant items that appear in the top ``k``."""
    return ratio_or_zero(array_sum(F.slice(relevances, 1, k)), relevant_count)


def ranking_metrics(
    relevances: Column, relevant_count: Column, cutoffs: Sequence[int] = CUTOFFS
) -> dict[str, Column]:
    """Return all ranking metrics keyed by name, in report column order."""
    return {
        **{f"ndcg_{k}": ndcg_at(relevances, k) for k in cutoffs},
        "mrr": reciprocal_rank(relevances),
        **{f"precision_{k}": precision_at(relevances, k) for k in cutoffs},
        **{f"recall_{k}": recall_at(relevances, relevant_count, k) for k in cutoffs},
    }
