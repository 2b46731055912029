"""Related article search by knowledge-aware score, using the entities each article mentions as cells."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from newsloom.functions.entities import COSINE_WEIGHT, OVERLAP_WEIGHT
from newsloom.functions.vectors import l2_normalize
from newsloom.operators.kernels.matches import knowledge_scores
from newsloom.operators.knowledge import with_shared_entity_count
from newsloom.operators.ordering import TOP_K
from newsloom.operators.search.copies import collapse_copies, neighbour_lists
from newsloom.operators.search.tiles import (
    as_queries,
    make_matrix_matcher,
    search_cells,
    shared_cells,
)

# Articles with a frequent entity are replicated to every tile in their row and column of that entity's grid, so tiles
# are as large as a task can comfortably hold.
_TILE_SCALE = 8


def find_related_articles(features: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each article's exact top ``k`` among those sharing an entity with it, regardless of entity frequency."""
    columns = {"entities": col("entities"), "vector": l2_normalize("vector")}
    deduplicated, members = collapse_copies(
        features.filter(size("entities") > 0), columns, keep=k + 1
    )
    cells = shared_cells(
        "entities", deduplicated.agg(F.sum(size("entities"))).first()[0] or 0
    )
    scorer = partial(
        knowledge_scores, cosine_share=COSINE_WEIGHT, overlap_share=OVERLAP_WEIGHT
    )
    hits = search_cells(
        as_queries(deduplicated, k + 1),
        cells,
        cells,
        make_matrix_matcher(scorer),
        _TILE_SCALE,
    )
    return with_shared_entity_count(neighbour_lists(hits, members, k), features)
