"""Id indexing and train/test splitting of interactions for the factor model."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, octet_length, when

from newsloom.functions.common import hash_bucket
from newsloom.operators.ordering import with_row_number
from newsloom.runtime import broadcast_if_small, run_in_parallel, materialize_as_parquet

TRAIN_FRACTION = 0.8
SEED = 42
_SPLIT_BUCKETS = 1_000_000_000


@dataclass(frozen=True)
class IdMap:
    """A mapping from one ``kind`` of id, "user" or "news", to consecutive zero-based indexes, most frequent first.

    ``table`` has the columns ``<kind>_id``, ``<kind>_idx`` and ``interactions``. ``size`` is its row count and
    ``id_bytes`` is the total size of its ids in bytes.
    """

    kind: str
    table: DataFrame
    size: int
    id_bytes: int

    @property
    def id_column(self) -> str:
        """The name of the original id column."""
        return f"{self.kind}_id"

    @property
    def index_column(self) -> str:
        """The name of the index column."""
        return f"{self.kind}_idx"

    def for_join(self) -> DataFrame:
        """Return the id-to-index lookup table, with a broadcast hint if it is small enough."""
        lookup = self.table.select(self.id_column, self.index_column)
        return broadcast_if_small(lookup, 64 * self.size + self.id_bytes)


def _build_id_map(rows: DataFrame, kind: str, interactions: Column) -> IdMap:
    counts = rows.groupBy(f"{kind}_id").agg(interactions.alias("interactions"))
    table = with_row_number(counts, [desc("interactions"), f"{kind}_id"], f"{kind}_idx")
    stats = table.agg(count("*"), F.sum(octet_length(f"{kind}_id")))
    return IdMap(kind, table, *(value or 0 for value in stats.first()))


def build_id_maps(rows: DataFrame, weight: str | None = None) -> list[IdMap]:
    """Build the user and article id maps, breaking frequency ties by ascending id.

    Each row counts as one interaction, unless ``weight`` names a column of interaction counts.
    """
    interactions = F.sum(weight) if weight else count("*")
    jobs = (
        partial(_build_id_map, rows, kind, interactions) for kind in ("user", "news")
    )
    return run_in_parallel(rows.sparkSession, *jobs)


def with_indexes(rows: DataFrame, users: IdMap, articles: IdMap) -> DataFrame:
    """Add ``user_idx`` and ``news_idx``."""
    return rows.join(users.for_join(), "user_id").join(articles.for_join(), "news_id")


def split_interactions(
    interactions: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add the ``rating`` and ``split_name`` ("train" or "test") columns.

    The split is assigned by hashing each interaction's impression id and position. Unlike random sampling, this is
    deterministic across partitionings and task retries, so test rows cannot leak into the training set.
    """
    bucket = hash_bucket(_SPLIT_BUCKETS, lit(seed), "impression_id", "pos")
    split_name = when(bucket < round(train_share * _SPLIT_BUCKETS), "train").otherwise(
        "test"
    )
    return interactions.withColumns(
        {"rating": col("label").cast("float"), "split_name": split_name}
    )


@dataclass(frozen=True)
class Ratings:
    """The materialised ``cells`` of the rating matrix and their id maps.

    A cell aggregates the interactions for one ``user_idx``, ``news_idx`` and split (``train``) into their count ``n``
    and total ``clicks``. Ratings are binary, so the aggregation is lossless.
    """

    cells: DataFrame
    users: IdMap
    articles: IdMap


def prepare_ratings(split_df: DataFrame) -> Ratings:
    """Aggregate split interactions in one pass and index their ids, including those in the test set."""
    grouped = split_df.groupBy(
        "user_id", "news_id", (col("split_name") == "train").alias("train")
    )
    cells = materialize_as_parquet(
        grouped.agg(count("*").alias("n"), F.sum("label").alias("clicks"))
    )
    users, articles = build_id_maps(cells, weight="n")
    indexed = with_indexes(cells, users, articles).select(
        "user_idx", "news_idx", "train", "n", "clicks"
    )
    return Ratings(materialize_as_parquet(indexed), users, articles)
