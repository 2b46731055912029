"""The hashed TF-IDF model.

Text vectors are sparse, stored as the parallel arrays ``terms`` (bucket indices), ``counts`` and ``weights``.
Every article has a row, with empty arrays if it has no tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import IDF, HashingTF, IDFModel, RegexTokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    regexp_replace,
    size,
    try_divide,
    unwrap_udt,
)

from newsloom.functions.text import article_text, remove_stop_words
from newsloom.runtime import materialize

BUCKETS = 5000
MIN_DOCUMENTS = 2


def tokenize(articles: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Split each article into lower-case ``tokens``, removing URLs and stop words.

    Every character other than a-z and 0-9 is a delimiter, so punctuation produces empty tokens,
    which the model counts like any other token. Trailing empty tokens are dropped.
    """
    texts = articles.select(
        "news_id", regexp_replace(article_text(), r"(?i)http\S+", "").alias("text")
    )
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="pieces", pattern="[^a-z0-9]", minTokenLength=0
    )
    return tokenizer.transform(texts).select(
        "news_id", remove_stop_words(col("pieces"), stop_words).alias("tokens")
    )


def _count_tokens(tokens: DataFrame, buckets: int) -> DataFrame:
    return (
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets)
        .transform(tokens)
        .drop("tokens")
    )


def _apply_idf(term_counts: DataFrame, idf: IDFModel) -> DataFrame:
    sparse = idf.transform(term_counts).select(
        "news_id", *(unwrap_udt(name).alias(name) for name in ("tf", "tfidf"))
    )
    return sparse.select(
        "news_id",
        col("tf.indices").alias("terms"),
        col("tf.values").cast("array<int>").alias("counts"),
        col("tfidf.values").alias("weights"),
    )


@dataclass(frozen=True)
class TextModel:
    """A fitted TF-IDF model that maps new articles into the same feature space as the training corpus."""

    stop_words: Sequence[str]
    buckets: int
    idf: IDFModel

    def transform(self, articles: DataFrame) -> DataFrame:
        """Compute text vectors for ``articles``. Each vector depends only on that article's text."""
        return _apply_idf(
            _count_tokens(tokenize(articles, self.stop_words), self.buckets), self.idf
        )


def fit_text_model(
    articles: DataFrame, stop_words: Sequence[str], buckets: int = BUCKETS
) -> tuple[TextModel, DataFrame]:
    """Fit a model to ``articles`` and return it with their text vectors, reading the text only once."""
    term_counts = materialize(_count_tokens(tokenize(articles, stop_words), buckets))
    corpus = term_counts
    if term_counts.isEmpty():
        # IDF cannot be fitted to an empty corpus; a single empty document gives every bucket a weight of 0.
        corpus = articles.sparkSession.createDataFrame(
            [(Vectors.sparse(buckets, {}),)], ["tf"]
        )
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=MIN_DOCUMENTS).fit(corpus)
    return TextModel(stop_words, buckets, idf), _apply_idf(term_counts, idf)


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode text vectors into one row per article and non-empty bucket."""
    exploded = vectors.select(
        "news_id", inline(arrays_zip("terms", "counts", "weights"))
    )
    return exploded.toDF("news_id", "bucket", "tf", "weight")


def matrix_statistics(vectors: DataFrame, buckets: int) -> DataFrame:
    """Return one row with the size and sparsity of the article-by-bucket matrix."""
    num_nonzero = size(array_remove("weights", 0.0))
    stats = vectors.agg(
        count("*").alias("articles"),
        lit(buckets).alias("buckets"),
        coalesce(F.sum(size("weights")), lit(0)).alias("stored_cells"),
        coalesce(F.sum(num_nonzero), lit(0)).alias("nonzero_cells"),
        count_if(num_nonzero == 0).alias("zero_vectors"),
    )
    return stats.withColumn(
        "sparsity", 1 - try_divide("stored_cells", col("articles") * buckets)
    )


def bucket_usage(vectors: DataFrame, buckets: int) -> DataFrame:
    """Return one row with the number of non-empty buckets and stored cells."""
    per_bucket = (
        vectors.select(explode("terms").alias("bucket")).groupBy("bucket").count()
    )
    return per_bucket.agg(
        lit(buckets).alias("buckets"),
        count("*").cast("int").alias("used_buckets"),
        coalesce(F.sum("count"), lit(0)).alias("stored_cells"),
    )


def validate_one_vector_per_article(vectors: DataFrame, articles: DataFrame) -> None:
    """Raise ``ValueError`` unless every article has exactly one vector and every vector has a matching article."""
    article_ids = articles.select("news_id", lit(True).alias("listed")).distinct()
    joined = vectors.groupBy("news_id").count().join(article_ids, "news_id", "full")
    mismatch = joined.filter(isnull("listed") | ~col("count").eqNullSafe(1)).first()
    if mismatch:
        raise ValueError(
            f"The text vectors don't match the catalogue, for example at {mismatch.news_id!r}."
        )
