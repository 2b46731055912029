"""TF-IDF over an explicit vocabulary of unigrams and bigrams."""

from collections.abc import Sequence

from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    log,
    posexplode_outer,
    row_number,
    sort_array,
    sqrt,
    struct,
)

from newsloom.functions.text import article_text, append_bigrams, remove_stop_words
from newsloom.operators.hashed_text import MIN_DOCUMENTS
from newsloom.runtime import broadcast_if_small

MAX_TERMS = 5000


def extract_article_terms(articles: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Extract each article's ``terms``, keeping duplicates: lowercase words of two or more characters, plus bigrams."""
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}_]{2,}", gaps=False
    )
    tokenized = tokenizer.transform(
        articles.select("news_id", article_text().alias("text"))
    )
    return tokenized.select(
        "news_id",
        append_bigrams(remove_stop_words(col("words"), stop_words)).alias("terms"),
    )


def fit_vocabulary(terms: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Return the most frequent terms that meet the minimum document frequency, with their smoothed ``idf``."""
    # Sorting an article's terms makes duplicates adjacent. Only the first of each run counts towards document
    # frequency, so a single aggregation yields both counts.
    occurrences = terms.select(sort_array("terms").alias("terms")).select(
        "terms", posexplode_outer("terms")
    )
    is_first_occurrence = ~col("col").eqNullSafe(get("terms", col("pos") - 1))
    counts = occurrences.groupBy(col("col").alias("term")).agg(
        count("*").alias("occurrences"), count_if(is_first_occurrence).alias("df")
    )
    top_terms = (
        counts.filter(col("df") >= MIN_DOCUMENTS)
        .orderBy(desc("occurrences"), "term")
        .limit(max_terms)
    )
    num_articles = terms.groupBy().count().scalar()
    return top_terms.select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "occurrences",
        "df",
        (log((1 + num_articles) / (1 + col("df"))) + 1).alias("idf"),
    )


def compute_term_weights(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one TF-IDF weight per article and vocabulary term it contains, L2-normalized per article."""
    term_lookup = broadcast_if_small(vocabulary)
    occurrences = terms.select("news_id", explode_outer("terms").alias("term")).join(
        term_lookup, "term"
    )
    # The only shuffle carries each article as one array of term indices; the term strings are joined back afterwards.
    term_indices = occurrences.groupBy("news_id").agg(
        collect_list("term_index").alias("numbers")
    )
    grouped = term_indices.select(
        "news_id", explode("numbers").alias("term_index")
    ).groupBy("news_id", "term_index")
    counts = grouped.agg(count("*").cast("int").alias("tf")).join(
        term_lookup, "term_index"
    )
    tfidf = col("tf") * col("idf")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("news_id")))
    return counts.select(
        "news_id", "term", "term_index", "tf", (tfidf / l2_norm).alias("weight")
    )


def build_vocabulary_vectors(term_weights: DataFrame, articles: DataFrame) -> DataFrame:
    """Collect term weights into one sparse vector per article; articles with no vocabulary terms get an empty vector."""
    vectors = term_weights.groupBy("news_id").agg(
        sort_array(collect_list(struct("term_index", "weight"))).alias("cells")
    )
    return articles.join(vectors, "news_id", "left").select(
        "news_id",
        coalesce("cells.term_index", array()).alias("terms"),
        coalesce("cells.weight", array()).alias("weights"),
    )
