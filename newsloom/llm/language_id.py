"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its common words. A text is compressed with every dictionary
and assigned the language with the smallest output, unless the margin over the second best is too small. Compressed
sizes are summed over consecutive 4 KiB chunks of the whole text, so the prediction isn't biased toward its start.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from newsloom.functions.common import typed_literal, hash_bucket
from newsloom.llm.columns import pack_row, unpack_row, sanitize_text
from newsloom.llm.kernels.compression import (
    PREDICTION_TYPE,
    UNDETERMINED,
    predict_languages,
    extract_words,
)
from newsloom.runtime import collect_settings

MAX_LANGUAGES = 1000
_MAX_WORD_BYTES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries and the zstandard compression level."""

    dictionaries: Mapping[str, bytes]
    level: int = 5


def _sample_per_language(
    labelled: DataFrame, doc_counts: Mapping[str, int], max_documents: int
) -> DataFrame:
    """Sample at most ``max_documents`` per language, downsampling large languages before the shuffle."""
    bucket_counts = typed_literal(
        {
            lang: max(count // (2 * max_documents), 1)
            for lang, count in doc_counts.items()
        },
        "map<string, long>",
    )
    downsampled = labelled.filter(
        hash_bucket(bucket_counts[col("lang")], "doc_id", "text") == 0
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.hash("doc_id", "text"), "text")
    )
    return downsampled.withColumn("place", row_number).filter(
        col("place") <= max_documents
    )


def fit_language_model(
    docs: DataFrame, sample_documents: int = 1000, dictionary_bytes: int = 2**17
) -> LanguageModel:
    """Fit a model on ``doc_id``, ``text`` and ``lang``, using at most ``sample_documents`` rows per language.

    Rows with a language label and at least one letter are sampled by hash. Each dictionary holds the words with the
    highest document frequency, with the most frequent last, where back-references are cheapest. Words at least twice
    as frequent in another language are treated as quotations or boilerplate and excluded.
    """

    @arrow_udf("array<string>")
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            (list(set(extract_words(text.as_py()))) for text in texts),
            pa.list_(pa.string()),
        )

    labelled = docs.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        collect_settings(labelled.groupBy("lang").count(), "languages", MAX_LANGUAGES)
    )
    sample_sizes = typed_literal(
        {lang: min(count, sample_documents) for lang, count in doc_counts.items()},
        "map<string, long>",
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("share"), xxhash64("word")
    )
    dictionary_df = (
        _sample_per_language(labelled, doc_counts, sample_documents)
        .select(
            "lang", explode(extract_distinct_words(sanitize_text("text"))).alias("word")
        )
        .filter(octet_length("word") <= _MAX_WORD_BYTES)
        .groupBy("lang", "word")
        .agg((F.count("*") / sample_sizes[col("lang")]).alias("share"))
        .withColumn("top_share", F.max("share").over(Window.partitionBy("word")))
        .filter("2 * share > top_share")
        .withColumn("bytes", F.sum(octet_length("word") + 1).over(frequency_window))
        .filter(col("bytes") <= dictionary_bytes)
        .groupBy("lang")
        .agg(
            array_join(
                sort_array(collect_list(struct("bytes", "word")), asc=False)["word"],
                " ",
            )
        )
    )
    dictionaries = dict(dictionary_df.collect())
    return LanguageModel(
        {lang: dictionaries.get(lang, "").encode() for lang in sorted(doc_counts)}
    )


def with_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.005, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, computed from the full text and no other column.

    The score is the fraction of bytes the best dictionary saves over the second best, or 1 if there is only one.
    Texts scoring below ``min_margin``, such as evenly mixed languages or junk, are rejected but keep their predicted
    language. Ties are broken by language name. Null texts and texts without letters are labelled ``und``, scored 0
    and rejected, as are all texts if the model has no languages.
    """
    dictionaries = dict(model.dictionaries)
    level = model.level

    @arrow_udf(PREDICTION_TYPE)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return predict_languages(dictionaries, level, batches)

    # Mark the UDF as nondeterministic so that filtering on its result doesn't compress the texts twice.
    predictions = pack_row(
        docs, prediction=predict.asNondeterministic()(sanitize_text(text))
    ).select("row", "prediction.*")
    is_rejected = (col("score") < min_margin) | (col("lang_pred") == UNDETERMINED)
    return unpack_row(
        predictions.withColumn("rejected", is_rejected),
        "lang_pred",
        "score",
        "rejected",
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.005
) -> DataFrame:
    """Drop the rows rejected by :func:`with_language`, leaving the input columns unchanged."""
    predictions = with_language(pack_row(docs, text=col("text")), model, min_margin)
    return unpack_row(predictions.filter(~col("rejected")))
