"""Jobs that apply each operator to ``documents.parquet`` or ``embeddings.parquet`` and return a per-row report."""

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
)

from newsloom.llm import bpe, token_counts
from newsloom.llm.embedding_dedup import group_near_duplicate_vectors
from newsloom.llm.language_id import fit_language_model, with_language
from newsloom.llm.licenses import with_licenses
from newsloom.llm.mixing import MixSettings, mix_sources
from newsloom.llm.sharding import shuffle_into_shards
from newsloom.llm.simhash import group_near_duplicates
from newsloom.llm.spotsigs import group_similar_documents
from newsloom.llm.token_store import write_token_store
from newsloom.runtime import get_shared_dir, ensure_parallelism

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TRAINING_MIX = MixSettings(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _encode_utf8(text_col: str) -> Column:
    return coalesce(text_col, lit("")).cast("binary")


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's byte and token counts, whether it exceeds ``limit`` tokens and how many characters fit."""
    vocabulary = bpe.load_vocabulary(WORD_TOKENIZER, tokenizer_dir)
    counts = token_counts.with_prefix_counts(
        ensure_parallelism(documents(spark, data_dir)), vocabulary
    )
    return counts.select(
        "doc_id",
        octet_length(_encode_utf8("text")).cast("long").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > limit).alias("over_limit"),
        token_counts.max_prefix_length(limit).alias("chars_within_limit"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(WORD_TOKENIZER, tokenizer_dir)
    return bpe.with_round_trip(
        ensure_parallelism(documents(spark, data_dir)), vocabulary
    ).select("doc_id", *bpe.digest_columns())


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and report each one's location, length and checksum.

    Without ``output_dir``, this is a trial run and the store is left in the shared scratch directory.
    """
    vocabulary = bpe.load_vocabulary(BYTE_TOKENIZER, tokenizer_dir)
    store_dir = (
        f"{output_dir}/tokens"
        if output_dir
        else f"{get_shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    )
    return write_token_store(
        documents(spark, data_dir), store_dir, vocabulary, end_id=0
    ).verify()


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row counts and return the manifest.

    The manifest lists each document's position, size and checksum. Sizes include 8 bytes for the id. Changing the
    shard count reassigns all rows, so ``grown_shard`` is null.
    """
    return shuffle_into_shards(
        documents(spark, data_dir), shards, seed, stored=True
    ).select(
        "doc_id",
        (octet_length(_encode_utf8("text")).cast("long") + 8).alias("size"),
        crc32(_encode_utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, including repeats, and to which shards."""
    mixed = mix_sources(
        documents(spark, data_dir),
        replace(TRAINING_MIX, whole_documents=False),
        keep_unused=True,
    )
    doc_window = Window.partitionBy("doc_id", "source", "source_offset", "size")
    sampled_words = F.sum("taken").over(doc_window)
    shards = sort_array(collect_list("shard").over(doc_window))
    doc_totals = mixed.withColumns({"taken": sampled_words, "shards": shards}).filter(
        "epoch = 0"
    )
    return doc_totals.select(
        "doc_id", "size", "source_size", "target", "taken", "shards"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(ensure_parallelism(documents(spark, data_dir)))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def spot_signature_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's spot signature count and the lowest id in its component of similar documents."""
    return group_similar_documents(
        ensure_parallelism(documents(spark, data_dir)), threshold
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, the lowest id in its group, and whether to keep it."""
    return group_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the highest containment score of any license notice."""
    return with_licenses(documents(spark, data_dir)).select(
        "doc_id",
        (size("licenses") > 0).alias("has_license"),
        col("licenses.license").alias("licenses"),
        array_max("licenses.containment").alias("containment"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )
    docs = documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = with_language(ensure_parallelism(docs), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
