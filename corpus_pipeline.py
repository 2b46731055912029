"""Convert raw documents to token ids: language filtering, near-deduplication, source mixing and tokenization.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage consumes the previous stage's full output.
All stages except the last preserve the input columns, whatever their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm import bpe
from newsloom.llm.jobs import TRAINING_MIX, WORD_TOKENIZER, documents
from newsloom.llm.language_id import drop_unidentified, fit_language_model
from newsloom.llm.mixing import mixed_documents
from newsloom.llm.simhash import drop_near_duplicates
from newsloom.runtime import materialize_as_parquet
from newsloom.session import session_builder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on documents with a ``lang`` label and drop documents it cannot identify.

    Null texts and texts without letters are dropped. If no document has a ``lang``, all rows are dropped. Nulls in
    other columns have no effect, and duplicate rows are preserved.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the lowest id (nulls last) per near-duplicate group.

    Identical rows count as duplicates, as do all null and blank texts.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample whole documents to match the training mix, emitting each zero, one or two times.

    Texts without words are dropped. A null source is treated as its own source, and duplicate rows are treated as
    separate documents.
    """
    return mixed_documents(docs, TRAINING_MIX)


def encode_to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and token ``ids`` per row, with digests of the ids and decoded text.

    Null or blank text produces no ids. Duplicate rows are preserved.
    """
    encoded = bpe.with_round_trip(docs, bpe.load_vocabulary(WORD_TOKENIZER))
    return encoded.select("doc_id", *bpe.digest_columns(), "lang", "source", "ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("mix_sources", mix_to_target_weights),
    ("bpe_encode_decode", encode_to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn a corpus into token ids.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
