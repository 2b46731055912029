"""Tokenizer and DataFrame fixtures for the corpus operator tests."""

import os
import random
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from newsloom.llm import skew
from newsloom.llm.bpe import load_vocabulary
from newsloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, documents
from newsloom.llm.kernels.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    row key range start count cuts place partition Shard slot size taken epoch target quota node salt identity content
    signatures fingerprint component_id candidates licenses prediction score rejected ids prefix_tokens file a.b
""".split()


class Tokenizers(NamedTuple):
    """One tokenizer file, loaded both as the operators' vocabulary and with the ``tokenizers`` library."""

    vocabulary: Vocabulary
    library: Tokenizer

    def ids(self, text: str | None) -> list[int]:
        return self.library.encode(text or "", add_special_tokens=False).ids


def _load_tokenizers(name: str) -> Tokenizers:
    return Tokenizers(
        load_vocabulary(name),
        Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name))),
    )


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizers:
    return _load_tokenizers(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizers:
    return _load_tokenizers(BYTE_TOKENIZER)


@pytest.fixture(params=["word_tokenizer", "byte_tokenizer"])
def tokenizer(request: pytest.FixtureRequest) -> Tokenizers:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tricky_texts() -> list[str]:
    """Generate synthetic strings that exercise tokenizer edge cases."""
    fragments = [
        *"a b the A aaaa ' 're 's 'll <|endoftext|> <|startoftext|> <| 1 23 . !! $ é İ Σ ß ſ 日本 😀 가".split(),
        *(
            " ",
            "  ",
            "\n",
            "\n\n",
            "\t",
            "\r\n",
            " ",
            "　",
            "​",
            "\x00",
            "\x1c",
            "\x85",
        ),
        *("é", "̖", "́", "≠", "ᄀ", "ᅡ", "ᆨ", "K"),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    # Devanagari, Bengali, Tamil, Thai and Tibetan letters and combining marks; normalization composes or reorders some.
    script_fragments = [
        *"\u0928\u0915\u093c\u093e\u093f\u094d\u0902\u0995\u09c7\u09be\u09cb\u0b92\u0bd7",
        " ",
        ".",
        "'s",
    ]
    script_fragments += "\u0e01\u0e31\u0e38\u0e48\u0e33\u0f40\u0f73\u0f71\ufe0f\u20dd"
    texts += [
        "".join(rng.choices(script_fragments, k=rng.randint(1, 30))) for _ in range(200)
    ]
    return [*texts, "a" * 700, "ab" * 400, "!" * 333, "e" + "̖" * 60 + "́x"]


@pytest.fixture(scope="session")
def long_texts(spark: SparkSession, sample_dir: str) -> dict[str, str]:
    """Generate a million characters of synthetic text per language from random words in the sample documents."""
    docs = (
        documents(spark, sample_dir)
        .dropna(subset=["text", "lang"])
        .orderBy("doc_id")
        .toPandas()
    )
    text_by_language = docs.groupby("lang").text.agg(" ".join)
    rng = random.Random(1)
    return {
        language: " ".join(rng.choices(text.split(), k=300_000))[: 10**6]
        for language, text in text_by_language.items()
    }


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return the edge-case documents, with extra columns that each contain their own name."""
    return table(spark, EDGE_CASE_ROWS).select(
        "*", *(lit(name).alias(name) for name in CLASHING_NAMES)
    )


@pytest.fixture
def crowded_docs(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> DataFrame:
    """Return a skewed corpus of 900 ten-word documents in which every third row is a duplicate with ID 0."""
    monkeypatch.setattr(skew, "CROWD_ROWS", 50)
    doc_ids = [i if i % 3 else 0 for i in range(900)]
    return table(
        spark, [(doc_id, generate_text(doc_id, 10), "en", None) for doc_id in doc_ids]
    )


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return table(spark, [])


@pytest.fixture
def odd_dir(odd_docs: DataFrame, tmp_path: Path) -> str:
    odd_docs.write.parquet(f"{tmp_path}/data/documents.parquet")
    return f"{tmp_path}/data"
