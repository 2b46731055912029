"""Test token store round trips, lookups by document ID and corruption detection."""

import base64
import json
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from newsloom.llm import jobs
from newsloom.llm.token_store import (
    CompressionSettings,
    TokenStore,
    _sample_texts,
    write_token_store,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table, sort_rows

TEXTS = {doc_id: generate_text(doc_id, 30) for doc_id in range(700, 0, -1)}


@pytest.fixture
def store_dir(spark, set_conf, byte_tokenizer, tmp_path):
    set_conf("spark.sql.shuffle.partitions", "5")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = tmp_path / "a store"
    write_token_store(
        table(spark, TEXTS.items()),
        str(output_dir),
        byte_tokenizer.vocabulary,
        end_id=0,
    )
    return output_dir


def test_round_trip_orders_documents_by_id_across_files(
    spark, store_dir, byte_tokenizer
):
    # Simulate an orphaned partial file left by a task whose executor was lost.
    (store_dir / "data" / "tokens-0000001-abandoned.bin").write_bytes(b"half a file")
    store = TokenStore(spark, str(store_dir))
    expected = [byte_tokenizer.ids(TEXTS[doc_id]) + [0] for doc_id in sorted(TEXTS)]
    start_offsets = accumulate(map(len, expected), initial=0)
    assert store.manifest["files"] == 5
    assert sorted(store.read().collect()) == list(
        zip(sorted(TEXTS), start_offsets, expected)
    )

    lookup_ids_df = spark.createDataFrame([(3,), (3,), (650,), (9999,)], "doc_id long")
    assert sorted(store.read(lookup_ids_df).select("doc_id", "ids").collect()) == [
        (3, expected[2]),
        (650, expected[649]),
    ]


def test_document_decompresses_from_its_frame_and_dictionary_alone(
    spark, store_dir, byte_tokenizer
):
    entry = TokenStore(spark, str(store_dir)).index().where("doc_id = 77").first()
    frame = (store_dir / "data" / entry.file).read_bytes()[entry.offset :][
        : entry.length
    ]
    dictionary = base64.b64decode(
        json.loads((store_dir / "manifest.json").read_text())["dictionary"]
    )
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == byte_tokenizer.ids(
        TEXTS[77]
    ) + [0]
    assert len(frame) < 0.7 * len(zstandard.compress(decompressed))


@pytest.mark.parametrize(("documents", "opening_words"), [(40, 1_000), (1, 50_000)])
def test_dictionary_training_includes_document_suffixes(
    spark, byte_tokenizer, tmp_path, documents, opening_words
):
    suffix = " quartz harbours glisten beneath violet lanterns"
    docs_df = table(
        spark,
        [(n, generate_text(n, opening_words) + suffix * 100) for n in range(documents)],
    )
    store = write_token_store(
        docs_df, f"{tmp_path}/store", byte_tokenizer.vocabulary, end_id=0
    )
    assert np.array(byte_tokenizer.ids(suffix), "<u2").tobytes() in base64.b64decode(
        store.manifest["dictionary"]
    )


@pytest.mark.parametrize(("budget", "documents"), [(1, 1), (12_000, 3), (10**6, 8)])
def test_samples_whole_documents_up_to_configured_limits(spark, budget, documents):
    rows = [(n, generate_text(n, 1_000)[:5_000]) for n in range(12)]
    settings = CompressionSettings(sample_documents=8, sample_bytes=budget)
    sample, repartitioned_sample = (
        _sample_texts(table(spark, rows * 2).repartition(n), settings).to_pylist()
        for n in (1, 5)
    )
    assert sample == repartitioned_sample and len(sample) == documents
    assert set(sample) <= {text for _, text in rows}


@pytest.mark.parametrize(
    ("place", "message"), [(10, "this store's dictionary"), (-1, "checksum")]
)
def test_read_detects_corrupted_file(spark, store_dir, place, message):
    path = next((store_dir / "data").glob("*.bin"))
    content = bytearray(path.read_bytes())
    content[place] ^= 1
    path.write_bytes(content)
    with pytest.raises(Exception, match=message):
        TokenStore(spark, str(store_dir)).read().collect()


def test_write_rejects_existing_directory(odd_docs, byte_tokenizer, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, str(tmp_path), byte_tokenizer.vocabulary, end_id=0)


def test_large_end_id_widens_token_dtype(spark, byte_tokenizer, tmp_path):
    store = write_token_store(
        table(spark, [(1, "a")]),
        f"{tmp_path}/wide",
        byte_tokenizer.vocabulary,
        end_id=70_000,
    )
    assert store.read().first().ids == [*byte_tokenizer.ids("a"), 70_000]


def test_handles_empty_input(no_docs, byte_tokenizer, tmp_path):
    assert (
        write_token_store(
            no_docs, f"{tmp_path}/empty", byte_tokenizer.vocabulary, end_id=0
        )
        .read()
        .collect()
        == []
    )


def test_job_stores_edge_case_rows(spark, odd_dir, byte_tokenizer):
    actual = jobs.store_token_ids(spark, odd_dir).orderBy("start").collect()
    encoded_docs = [
        (doc_id, np.array([*byte_tokenizer.ids(text), 0], "<u4"))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = ((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded_docs)
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_skewed_duplicates_are_split_across_files(
    crowded_docs, byte_tokenizer, set_conf, tmp_path
):
    set_conf("spark.sql.shuffle.partitions", "9")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = write_token_store(
        crowded_docs.repartition(12),
        f"{tmp_path}/store",
        byte_tokenizer.vocabulary,
        end_id=0,
    )
    index = store.index().orderBy("start").toPandas()
    assert index.doc_id.tolist() == sorted(row.doc_id for row in crowded_docs.collect())
    assert index.start.equals(index.n_tokens.cumsum() - index.n_tokens)
    assert index.file.value_counts().max() < 200
