"""Binary storage for token ids, with random access to individual documents.

Each document is a separate zstandard frame. Short arrays compress poorly on their own, so all frames share a
dictionary trained on sample arrays. A store is a directory containing:

- ``data/*.bin``: an 8-byte magic number, the SHA-256 of the dictionary, and the frames ordered by ``doc_id``.
  A frame holds little-endian token ids, 16-bit if the vocabulary allows and 32-bit otherwise.
- ``index``: a Parquet table of each document's file, offset, length and token count.
- ``files``: a Parquet table of each file's global token offset.
- ``manifest.json``: the dictionary, its hash and the token id dtype. It is written last and marks the store complete.

Each task attempt writes a uniquely named file, and only files that Spark commits to the index are read, so a lost
executor leaves at most an orphaned file.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from newsloom.functions.common import hash_bucket
from newsloom.llm.columns import sanitize_text
from newsloom.llm.kernels.pair_index import encode
from newsloom.llm.kernels.token_files import FrameFileStore, serialize, train_dictionary
from newsloom.llm.kernels.vocabulary import Vocabulary
from newsloom.runtime import broadcast_if_small
from newsloom.sources.files import Location, read_json, write_json

_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, length long, file_start long, n_tokens long"
)
_FILES_SCHEMA = "file string, tokens_before long"
_FILE_ROW_BYTES = 160
# Token ids are streamed to a file, which leaves memory for larger encoding batches than elsewhere.
_GROUP_BYTES = 24 * 2**20


@dataclass(frozen=True)
class CompressionSettings:
    """Settings for compression and dictionary training. They affect a store's size, never its content.

    The dictionary is trained on at most ``sample_documents`` documents, sampled by hash. Sampling stops after the
    document that brings the total to ``sample_bytes``, so no document is truncated or excluded for its length.
    """

    dictionary_bytes: int = 2**16
    sample_documents: int = 1024
    sample_bytes: int = 2**24
    level: int = 3


def _data_uri(spark: SparkSession, path: str) -> str:
    return quote(Location(spark, f"{path}/data").qualified(), safe=":/@")


class TokenStore:
    """Reader for a completed token store. Raises if the manifest is missing or the dictionary is corrupt."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._folder = spark, path
        self.manifest = read_json(spark, f"{path}/manifest.json")
        dictionary = base64.b64decode(self.manifest["dictionary"])
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(f"The dictionary of {path} doesn't match its hash.")
        self._frames = FrameFileStore(
            _data_uri(spark, path), dictionary, self.manifest["id_type"]
        )

    def index(self) -> DataFrame:
        """Return each document's file location, ``n_tokens`` and global token offset (``start``)."""
        files = self._spark.read.schema(_FILES_SCHEMA).parquet(f"{self._folder}/files")
        entries = self._spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self._folder}/index"
        )
        joined_df = entries.join(
            broadcast_if_small(files, self.manifest["files"] * _FILE_ROW_BYTES), "file"
        )
        token_offset = col("tokens_before") + col("file_start")
        return joined_df.select(
            "doc_id",
            "file",
            "offset",
            "length",
            token_offset.alias("start"),
            "n_tokens",
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for all documents, or only those whose ``doc_id`` is in ``doc_ids``."""
        entries = (
            self.index()
            if doc_ids is None
            else self.index().join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        )
        return self._decompress(
            entries, {"doc_id": "long", "start": "long", "ids": "array<int>"}
        )

    def verify(self) -> DataFrame:
        """Read back every document and return its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

        The checksum is the CRC-32 of the token ids as little-endian 32-bit integers, regardless of their stored width.
        """
        return self._decompress(
            self.index(),
            dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], "long"),
        )

    def _decompress(
        self, entries: DataFrame, column_types: dict[str, str]
    ) -> DataFrame:
        frame_store = self._frames

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                documents.select(list(column_types))
                for batch in batches
                for documents in frame_store.read(batch)
            )

        sorted_entries = entries.repartition(
            max(self.manifest["files"], 1), "file"
        ).sortWithinPartitions("file", "offset")
        return sorted_entries.mapInArrow(
            read_frames,
            ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
        )


def _sample_texts(texts: DataFrame, settings: CompressionSettings) -> pa.Array:
    num_buckets = max(texts.count() // (2 * settings.sample_documents), 1)
    sample_df = texts.filter(hash_bucket(num_buckets, "doc_id") == 0).select(
        xxhash64("doc_id", "text").alias("key"), "text"
    )
    # Fetch sizes first so that only texts within the byte budget are collected. Duplicate rows count once.
    sizes = (
        sample_df.select("key", octet_length("text"))
        .distinct()
        .orderBy("key")
        .take(settings.sample_documents)
    )
    offsets = accumulate((size for _, size in sizes), initial=0)
    keys = [
        key
        for (key, _), offset in zip(sizes, offsets)
        if offset < settings.sample_bytes
    ]
    rows = sample_df.filter(col("key") <= keys[-1]).distinct().collect() if keys else []
    return pa.array([row.text for row in sorted(rows)], pa.string())


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    settings: CompressionSettings = CompressionSettings(),
) -> TokenStore:
    """Tokenise a DataFrame with ``doc_id`` and ``text`` into a new store, appending ``end_id`` to each document.

    Null or empty text is stored as just ``end_id``. Null ids sort first, duplicate rows are preserved, and rows with
    the same id are ordered by a hash of their text. Empty input produces an empty store. ``path`` must not exist
    yet, and must be on a file system that PyArrow can open on the executors.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError("The end id must fit a 32-bit integer and not be negative.")
    if Location(spark, path).exists():
        raise FileExistsError(f"{path} exists already.")
    id_type = "<u2" if max(vocabulary.size - 1, end_id) < 2**16 else "<u4"
    level = settings.level
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))

    def encode_documents(batch: pa.Array) -> Iterator:
        return chain.from_iterable(
            serialize(ids, end_id, id_type)
            for ids in encode(vocabulary, batch, _GROUP_BYTES)
        )

    samples = [
        ids.tobytes() for ids in encode_documents(_sample_texts(texts, settings))
    ]
    dictionary = train_dictionary(samples, settings.dictionary_bytes)
    Location(spark, f"{path}/data").create_folder()
    frame_store = FrameFileStore(_data_uri(spark, path), dictionary, id_type)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filename = (
            f"tokens-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.bin"
        )
        return frame_store.write(
            filename,
            ((batch["doc_id"], encode_documents(batch["text"])) for batch in batches),
            level,
        )

    # Break ties by source partition id so that duplicates of one row can be spread across several files.
    sorted_df = texts.withColumn("origin", spark_partition_id()).orderBy(
        "doc_id", xxhash64("text"), "origin"
    )
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(f"{path}/index")

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    token_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    file_totals.select("file", token_offset.alias("tokens_before")).write.parquet(
        f"{path}/files"
    )
    manifest = {
        "files": spark.read.schema(_FILES_SCHEMA).parquet(f"{path}/files").count(),
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "dictionary": base64.b64encode(dictionary).decode(),
    }
    write_json(spark, f"{path}/manifest.json", manifest)
    return TokenStore(spark, path)
