"""Read and write token store data files, which contain a header followed by one zstandard frame per document."""

import hashlib
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

from newsloom.llm.kernels.batches import (
    to_list_array,
    offsets_from_sizes,
    split_row_ranges,
)

MAGIC = b"TOKENS\x00\x01"
_BUFFER_BYTES = 2**20
_TOKENS_PER_BATCH = 2**20
# Dictionary training fails with too few samples, regardless of their length, so split them into chunks of this size.
_PIECE_BYTES = 2**13


def train_dictionary(samples: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, falling back to the raw samples if there is too little data."""
    chunks = [
        sample[start : start + _PIECE_BYTES]
        for sample in samples
        for start in range(0, len(sample), _PIECE_BYTES)
    ]
    try:
        # Without split_point, the trainer holds out the last 25% of the chunks as a test set.
        return zstandard.train_dictionary(
            max_bytes, chunks, k=256, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return (MAGIC + b"".join(samples))[:max_bytes]


def serialize(id_lists: pa.Array, end_id: int, id_type: str) -> Iterator[np.ndarray]:
    """Yield each document's token ids followed by ``end_id``, cast to the storage dtype ``id_type``."""
    offsets = id_lists.offsets.to_numpy()
    ids = np.insert(
        id_lists.flatten().to_numpy().astype(id_type), offsets[1:] - offsets[0], end_id
    )
    return (
        ids[start:stop]
        for start, stop in pairwise(
            (offsets - offsets[0] + np.arange(len(offsets))).tolist()
        )
    )


class FrameFileStore:
    """Reads and writes data files under a directory URI, which must be accessible from the executors."""

    def __init__(self, base_uri: str, dictionary: bytes, id_type: str):
        self._folder = base_uri
        self._dictionary = dictionary
        self._id_type = id_type
        self._header = MAGIC + hashlib.sha256(dictionary).digest()

    def write(
        self,
        filename: str,
        batches: Iterator[tuple[pa.Array, Iterator[np.ndarray]]],
        level: int,
    ) -> Iterator[pa.RecordBatch]:
        """Write ``(doc_ids, documents)`` batches to a new file and yield index entries. No-op if there are no batches."""
        if (first_batch := next(batches, None)) is None:
            return
        zstd_dict = zstandard.ZstdCompressionDict(self._dictionary)
        compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        fs, base_path = FileSystem.from_uri(self._folder)
        with fs.open_output_stream(
            f"{base_path}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            bytes_written, tokens_written = file.write(self._header), 0
            for doc_ids, documents in chain([first_batch], batches):
                sizes = [
                    (file.write(compressor.compress(ids)), len(ids))
                    for ids in documents
                ]
                lengths, counts = np.array(sizes, np.int64).reshape(-1, 2).T
                offsets, starts = bytes_written + offsets_from_sizes(
                    lengths
                ), tokens_written + offsets_from_sizes(counts)
                bytes_written, tokens_written = offsets[-1], starts[-1]
                locations = {
                    "doc_id": doc_ids,
                    "file": pa.repeat(filename, len(doc_ids)),
                    "offset": offsets[:-1],
                }
                yield pa.record_batch(
                    locations
                    | {"length": lengths, "file_start": starts[:-1], "n_tokens": counts}
                )

    def _frames(
        self, filename: str, locations: list[tuple[str, int, int]]
    ) -> Iterator[bytes]:
        """Yield the compressed frames at ``locations``, coalescing nearby frames into a single read."""
        fs, base_path = FileSystem.from_uri(self._folder)
        end = max(offset + length for _, offset, length in locations)
        with fs.open_input_file(f"{base_path}/{filename}") as file:
            if file.read_at(len(self._header), 0) != self._header:
                raise ValueError(
                    f"{filename} was not written with this store's dictionary."
                )
            start, buffer = 0, b""
            for _, offset, length in locations:
                if not start <= offset <= start + len(buffer) - length:
                    start, buffer = offset, file.read_at(
                        max(length, min(_BUFFER_BYTES, end - offset)), offset
                    )
                yield buffer[offset - start : offset - start + length]

    def read(self, entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the ``ids``, token count and checksum for each index entry, in batches bounded by token count."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self._dictionary)
        )
        for start, stop in split_row_ranges(
            offsets_from_sizes(entries["n_tokens"].to_numpy()), _TOKENS_PER_BATCH
        ):
            batch = entries[start:stop]
            locations = zip(
                *(batch[column].to_pylist() for column in ("file", "offset", "length"))
            )
            documents = [
                np.frombuffer(decompressor.decompress(frame), self._id_type).astype(
                    "<i4"
                )
                for filename, group in groupby(locations, itemgetter(0))
                for frame in self._frames(filename, list(group))
            ]
            counts = np.array([len(document) for document in documents], np.int64)
            token_columns = {
                "n_tokens": counts,
                "ids_crc32": pa.array(map(zlib.crc32, documents), pa.int64()),
                "ids": to_list_array(
                    np.concatenate(documents), offsets_from_sizes(counts)
                ),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "start": batch["start"]} | token_columns
            )
