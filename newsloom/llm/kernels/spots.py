"""Vectorized spot signature (SpotSigs) extraction over arrays of word hashes, one slice of texts at a time."""

import base64
import functools
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from newsloom.llm.kernels.batches import (
    SLICE_BYTES,
    to_list_array,
    decode_code_points,
    offsets_from_sizes,
    to_raw_bytes,
    split_row_ranges,
    iter_text_slices,
)

SIGNATURE_TYPE = "struct<signatures array<long>, fingerprint string>"


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _combine_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    return _splitmix64(hashes * 3 + following)


class SpotSignatureExtractor:
    """Finds anchor words in texts and hashes each one with the chain of content words that follows it."""

    def __init__(self, anchors: Sequence[str], chain_length: int, spot_distance: int):
        # Lookup table for letters, marks and numbers in Unicode planes 0-3; higher code points clip to the last entry.
        self._in_word = np.array(
            [
                unicodedata.category(chr(code_point))[0] in "LMN"
                for code_point in range(0x40000)
            ]
        )
        self._steps = range(
            spot_distance - 1, chain_length * spot_distance, spot_distance
        )
        self._anchors = pa.array(self._words(pa.array(anchors, pa.string()))[0])

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and source row index of each lowercased word."""
        texts = pc.utf8_lower(texts)
        code_points = decode_code_points(to_raw_bytes(texts)[0])
        text_starts = offsets_from_sizes(pc.utf8_length(texts).to_numpy())
        is_word_char = self._in_word.take(code_points, mode="clip")
        follows_boundary = np.append(True, ~is_word_char)
        follows_boundary[text_starts] = True
        positions = np.flatnonzero(is_word_char)
        starts = np.flatnonzero(follows_boundary[positions])
        pos_in_word = np.arange(len(positions)) - np.repeat(
            starts, np.diff(starts, append=len(positions))
        )
        hashes = np.add.reduceat(
            _splitmix64((pos_in_word << 21 | code_points[positions]).view(np.uint64)),
            starts,
        )
        return hashes, np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(positions[starts], text_starts)),
        )

    def _spots(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature and source row index of each anchor. Chains are truncated at the end of the text."""
        word_hashes, rows = self._words(texts)
        is_content = ~pc.is_in(pa.array(word_hashes), self._anchors).to_numpy(
            zero_copy_only=False
        )
        # Chains need both anchors and content words. If a text has only one type, treat every word as both.
        num_word_types = sum(
            np.bincount(rows[mask], minlength=len(texts)) > 0
            for mask in (is_content, ~is_content)
        )
        in_single_type_text = (num_word_types < 2)[rows]
        anchor_pos = np.flatnonzero(~is_content | in_single_type_text)
        is_content |= in_single_type_text
        content_hashes = np.append(word_hashes[is_content], np.uint64(0))
        content_rows = np.append(rows[is_content], -1)
        chain_starts, rows = is_content.cumsum()[anchor_pos], rows[anchor_pos]

        def get_chain_hashes(step: int) -> np.ndarray:
            positions = np.minimum(chain_starts + step, len(content_hashes) - 1)
            return content_hashes[positions] * (content_rows[positions] == rows)

        return (
            functools.reduce(
                _combine_hashes,
                map(get_chain_hashes, self._steps),
                word_hashes[anchor_pos],
            ),
            rows,
        )

    def _sets(self, texts: pa.Array) -> pa.Array:
        (signatures, rows), signature_sets = self._spots(texts), []
        for row, (start, stop) in enumerate(
            pairwise(np.searchsorted(rows, range(len(texts) + 1)).tolist())
        ):
            hashes = (
                signatures[start:stop]
                if start < stop
                else np.uint64([xxh64_intdigest(texts[row].as_py().encode())])
            )
            hashes = np.sort(hashes.view(np.int64))
            signature_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        return to_list_array(
            np.concatenate(signature_sets),
            offsets_from_sizes([len(s) for s in signature_sets]),
        )

    def signed_slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``doc_id`` and ``signatures`` for each ``text``, streaming one slice at a time to limit memory use."""
        for batch in batches:
            for start, stop in split_row_ranges(
                to_raw_bytes(batch["text"])[1], SLICE_BYTES
            ):
                batch_slice = batch[start:stop]
                yield pa.record_batch(
                    {
                        "doc_id": batch_slice["doc_id"],
                        "signatures": self._sets(batch_slice["text"]),
                    }
                )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct signatures of each non-null text, with their Base64 encoding as a fingerprint."""
        signature_lists = pa.chunked_array(
            map(self._sets, iter_text_slices(texts)), pa.list_(pa.int64())
        ).combine_chunks()
        values = signature_lists.values.to_numpy().astype("<i8", copy=False)
        bounds = pairwise(signature_lists.offsets.to_pylist())
        fingerprints = pa.array(
            (base64.b64encode(values[start:stop]) for start, stop in bounds),
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [signature_lists, fingerprints], ["signatures", "fingerprint"]
        )
