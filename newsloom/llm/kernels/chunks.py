"""Split texts into chunks that tokenize the same way regardless of context.

No word crosses a chunk boundary, whatever follows it, so tokenizing a text or any prefix of it is equivalent to
tokenizing its chunks. Chunks can therefore be deduplicated and processed once per batch. A chunk is *plain* if it is
an optional leading space followed by a run of letters, or of punctuation, symbols and vowel signs, classified the same
way in Unicode 3.2. A plain chunk is a single word and needs no regular expression; all other chunks go through the
tokenizer's own normalizer and pre-tokenizer.
"""

import functools
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.kernels.batches import (
    decode_code_points,
    from_raw_bytes,
    offsets_from_sizes,
    to_raw_bytes,
    split_row_ranges,
    is_utf8_start_byte,
    iter_text_slices,
)

LETTER, PUNCTUATION, DIGIT, OTHER, SPACE, LINE_BREAK, ODD_SPACE = range(7)
_NUM_CHAR_CLASSES = 7

# Bytes of text deduplicated together. Larger groups save work but need more memory, about 12x this value.
GROUP_BYTES = 16 * 2**20
_CHUNKS_PER_OUTPUT = 2**18
_HANGUL_JAMO = range(0x1100, 0x1200)


@functools.cache
def _get_composable_chars() -> frozenset[str]:
    """Return the characters that Unicode normalization may compose with a preceding character."""
    decompositions = (
        unicodedata.decomposition(chr(code_point)).split()
        for code_point in range(0x10000)
    )
    return frozenset(
        chr(int(pair[1], 16))
        for pair in decompositions
        if len(pair) == 2 and not pair[0].startswith("<")
    )


def _is_normalization_stable(mark: str) -> bool:
    """Check that normalization neither reorders a mark nor composes it with its base (e.g. most Indic vowel signs)."""
    first_char = unicodedata.normalize("NFD", mark)[0]
    return (
        not unicodedata.combining(first_char)
        and first_char not in _get_composable_chars()
    )


def _classify_char(char: str) -> int:
    if char in " \t\n\r":
        return SPACE if char == " " else LINE_BREAK
    category = unicodedata.category(char)
    legacy_category = unicodedata.ucd_3_2_0.category(char)
    if category[0] == "Z" or category in ("Cc", "Cf"):
        return ODD_SPACE
    # The tokenizer may disagree on characters reclassified since Unicode 3.2, and Hangul jamo compose with each other.
    if category[0] != legacy_category[0] or ord(char) in _HANGUL_JAMO:
        return OTHER
    if category[0] == "M" and _is_normalization_stable(char):
        return PUNCTUATION
    class_by_category = {"L": LETTER, "P": PUNCTUATION, "S": PUNCTUATION}
    return DIGIT if "0" <= char <= "9" else class_by_category.get(category[0], OTHER)


def build_char_class_table(
    normalize: Callable[[str], str],
    plain_words: Callable[[pa.Array], pa.Array],
    reserved: str,
) -> np.ndarray:
    """Build a character class lookup for the Basic Multilingual Plane, plus a final entry for all other code points.

    A character is classed as a letter or punctuation only if ``plain_words`` matches ``normalize`` on it and preserves
    its byte length. Non-letters in ``reserved`` attach to the following text, so chunks are not split after them.
    """
    char_classes = np.array(
        [*(_classify_char(chr(code_point)) for code_point in range(0x10000)), OTHER],
        np.uint8,
    )
    chars = [
        chr(code_point) for code_point in np.flatnonzero(char_classes <= PUNCTUATION)
    ]
    expected = normalize(" ".join(chars)).split(" ")
    actual = plain_words(pa.array(chars)).to_pylist()
    for char, normalized, plain in zip(chars, expected, actual, strict=True):
        if normalized != plain or len(plain.encode()) != len(char.encode()):
            char_classes[ord(char)] = OTHER
    for char in reserved:
        if not char.isalpha():
            char_classes[min(ord(char), 0x10000)] = (
                ODD_SPACE if char.isspace() else OTHER
            )
    return char_classes


def _find_chunk_starts(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each chunk."""
    prev_class, next_class = np.divmod(
        np.arange(_NUM_CHAR_CLASSES**2), _NUM_CHAR_CLASSES
    )
    changes_class = (
        (prev_class != next_class) & (prev_class <= DIGIT) & (next_class <= DIGIT)
    )
    is_boundary = changes_class | (prev_class <= OTHER) & np.isin(
        next_class, (SPACE, LINE_BREAK)
    )

    data, offsets = to_raw_bytes(texts)
    classes = char_classes.take(decode_code_points(data), mode="clip")
    is_start = np.zeros(len(classes), bool)
    is_start[1:] = is_boundary.take(classes[:-1] * _NUM_CHAR_CLASSES + classes[1:])
    # Unlike a space, a single line break is not part of the next word.
    is_start[1:] |= (
        is_start[:-1] & (classes[:-1] == LINE_BREAK) & (classes[1:] <= DIGIT)
    )

    byte_mask = np.zeros(len(data) + 1, bool)
    byte_mask[:-1][is_utf8_start_byte(data)] = is_start
    byte_mask[offsets] = True
    return np.flatnonzero(byte_mask[:-1]).astype(np.int32)


def _is_plain(chunks: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    classes = char_classes.take(
        decode_code_points(to_raw_bytes(chunks)[0]), mode="clip"
    )
    lengths = pc.utf8_length(chunks).to_numpy()
    starts = offsets_from_sizes(lengths)[:-1]
    is_plain_char = classes <= PUNCTUATION
    is_plain_char[starts] |= (classes[starts] == SPACE) & (lengths > 1)
    return np.logical_and.reduceat(is_plain_char, starts)


class ChunkedTexts:
    """Non-null texts stored as dictionary-encoded chunks, ordered with ``plain`` chunks first and ``others`` last."""

    def __init__(
        self,
        texts: pa.Array,
        char_classes: np.ndarray,
        max_plain_bytes: int = 2**31 - 1,
    ):
        data, text_offsets = to_raw_bytes(texts)
        chunk_starts, byte_offset = [], 0
        for text_slice in iter_text_slices(texts):
            chunk_starts.append(
                _find_chunk_starts(text_slice, char_classes) + byte_offset
            )
            byte_offset += len(to_raw_bytes(text_slice)[0])
        offsets = np.concatenate([*chunk_starts, [byte_offset]], dtype=np.int32)
        self._first_chunks = np.searchsorted(offsets, text_offsets)
        encoded = from_raw_bytes(pa.string(), data, offsets).dictionary_encode()
        self._references = encoded.indices
        distinct = encoded.dictionary

        is_plain = pc.binary_length(distinct).to_numpy() <= max_plain_bytes
        is_plain &= np.concatenate(
            [
                is_plain[:0],
                *(_is_plain(part, char_classes) for part in iter_text_slices(distinct)),
            ]
        )
        self.plain: pa.Array = distinct.filter(is_plain)
        self.others: list[str] = distinct.filter(~is_plain).to_pylist()
        self._places = (
            np.where(
                is_plain, is_plain.cumsum(), len(self.plain) + (~is_plain).cumsum()
            )
            - 1
        )

    def per_text(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand the values of the distinct chunks into per-text values and offsets, yielded in batches."""
        itemsize = values.itemsize
        chunk_values = from_raw_bytes(pa.binary(), values, offsets * itemsize).take(
            self._places
        )
        for start, stop in split_row_ranges(self._first_chunks, _CHUNKS_PER_OUTPUT):
            first_chunks = self._first_chunks[start : stop + 1]
            data, byte_offsets = to_raw_bytes(
                chunk_values.take(self._references[first_chunks[0] : first_chunks[-1]])
            )
            yield data.view(values.dtype), byte_offsets[
                first_chunks - first_chunks[0]
            ] // itemsize
