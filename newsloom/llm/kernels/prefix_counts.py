"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Removing a text's last token does not change how the rest is encoded, so the last token of each prefix can be derived
from those of the shorter prefixes. A new symbol is appended after the previous last token, whose merge tree has a
right spine of increasingly long suffix tokens, starting from a single symbol. If the new symbol can merge with one of
these suffixes before that suffix is merged further, the merge is applied and the check repeats for the merged token.
Once no merge applies, the count is one more than that of the prefix preceding the resulting token.
"""

import functools
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.kernels.batches import (
    to_list_array,
    offsets_from_sizes,
    to_raw_bytes,
    is_utf8_start_byte,
    iter_text_slices,
)
from newsloom.llm.kernels.chunks import GROUP_BYTES, ChunkedTexts
from newsloom.llm.kernels.vocabulary import NO_MERGE, Vocabulary

# The vectorized path advances all words one byte per step. The few longer words are faster to process individually.
_MAX_VECTORIZED_LENGTH = 256
# Maximum lookahead, in characters, that can affect how a word is split (excluding added tokens).
_LOOK_AHEAD = 4
_STRIDE = 16


def _find_first_merge_ranks(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the rank at which each ``right`` token first merges with the right spine of ``left``, or ``NO_MERGE``."""
    first_ranks = vocabulary.rank(left, right)
    rows = np.arange(len(left))
    while True:
        parent_ranks = vocabulary.birth.take(left)
        non_leaf = (parent_ranks >= 0).nonzero()[0]
        if not len(non_leaf):
            return first_ranks
        rows = rows[non_leaf]
        right = right[non_leaf]
        parent_ranks = parent_ranks[non_leaf]
        left = vocabulary.right.take(parent_ranks)
        ranks = vocabulary.rank(left, right)
        precedes_parent = (ranks < parent_ranks).nonzero()[0]
        first_ranks[rows[precedes_parent]] = ranks[precedes_parent]


def _extend_prefixes(
    vocabulary: Vocabulary,
    last_tokens: np.ndarray,
    ends: np.ndarray,
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Append a symbol to each prefix at ``ends``. Return the new last tokens and the preceding prefix positions."""
    tokens = symbols.copy()
    prev_pos = ends.copy()
    active = np.arange(len(ends))
    while len(active):
        ranks = _find_first_merge_ranks(
            vocabulary, last_tokens[prev_pos[active]], tokens[active]
        )
        mergeable = (ranks != NO_MERGE).nonzero()[0]
        active = active[mergeable]
        ranks = ranks[mergeable]
        tokens[active] = vocabulary.merged.take(ranks)
        prev_pos[active] -= vocabulary.length.take(vocabulary.left.take(ranks))
    return tokens, prev_pos


def _count_word_prefixes(vocabulary: Vocabulary, words: pa.Array) -> np.ndarray:
    """Return the token count of every character prefix of each word, treating the prefix as a complete word."""
    data, offsets = to_raw_bytes(words)
    # Per word, the DP tables hold the empty prefix followed by one entry per byte, each assuming the word continues.
    last_tokens = np.full(len(data) + len(words), vocabulary.boundary, np.int32)
    inner_counts = np.zeros(len(last_tokens), np.int32)
    counts = np.zeros(len(data), np.int32)
    word_idx = np.arange(len(words))
    pos = offsets[:-1].astype(np.intp)
    while len(word_idx):
        prefix = pos + word_idx
        _, prev_pos = _extend_prefixes(
            vocabulary, last_tokens, prefix, vocabulary.final_symbols[data[pos]]
        )
        counts[pos] = inner_counts[prev_pos] + 1
        last_tokens[prefix + 1], prev_pos = _extend_prefixes(
            vocabulary, last_tokens, prefix, vocabulary.inner_symbols[data[pos]]
        )
        inner_counts[prefix + 1] = inner_counts[prev_pos] + 1
        has_next = pos + 1 < offsets[word_idx + 1]
        word_idx = word_idx[has_next]
        pos = pos[has_next] + 1
    return counts[np.roll(is_utf8_start_byte(data), -1)]


def _count_plain_prefixes(vocabulary: Vocabulary, chunks: pa.Array) -> np.ndarray:
    """Return prefix token counts for plain chunks. A leading space dropped by the tokenizer has a count of zero."""
    words = vocabulary.plain_words(chunks)
    lengths = pc.utf8_length(words).to_numpy()
    space_dropped = lengths < pc.utf8_length(chunks).to_numpy()
    return np.insert(
        _count_word_prefixes(vocabulary, words),
        offsets_from_sizes(lengths)[:-1][space_dropped],
        0,
    )


class _ChunkPrefixCounter:
    """Counts prefix tokens for arbitrary chunks, where a new character can change how earlier ones are tokenized.

    The character may combine with earlier ones, or complete a contraction or an added token. The last few characters
    are therefore pre-tokenized again at each step, and the DP table is rolled back to the first changed symbol.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # An added token truncated at the start of the context window must not touch one completed at its end.
        self._context = 2 * vocabulary.longest_added_token + _LOOK_AHEAD
        self._symbols = functools.lru_cache(2**14)(vocabulary.symbols)
        self._grown = functools.lru_cache(2**17)(
            functools.partial(self._grow, vocabulary)
        )

    @staticmethod
    def _grow(vocabulary: Vocabulary, left: int, right: int) -> tuple[int, int] | None:
        (rank,) = _find_first_merge_ranks(
            vocabulary, np.array([left]), np.array([right])
        )
        if rank == NO_MERGE:
            return None
        return int(vocabulary.merged[rank]), int(
            vocabulary.length[vocabulary.left[rank]]
        )

    def _changes(self, chunk: str) -> Iterator[tuple[int, list[int]]]:
        """Yield the number of symbols to remove and the symbols to append for each character."""
        start, prev_symbols = 0, []
        for end, char in enumerate(chunk):
            # A combining mark can compose with its base character across any number of other marks.
            if end - start >= self._context + _STRIDE and not unicodedata.combining(
                char
            ):
                start = end - self._context
                prev_symbols = self._symbols(chunk[start:end])
            symbols = self._symbols(chunk[start : end + 1])
            # Usually only the last symbol and its trailing boundary change.
            num_unchanged = max(len(prev_symbols) - 2, 0)
            if prev_symbols[:num_unchanged] != symbols[:num_unchanged]:
                num_unchanged = next(
                    i
                    for i, (old, new) in enumerate(zip_longest(prev_symbols, symbols))
                    if old != new
                )
            yield len(prev_symbols) - num_unchanged, symbols[num_unchanged:]
            prev_symbols = symbols

    def counts(self, chunk: str) -> np.ndarray:
        """Return the token count of every character prefix of the chunk."""
        dp_table = [(self._vocabulary.boundary, 0)]
        counts = []
        for num_removed, added_symbols in self._changes(chunk):
            del dp_table[len(dp_table) - num_removed :]
            for token in added_symbols:
                prev_pos = len(dp_table) - 1
                while merge := self._grown(dp_table[prev_pos][0], token):
                    token, prev_pos = merge[0], prev_pos - merge[1]
                dp_table.append(
                    (
                        token,
                        dp_table[prev_pos][1] + (token != self._vocabulary.boundary),
                    )
                )
            counts.append(dp_table[-1][1])
        return np.array(counts, np.int32)


def _compute_count_deltas(
    vocabulary: Vocabulary, chunks: ChunkedTexts, counter: _ChunkPrefixCounter
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-character token count deltas and offsets for the distinct chunks. Deltas can be negative."""
    plain_counts = [
        _count_plain_prefixes(vocabulary, part)
        for part in iter_text_slices(chunks.plain)
    ]
    counts = np.concatenate(
        [np.zeros(0, np.int32), *plain_counts, *map(counter.counts, chunks.others)]
    )
    offsets = offsets_from_sizes(
        np.append(
            pc.utf8_length(chunks.plain), np.array(list(map(len, chunks.others)), int)
        )
    )
    deltas = np.diff(counts, prepend=np.int32(0))
    deltas[offsets[:-1]] = counts[offsets[:-1]]
    return deltas, offsets


def count_prefix_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Count the tokens in every character prefix of non-null texts, yielding one list array per consecutive slice."""
    counter = _ChunkPrefixCounter(vocabulary)
    for texts in batches:
        for group in iter_text_slices(texts, GROUP_BYTES):
            chunks = ChunkedTexts(group, vocabulary.kinds, _MAX_VECTORIZED_LENGTH)
            for deltas, offsets in chunks.per_text(
                *_compute_count_deltas(vocabulary, chunks, counter)
            ):
                totals = np.append(np.int32(0), deltas.cumsum(dtype=np.int32))
                yield to_list_array(
                    totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets)),
                    offsets,
                )
