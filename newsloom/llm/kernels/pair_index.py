"""Vectorized BPE encoding using an inverted index from token pairs to positions, plus decoding."""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.kernels.batches import (
    SLICE_BYTES,
    to_list_array,
    offsets_from_sizes,
    to_raw_bytes,
    split_row_ranges,
    iter_text_slices,
)
from newsloom.llm.kernels.chunks import GROUP_BYTES, ChunkedTexts
from newsloom.llm.kernels.vocabulary import NO_MERGE, Vocabulary


class PairIndex:
    """A doubly linked list of the tokens of all words, with mergeable pair positions indexed by merge rank.

    The index uses lazy deletion: when a pair changes, its old entry no longer matches the rank stored at that
    position and is skipped when the old rank is processed.
    """

    def __init__(self, vocabulary: Vocabulary, symbols: np.ndarray):
        """Build the index. ``symbols`` must begin and end with a boundary token."""
        self._vocabulary = vocabulary
        # The four fields of a position share a cache line.
        self.tokens, self._ranks, self._previous, self._next = np.empty(
            (len(symbols), 4), np.int32
        ).T
        self.tokens[:] = symbols
        self._previous[:] = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        self._next[:] = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._sort_key = np.min_scalar_type(len(vocabulary.merged))
        for start in range(0, len(symbols) - 1, SLICE_BYTES):
            part = symbols[start : start + SLICE_BYTES + 1]
            self._enter(
                np.arange(start, start + len(part) - 1),
                vocabulary.rank(part[:-1], part[1:]),
            )

    def merge_all(self) -> np.ndarray:
        """Apply all applicable merges, lowest rank first. Positions removed by a merge hold the boundary token."""
        while self._active:
            rank = heapq.heappop(self._active)
            positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            positions = positions[self._ranks[positions] == rank]
            if len(positions):
                self._merge(rank, positions)
        return self.tokens

    def _enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Update the ranks of the pairs starting at ``positions`` and index the mergeable ones."""
        self._ranks[positions] = ranks
        mergeable = (ranks != NO_MERGE).nonzero()[0]
        if not len(mergeable):
            return
        order = mergeable[
            ranks[mergeable].astype(self._sort_key).argsort(kind="stable")
        ]
        positions = positions[order].astype(np.int32)
        ranks = ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        vocabulary = self._vocabulary
        if vocabulary.left[rank] == vocabulary.right[rank]:
            positions = self._without_overlaps(positions)
        right_pos = self._next[positions].astype(np.intp)
        next_pos = self._next[right_pos].astype(np.intp)
        merged = vocabulary.merged[rank]
        self.tokens[positions], self.tokens[right_pos], self._ranks[right_pos] = (
            merged,
            vocabulary.boundary,
            NO_MERGE,
        )
        self._next[positions], self._previous[next_pos] = next_pos, positions
        prev_pos = self._previous[positions].astype(np.intp)
        ranks = vocabulary.rank(self.tokens[prev_pos], merged), vocabulary.rank(
            merged, self.tokens[next_pos]
        )
        self._enter(np.concatenate([prev_pos, positions]), np.concatenate(ranks))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token (e.g. a a a), keeping every other pair from the left."""
        positions = np.unique(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _flatten_chunk_symbols(
    vocabulary: Vocabulary, chunks: ChunkedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols of all distinct chunks and the boundary positions before each chunk and after the last."""
    data, offsets = to_raw_bytes(vocabulary.plain_words(chunks.plain))
    plain = vocabulary.inner_symbols[data]
    plain[offsets[1:] - 1] = vocabulary.final_symbols[data[offsets[1:] - 1]]
    non_plain = [
        np.array(vocabulary.symbols(chunk), np.int32) for chunk in chunks.others
    ]
    sizes = np.append(
        np.diff(offsets) + 1, np.array([len(symbols) for symbols in non_plain], int)
    )
    return np.concatenate(
        [np.insert(plain, offsets, vocabulary.boundary), *non_plain]
    ), offsets_from_sizes(sizes)


def _encode_chunks(
    vocabulary: Vocabulary, chunks: ChunkedTexts
) -> tuple[np.ndarray, np.ndarray]:
    symbols, boundaries = _flatten_chunk_symbols(vocabulary, chunks)
    tokens = PairIndex(vocabulary, symbols).merge_all()
    token_positions = np.flatnonzero(tokens != vocabulary.boundary)
    return tokens[token_positions], np.searchsorted(token_positions, boundaries)


def encode(
    vocabulary: Vocabulary, texts: pa.Array, group_bytes: int = GROUP_BYTES
) -> Iterator[pa.Array]:
    """Encode non-null texts as token ids, yielding one list array per consecutive slice."""
    for group in iter_text_slices(texts, group_bytes):
        chunks = ChunkedTexts(group, vocabulary.kinds)
        for ids, offsets in chunks.per_text(*_encode_chunks(vocabulary, chunks)):
            yield to_list_array(ids, offsets)


def decode(vocabulary: Vocabulary, id_lists: pa.Array) -> Iterator[pa.Array]:
    """Decode token id lists, yielding one string array per consecutive slice. Null and unknown ids are skipped."""
    offsets = offsets_from_sizes(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    is_token = np.append(
        vocabulary.spellings.is_valid().to_numpy(zero_copy_only=False), False
    )
    for start, stop in split_row_ranges(offsets, SLICE_BYTES):
        ids = id_lists[start:stop].flatten().fill_null(-1).to_numpy()
        valid_pos = np.flatnonzero(is_token[ids.clip(-1, vocabulary.size)])
        bounds = np.searchsorted(valid_pos, offsets[start : stop + 1] - offsets[start])
        decoded = pc.binary_join(
            to_list_array(vocabulary.spellings.take(ids[valid_pos]), bounds),
            vocabulary.separator,
        )
        yield pa.array(
            [text.decode(errors="replace") for text in decoded.to_pylist()], pa.string()
        )
