"""Lookup tables built from a BPE tokenizer file."""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from newsloom.llm.kernels.chunks import build_char_class_table

# Sentinel rank for a token pair with no merge rule; greater than every valid rank.
NO_MERGE = np.int32(2**31 - 1)

# The two supported (normalizer, pre-tokenizer) configurations, as they appear in a tokenizer file.
_BYTE_LEVEL = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_LOWER_CASE_WORDS = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(0x100)
    ]


def _check_supported(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(
            f"Only BPE models without {', '.join(unsupported_options)} are supported."
        )
    if (spec["normalizer"], spec["pre_tokenizer"]) not in (
        _BYTE_LEVEL,
        _LOWER_CASE_WORDS,
    ):
        raise ValueError(
            "The tokenizer must split texts at byte level or into lower-case words."
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError("The tokenizer's decoder must be byte-level or absent.")
    for token in spec["added_tokens"]:
        if token["content"].isalpha() or any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"The added token {token['content']} must be a literal that is more than letters."
            )


def _build_merge_hash_table(
    left: np.ndarray, right: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a perfect hash table where ``slots[offsets[left] + right]`` is the merge rank. Unused slots hold -1."""
    capacity = 8 * len(left) + 1
    offsets = np.zeros(size, np.int32)
    slots = np.full(capacity + size, -1, np.int32)
    order = np.argsort(left, kind="stable")
    bounds = [*np.unique(left[order], return_index=True)[1], len(order)]
    rng = np.random.default_rng(0)
    for ranks in sorted(
        (order[start:stop] for start, stop in pairwise(bounds)), key=len, reverse=True
    ):
        start = rng.integers(capacity)
        while slots[start + right[ranks]].max() >= 0:
            start = rng.integers(capacity)
        offsets[left[ranks[0]]], slots[start + right[ranks]] = start, ranks
    return offsets, slots


class Vocabulary:
    """Tokens and merge rules parsed from a tokenizer file in the ``tokenizers`` library's JSON format.

    A *symbol* is a single-byte token. ``left``, ``right`` and ``merged`` hold the token ids of each merge, indexed
    by rank. ``birth`` holds the rank of the merge that produces each token, and ``length`` its number of symbols.
    ``boundary`` is a sentinel id that separates words and is never merged.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_ids = model["vocab"] | self._added
        self.size = self.boundary = max(token_ids.values()) + 1
        self._read_symbols(token_ids, model["end_of_word_suffix"] or "")
        self._read_merges(
            token_ids,
            [
                merge.split(" ") if isinstance(merge, str) else merge
                for merge in model["merges"]
            ],
        )
        self._read_spellings(token_ids, as_bytes=spec["decoder"] is not None)

        empty_vocab_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.longest_added_token = max(map(len, self._added), default=0)
        self.kinds = build_char_class_table(
            self._normalize, self.plain_words, reserved="'" + "".join(self._added)
        )

    def _read_symbols(self, token_ids: dict[str, int], end_of_word_suffix: str) -> None:
        alphabet = _build_byte_alphabet()
        self._inner = {char: token_ids[char] for char in alphabet}
        self._final = {char: token_ids[char + end_of_word_suffix] for char in alphabet}
        self.inner_symbols = np.array(list(self._inner.values()), np.int32)
        self.final_symbols = np.array(list(self._final.values()), np.int32)

    def _read_merges(self, token_ids: dict[str, int], merges: list[list[str]]) -> None:
        triples = np.array(
            [(token_ids[a], token_ids[b], token_ids[a + b]) for a, b in merges],
            np.int32,
        ).reshape(-1, 3)
        self.left, self.right, self.merged = np.ascontiguousarray(triples.T)
        self.birth = np.full(self.size + 1, -1, np.int32)
        self.birth[self.merged] = ranks = np.arange(len(merges))
        in_order = np.maximum(self.birth[self.left], self.birth[self.right]) < ranks
        if not (in_order & (self.birth[self.merged] == ranks)).all():
            raise ValueError(
                "Every token must be made by one merge, after those of its two parts."
            )
        lengths = [1] * (self.size + 1)
        for left, right, merged in triples.tolist():
            lengths[merged] = lengths[left] + lengths[right]
        self.length = np.array(lengths, np.int32)
        self._shift, self._slots = _build_merge_hash_table(
            self.left, self.right, self.size + 1
        )
        self._slot_owner = np.append(self.left, np.int32(-1))

    def _read_spellings(self, token_ids: dict[str, int], as_bytes: bool) -> None:
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(_build_byte_alphabet())
        }
        token_bytes = [None] * self.size
        for token, token_id in token_ids.items():
            is_literal = token in self._added or not as_bytes
            token_bytes[token_id] = (
                token.encode()
                if is_literal
                else token.translate(char_to_byte).encode("latin-1")
            )
        self.spellings = pa.array(token_bytes, pa.binary())
        self.separator = b"" if as_bytes else b" "

    def _normalize(self, text: str) -> str:
        return (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if the pair has no merge rule."""
        rank = self._slots.take(self._shift.take(left) + right)
        return np.where(self._slot_owner.take(rank) == left, rank, NO_MERGE)

    def plain_words(self, chunks: pa.Array) -> pa.Array:
        """Normalize each plain chunk to a single word."""
        return (
            chunks
            if self._normalizer is None
            else pc.utf8_lower(pc.ascii_ltrim(chunks, " "))
        )

    def symbols(self, text: str) -> list[int]:
        """Convert any text to symbol ids, with a boundary after each word. Added tokens are single-symbol words."""
        symbols = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                symbols += self._added[part], self.boundary
                continue
            for word, _ in self._pre_tokenizer.pre_tokenize_str(self._normalize(part)):
                symbols += map(self._inner.get, word[:-1])
                symbols += self._final[word[-1]], self.boundary
        return symbols
