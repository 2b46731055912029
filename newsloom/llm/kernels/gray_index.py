"""SimHash fingerprints and a paged index for Hamming distance search.

Fingerprints that are adjacent in Gray code order share most of their leading bits. Each index node summarizes a range
of fingerprints with a ``mask`` of their common bits and the ``pattern`` of those bits. A child's mask is a superset of
its parent's, so any bit that differs between two nodes also differs between all fingerprints in their subtrees.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from newsloom.llm.kernels.batches import to_list_array
from newsloom.llm.kernels.forest import UnionFind

PAGE_SCHEMA = "table int, mask long, pattern long, codes array<long>, nodes array<long>"
_PAIRS_PER_BATCH = 2**16


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute a signed 64-bit SimHash. Each bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def build_pages(entries: pa.RecordBatch, page_size: int) -> pa.RecordBatch:
    """Group sorted (``table``, ``code``, ``node``) entries into pages and record each page's common bits."""
    table = entries["table"].to_numpy()
    codes = entries["code"].to_numpy()
    table_ranges = pairwise([0, *np.flatnonzero(np.diff(table)) + 1, len(table)])
    starts = np.concatenate(
        [np.arange(start, stop, page_size) for start, stop in table_ranges]
    )
    all_set = np.bitwise_and.reduceat(codes, starts)
    any_set = np.bitwise_or.reduceat(codes, starts)
    offsets = np.append(starts, len(codes))
    list_columns = {
        "codes": to_list_array(codes, offsets),
        "nodes": to_list_array(entries["node"], offsets),
    }
    return pa.record_batch(
        {"table": table[starts], "mask": ~(all_set ^ any_set), "pattern": all_set}
        | list_columns
    )


def _build_tree_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the masks and patterns for each level of a page's tree, leaves first. Node i has children 2i and 2i + 1."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    for _ in range(height):
        masks, patterns = levels[-1]
        left = np.arange(0, len(masks), 2)
        right = np.minimum(left + 1, len(masks) - 1)
        parent_masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
        levels.append((parent_masks, patterns[left] & parent_masks))
    return levels


def find_close_pairs(
    first: np.ndarray, second: np.ndarray | None, key_bits: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of codes with equal leading ``key_bits`` and a Hamming distance of at most ``max_distance``.

    Compares two pages, or ``first`` with itself if ``second`` is None. Pairs are yielded in batches of bounded size.
    """
    is_self_join = second is None
    height = max(len(first), 0 if is_self_join else len(second)).bit_length()
    left_tree = _build_tree_levels(first, height)
    right_tree = left_tree if is_self_join else _build_tree_levels(second, height)
    stack = [(height, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, i, j = stack.pop()
        if level == 0:
            yield i, j
            continue
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_tree[level - 1],
            right_tree[level - 1],
        )
        i = (2 * i[:, None] + (0, 0, 1, 1)).ravel()
        j = (2 * j[:, None] + (0, 1, 0, 1)).ravel()
        is_valid = (i < len(left_masks)) & (j < len(right_masks))
        if is_self_join:
            is_valid &= i < j if level == 1 else i <= j
        i, j = i[is_valid], j[is_valid]
        diff_bits = (
            (left_patterns[i] ^ right_patterns[j]) & left_masks[i] & right_masks[j]
        )
        candidates = np.flatnonzero(
            (diff_bits < 2 ** (64 - key_bits))
            & (np.bitwise_count(diff_bits) <= max_distance)
        )
        for start in range(0, len(candidates), _PAIRS_PER_BATCH):
            batch = candidates[start : start + _PAIRS_PER_BATCH]
            stack.append((level - 1, i[batch], j[batch]))


def find_spanning_edges(
    page_pairs: pa.RecordBatch, key_bits: int, max_distance: int
) -> pa.RecordBatch:
    """Return spanning forest edges for close pairs within each page, or against ``other_codes`` when it is non-null."""
    edges = [np.zeros((2, 0), np.int64)]
    columns = (
        page_pairs[name] for name in ("codes", "nodes", "other_codes", "other_nodes")
    )
    for codes, nodes, other_codes, other_nodes in zip(*columns):
        first = codes.values.to_numpy().view(np.uint64)
        second = None
        node_ids = nodes.values.to_numpy()
        if other_codes.is_valid:
            second = other_codes.values.to_numpy().view(np.uint64)
            node_ids = np.append(node_ids, other_nodes.values)
        union_find = UnionFind(len(node_ids))
        for i, j in find_close_pairs(first, second, key_bits, max_distance):
            union_find.link(i, j if second is None else j + len(first))
        edges.append(
            np.stack([node_ids, node_ids[union_find.root]])[:, union_find.attached()]
        )
    return pa.record_batch(dict(zip(("node", "other"), np.concatenate(edges, axis=1))))
