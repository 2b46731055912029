"""Test SimHash fingerprints, near-duplicate groups and connected components against brute-force results."""

import random

import pytest
import xxhash

from newsloom.llm import jobs
from newsloom.llm.components import connected_components, with_component_root
from newsloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_fingerprint_edges,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    min_component_ids,
    generate_text,
    table,
    sort_rows,
)


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _expected_groups(rows):
    fingerprints = [_fingerprint(row[1]) for row in rows]
    ids = [row[0] for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_component_ids(
                ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
            ),
        )
    )


def test_connected_components_of_long_path_and_star_graphs(spark, without_broadcasts):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
        (-3, 5000),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(1001, 2000), 1000
    ) | {5000: -3}


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(page_size=13),
        SimHashSettings(max_distance=7, key_blocks=1, page_size=50),
    ],
    ids=str,
)
def test_index_components_match_brute_force_hamming_search(spark, settings):
    rng = random.Random(1)

    def flip_random_bits(value, count, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    centres = [0, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    boundary_cases = [
        flip_random_bits(centre, settings.max_distance + i % 2)
        for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[2], rng.randint(1, 9), bit_width=40)
        for _ in range(400)
    ]
    fingerprints = sorted({*centres, *boundary_cases, *dense_cluster})
    nodes = [value - 2**64 * (value >> 63) for value in fingerprints]
    expected = min_component_ids(
        nodes,
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count()
        <= settings.max_distance,
    )

    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    assert dict(
        with_component_root(
            nodes_df, find_fingerprint_edges(nodes_df, settings)
        ).collect()
    ) == dict(zip(nodes, expected))


def test_groups_near_duplicates_alongside_many_exact_duplicates(
    spark, without_broadcasts
):
    texts = [generate_text(0, 50)] * 40 + [
        replace_random_words(generate_text(n % 10 + 1, 400), n, edits=n // 20)
        for n in range(80)
    ]
    rows = list(zip(random.Random(2).sample(range(1000), 120), texts))
    actual = group_near_duplicates(table(spark, rows)).collect()
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sort_rows(_expected_groups(rows))
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


def test_job_groups_edge_case_rows(spark, odd_dir):
    expected = (
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in _expected_groups(EDGE_CASE_ROWS)
    )
    assert sort_rows(jobs.simhash_groups(spark, odd_dir).collect()) == sort_rows(
        expected
    )


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    odd_docs, without_broadcasts, capsys
):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (2, 3) and row[:2] != (None, generate_text(8))
    }
    assert sort_rows(row[:4] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )
    deduplicated_df.explain()
    assert "Exchange" not in capsys.readouterr().out.split("Join")[0]


def test_handles_empty_input(no_docs):
    assert group_near_duplicates(no_docs).collect() == []


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(
    crowded_docs, capsys
):
    deduplicated_df = drop_near_duplicates(crowded_docs)
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        set(crowded_docs.collect())
    )
    deduplicated_df.explain()
    assert "partial_first" in capsys.readouterr().out.split("Union")[1]
