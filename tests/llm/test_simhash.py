"""Test that the SimHash trie join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests import plain
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.samples import EDGE_CASE_TEXTS, read_rows
from wordtide.llm import queries
from wordtide.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from wordtide.llm.trie_join import find_hamming_edges
from wordtide.llm.trie_walk import find_subtree_edges


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_hamming_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return plain.components(
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    )


def brute_force_clusters(rows):
    """Return each row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = find_hamming_components(set(fingerprints), 3)
    min_id_by_root = {}
    for doc_id, value in sorted(
        (row[0], value)
        for row, value in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ):
        min_id_by_root.setdefault(roots.get(value, value), doc_id)
    return [
        (row[0], value, min_id_by_root.get(roots.get(value, value)))
        for row, value in zip(rows, fingerprints, strict=True)
    ]


def generate_nearby_fingerprints(rng, count):
    """Return signed 64-bit fingerprints, most at a Hamming distance of 1 to 5 from a previously generated one."""
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 6)))
        fingerprints.append(
            rng.choice(
                [
                    rng.getrandbits(64),
                    fingerprints[0] ^ flip_mask,
                    rng.choice(fingerprints) ^ flip_mask,
                ]
            )
        )
    return sorted({value - 2**64 * (value >> 63) for value in fingerprints})


@pytest.mark.parametrize(
    ("distance", "subtree_keys"), [(1, 10_000), (3, 200), (4, 10_000)]
)
def test_edges_connect_all_fingerprints_within_hamming_distance(
    spark, distance, subtree_keys
):
    fingerprints = generate_nearby_fingerprints(random.Random(distance), 900)
    edges = find_hamming_edges(
        create_df(spark, zip(fingerprints), fingerprint="int64"), distance, subtree_keys
    )
    assert plain.components(collect_tuples(edges)) == find_hamming_components(
        fingerprints, distance
    )


def test_dense_cluster_returns_spanning_tree_instead_of_all_pairs():
    keys = np.arange(2**11, dtype=np.uint64)
    src, dst = find_subtree_edges(keys, keys, depth=0, max_distance=3)
    assert (src.tolist(), set(dst)) == (keys[1:].tolist(), {0})


def test_edge_case_fingerprints_and_clusters_match_reference(spark, as_if_large):
    rng = random.Random(4)
    original = generate_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "one TWO",
        "ONE\ttwo",
        "\xc9",
        "\xe9",
        generate_text(rng, 50_000),
    ]
    rows = list(
        enumerate(
            texts
            + [apply_random_edits(rng, original, edits % 9) for edits in range(40)],
            start=-5,
        )
    )
    rows += [
        (None, original),
        (None, "alone without an id"),
        rows[4],
        (3, "a reused id"),
    ]
    actual = collect_tuples(
        find_near_duplicate_groups(documents(spark, rows)).select(
            "doc_id", "fingerprint", "component_id"
        )
    )
    unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert sorted(unsigned, key=repr) == sorted(brute_force_clusters(rows), key=repr)


def test_deduplication_keeps_one_row_per_cluster(spark):
    expected = [
        (1, "a b c"),
        (2, None),
        (3, "repeated row"),
        (None, "no id"),
        (1, "a reused id"),
    ]
    duplicates = [
        (7, "A  B C"),
        (None, "a b c"),
        (8, " "),
        (3, "repeated row"),
        (3, "repeated row"),
    ]
    result = drop_near_duplicates(documents(spark, expected + duplicates)).toArrow()
    assert_extra_columns_preserved(result)
    assert_rows_equal(result.select(["doc_id", "text"]), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_query_matches_reference(spark, medium_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(medium_tables, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force_clusters(rows)
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, medium_tables), expected)
