"""Tests for skew-resistant joins and the graph algorithms built on them."""

import random
from itertools import pairwise

import pytest

from tests import plain
from tests.comparing import assert_rows_equal, get_executed_plan, collect_tuples
from tests.disk import find_leaked_shuffle_files, list_shuffle_files
from wordtide.operators.centrality import page_rank
from wordtide.operators.cooccurrence import find_cooccurrence_edges
from wordtide.operators.forests import connected_components, find_roots
from wordtide.operators.lookup import estimate_size_bytes, lookup
from wordtide.operators.prefilter import prefilter
from wordtide.settings import BROADCAST_BYTES, KEYS_PER_BLOCK


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_broadcasts_only_below_size_threshold(
    spark, configure, how, limit, join
):
    configure(BROADCAST_BYTES.key, limit)
    df = spark.range(90).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(-1, 40).selectExpr(
        "nullif(id, -1) AS key", "repeat('x', id) AS label"
    )
    joined = lookup(df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_rows_equal(
        joined,
        collect_tuples(
            df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
                lookup_df.key
            )
        ),
    )
    assert join in get_executed_plan(joined)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in prefilter(
            spark.range(200_000), spark.range(0, 200_000, 100), "id"
        ).collect()
    }
    assert candidate_ids >= set(range(0, 200_000, 100))
    assert len(candidate_ids) < 2100


def test_saturated_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("wordtide.operators.prefilter.SLOTS", 4)
    candidates = prefilter(spark.range(500), spark.range(450, 550), "id")
    assert {row.id for row in candidates.collect()} >= set(range(450, 500))


def test_size_estimate_includes_nested_columns(spark):
    df = spark.range(10).selectExpr(
        "array_repeat(named_struct('text', repeat('x', 1000)), 5) AS nested"
    )
    assert estimate_size_bytes(df) == pytest.approx(50_000, rel=0.1)


def test_root_table_size_is_reestimated_as_it_grows(spark, configure):
    configure(BROADCAST_BYTES.key, 10_000)
    edges = spark.range(1, 40).selectExpr(
        "string(id) AS node", "if(id = 1, repeat('0', 1000), '1') AS parent"
    )
    assert not find_roots(edges).is_small


@pytest.mark.parametrize("limit", [-1, 2**20])
def test_finds_roots_of_deep_chain_and_wide_star(spark, configure, limit):
    configure(BROADCAST_BYTES.key, limit)
    edges = (
        spark.range(1, 200)
        .filter("id != 100")
        .selectExpr("id AS node", "if(id < 100, id - 1, 100) AS parent")
    )
    expected = [(node, 0, node) for node in range(1, 100)] + [
        (node, 100, 1) for node in range(101, 200)
    ]
    assert_rows_equal(find_roots(edges).table, expected)


def test_connected_components_of_chains_with_random_node_ids(spark):
    nodes = random.Random(8).sample(range(1000), 150)
    edges = [
        tuple(sorted(pair))
        for chain in (nodes[:120], nodes[120:148], nodes[148:])
        for pair in pairwise(chain)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "low BIGINT, high BIGINT")
    )
    assert_rows_equal(
        actual.table,
        [
            (node, root)
            for node, root in plain.components(edges).items()
            if node != root
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_cooccurrence_edges_yield_same_components_as_all_frequent_pairs(spark, seed):
    rng = random.Random(seed)
    baskets = [
        rng.sample(range(1, 400), rng.choice([1, 2, 3, 3, 40])) + [0] * rng.randrange(2)
        for _ in range(40)
    ]
    baskets += [[500, 501, 502]] * 3 + [[600, 601], [600, 601, 602], []]
    edges = find_cooccurrence_edges(
        spark.createDataFrame([(basket,) for basket in baskets], "items ARRAY<INT>"),
        "items",
    )
    assert plain.components(collect_tuples(edges)) == plain.components(
        plain.find_frequent_pairs(baskets)
    )


def test_baskets_differing_by_one_unique_item_form_a_star_graph(spark):
    baskets = spark.range(300).selectExpr(
        "array_append(sequence(-40L, -1L), id) AS items"
    )
    assert_rows_equal(
        find_cooccurrence_edges(baskets, "items"),
        [(-40, item) for item in range(-39, 0)],
    )


def test_page_rank_handles_high_degree_hub(spark):
    edges = [(0, node) for node in range(1, 300)] + list(pairwise(range(290, 320)))
    scores = page_rank(
        spark.createDataFrame(edges, "low BIGINT, high BIGINT"),
        iterations=6,
        damping=0.85,
    )
    assert_rows_equal(scores, plain.page_rank(edges, iterations=6))


def test_multi_block_page_rank_avoids_edge_joins_and_leaks_no_shuffle_files(
    spark, configure, monkeypatch
):
    configure(KEYS_PER_BLOCK.key, 50)
    monkeypatch.delattr("wordtide.operators.lookup.LookupTable.attach")
    edges = [(0, node) for node in range(1, 200)] + list(pairwise(range(1, 200)))
    shuffle_files_before = list_shuffle_files(spark)
    scores = page_rank(
        spark.createDataFrame(edges, "low BIGINT, high BIGINT"),
        iterations=2,
        damping=0.85,
    )
    assert not find_leaked_shuffle_files(spark, shuffle_files_before)
    assert_rows_equal(scores, plain.page_rank(edges, iterations=2))
