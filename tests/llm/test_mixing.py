"""Test source mixing against a reference implementation of capped allocation and per-source Pareto sampling."""

import random
import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests import plain
from tests.comparing import assert_rows_equal, get_executed_plan, collect_tuples
from tests.llm.samples import assert_extra_columns_preserved, documents, create_df
from tests.samples import read_rows
from wordtide.llm import mixing, queries
from wordtide.llm.mixing import assign_cyclic_weights, plan_mix, repeat_documents


def allocate_with_caps(budget, weights, caps):
    """Allocate the budget by weight, redistributing the excess until no allocation exceeds its cap."""
    allocations = dict.fromkeys(caps, 0.0)
    pending = dict(weights)
    while pending:
        scale = budget / sum(pending.values())
        capped_keys = [
            key for key, weight in pending.items() if scale * weight > caps[key]
        ]
        if not capped_keys:
            return allocations | {
                key: scale * weight for key, weight in pending.items()
            }
        for key in capped_keys:
            allocations[key], budget = float(caps[key]), budget - caps[key]
            del pending[key]
    return allocations


def reference_copy_counts(sizes, uniforms, target):
    """Return the expected number of copies of each document in a single source."""
    full_copies, remainder = divmod(target, sum(sizes.values()))
    expected_words = allocate_with_caps(
        remainder, {doc_id: size**1.5 for doc_id, size in sizes.items()}, sizes
    )
    copies = dict.fromkeys(sizes, int(full_copies))

    def odds_ratio(doc_id):
        return (
            uniforms[doc_id]
            / (1 - uniforms[doc_id])
            * (sizes[doc_id] / expected_words[doc_id] - 1)
        )

    for doc_id in sorted(sizes, key=odds_ratio) if remainder else []:
        if sizes[doc_id] / 2 > remainder:
            break
        copies[doc_id] += 1
        remainder -= sizes[doc_id]
    return copies


def create_weights_df(spark, weights):
    return create_df(spark, weights, source="string", weight="double")


@pytest.mark.parametrize("bits_per_pass", [3, 7])
def test_sample_is_prefix_of_pareto_order(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(mixing, "RANK_BITS_PER_PASS", bits_per_pass)
    rng = random.Random(5)
    sources = {
        doc_id: rng.choice(["hot", "hot", "hot", "b", "c", None])
        for doc_id in range(900)
    }
    sizes = {doc_id: int(3000 ** rng.random()) for doc_id in sources}
    weights = {"hot": 2.0, "b": 9.0, "c": 3.0, None: 1.5}
    docs = documents(
        spark,
        [(doc_id, "w " * sizes[doc_id], sources[doc_id]) for doc_id in sources],
        source="string",
    )
    hashes = collect_tuples(docs.select("doc_id", xxhash64(lit(7), "doc_id", "text")))
    uniforms = {doc_id: value % 2**64 / 2**64 for doc_id, value in hashes}

    sizes_by_source = {
        name: {doc_id: sizes[doc_id] for doc_id in sources if sources[doc_id] == name}
        for name in weights
    }
    targets = allocate_with_caps(
        sum(sizes.values()),
        weights,
        {
            name: 2 * sum(doc_sizes.values())
            for name, doc_sizes in sizes_by_source.items()
        },
    )
    expected = [
        (doc_id, targets[name], copies)
        for name, doc_sizes in sizes_by_source.items()
        for doc_id, copies in reference_copy_counts(
            doc_sizes, uniforms, targets[name]
        ).items()
    ]
    plan_df = plan_mix(docs, create_weights_df(spark, weights.items()), seed=7)
    assert_rows_equal(plan_df.select("doc_id", "target", "copies"), expected)
    unsampled_sizes, sampled_sizes = (
        [sizes[row[0]] for row in expected if sources[row[0]] == "hot" and row[2] == n]
        for n in (0, 1)
    )
    assert np.mean(sampled_sizes) > 2 * np.mean(unsampled_sizes)


def test_handles_edge_case_rows_and_weights(spark, as_if_large):
    rows = [
        (1, None, "a"),
        (2, "x y", "a"),
        (2, "x y", "a"),
        (None, "w " * 100_000, "a"),
    ]
    rows += [
        (3, "", "wordless"),
        (4, "x", "unlisted"),
        (5, "x", "zero"),
        (6, "x", None),
    ]
    weights = create_weights_df(
        spark,
        [("a", 1), ("a", None), ("wordless", 5), ("zero", 0), (None, 1), ("absent", 9)],
    )
    plan_df = plan_mix(
        documents(spark, rows, source="string").withColumn("size", lit("clash")),
        weights,
        volume=3.0,
    )
    expected = [
        (doc_id, size, 200_008.0, 2)
        for doc_id, size in [(1, 0), (2, 2), (2, 2), (None, 100_000)]
    ]
    expected += [(3, 0, 0.0, 0), (4, 1, 0.0, 0), (5, 1, 0.0, 0), (6, 1, 2.0, 2)]
    assert_rows_equal(plan_df.select("doc_id", "size", "target", "copies"), expected)
    mixed = repeat_documents(plan_df).toArrow()
    assert_extra_columns_preserved(mixed)
    assert_rows_equal(
        mixed.select(["doc_id", "copy"]),
        [(doc_id, copy) for doc_id in (1, 2, 2, None, 6) for copy in (1, 2)],
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["B", "a", "\uffff", "\U0001f600", None]
    docs = documents(spark, [(1, "", name) for name in names * 2], source="string")
    assert_rows_equal(
        assign_cyclic_weights(docs, [5, 2, 1]), zip(names, cycle([5.0, 2.0, 1.0]))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.plan_standard_mix(documents(spark, [], source="string")).collect() == []
    )


def test_source_mixing_query_meets_targets_within_tolerance(spark, medium_tables):
    docs = read_rows(medium_tables, "documents")
    totals = Counter()
    sizes = {row["doc_id"]: len(plain.words(row["text"])) for row in docs}
    for row in docs:
        totals[row["source"]] += sizes[row["doc_id"]]
    weights = dict(zip(sorted(totals), cycle([5, 2, 1])))
    targets = allocate_with_caps(
        1.5 * totals.total(),
        weights,
        {source: 2 * size for source, size in totals.items()},
    )

    result = queries.source_mixing(spark, medium_tables)
    assert not re.search("Python|Arrow|Sort", get_executed_plan(result))
    expected = [
        (
            row["doc_id"],
            sizes[row["doc_id"]],
            totals[row["source"]],
            targets[row["source"]],
        )
        for row in docs
    ]
    assert_rows_equal(
        result.select("doc_id", "size", "source_size", "target"), expected
    )
    rows = result.collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
