"""Hamming-distance similarity join of 64-bit fingerprints, implemented as a self-join of their binary trie.

Node pairs are traversed top-down. A pair is pruned once the Hamming distance between its two prefixes exceeds the
error budget. Spark traverses the top of the trie, a few levels per pass, until both subtrees of a pair are small;
skewed branches are simply expanded further. Each remaining pair is then traversed to its leaves in a single task.

Matching fingerprints differ by at most half the budget in at least one of their halves. As in the bidirectional trie
join of Wang, Feng and Li (2010), two tries are therefore used, one with each half as the prefix, and the prefix half
gets half the budget. At distance 3, a subtree at depth d is then paired with d others instead of about d**3 / 6.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from wordtide.llm.trie_walk import KEY_BITS, error_budget, find_subtree_edges
from wordtide.operators.lookup import lookup
from wordtide.storage.scratch import materialize

SUBTREE_KEYS = 2**15
LEVELS_PER_PASS = 4

_SIDES = ("left", "right")
_LEVEL = ("trie", "depth")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, subtree_keys: int = SUBTREE_KEYS
) -> DataFrame:
    """Return ``(low, high)`` edges between the distinct values of the BIGINT column ``fingerprint``.

    The edges yield the same connected components as the graph of all pairs within Hamming distance ``max_distance``.
    Each task emits only a spanning forest of its matches, to avoid listing every pair in a dense cluster.
    """
    fingerprint = F.col("fingerprint")
    keys = fingerprints.select(
        posexplode(array(fingerprint, _swap_halves(fingerprint))).alias("trie", "key")
    )
    pairs_by_depth = _traverse_top_levels(keys, max_distance, subtree_keys)
    pairs = reduce(DataFrame.unionByName, pairs_by_depth.values())
    node_keys = _get_subtree_keys(keys, pairs, list(pairs_by_depth))
    subtrees = node_keys.groupBy(*_LEVEL, "node").agg(collect_list("key").alias("keys"))

    def traverse_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, depth, *sides in zip(*batch.columns, strict=True):
                left, right = (side.values.to_numpy().view(np.uint64) for side in sides)
                src, dst = find_subtree_edges(left, right, depth.as_py(), max_distance)
                endpoints = {"one": src.view(np.int64), "other": dst.view(np.int64)}
                yield pa.record_batch({"trie": pa.repeat(trie, len(src)), **endpoints})

    pairs_with_keys = _join_node_values(pairs, subtrees, "keys").select(
        *_LEVEL, "left_keys", "right_keys"
    )
    edges = pairs_with_keys.mapInArrow(
        traverse_subtrees, "trie INT, one BIGINT, other BIGINT"
    )
    endpoints = [
        when(F.col("trie") == 0, F.col(col)).otherwise(_swap_halves(F.col(col)))
        for col in ("one", "other")
    ]
    return edges.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    ).distinct()


def _traverse_top_levels(
    keys: DataFrame, max_distance: int, subtree_keys: int
) -> dict[int, DataFrame]:
    """Return the unpruned node pairs that are small enough for a single task, keyed by depth.

    A node is identified by its prefix padded with zeros, the smallest possible key in its subtree.
    """
    pairs = keys.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) trie", "0 depth", "0L left", "0L right"
    )
    is_small = greatest("left_count", "right_count") <= subtree_keys
    small_pairs = {}
    for depth in range(0, KEY_BITS + 1, LEVELS_PER_PASS):
        sizes = _get_subtree_keys(keys, pairs, [depth]).groupBy(*_LEVEL, "node").count()
        flagged = materialize(
            _join_node_values(pairs, sizes, "count").select(
                *_LEVEL, *_SIDES, is_small.alias("small")
            )
        )
        small_pairs[depth], large_pairs = flagged.filter("small"), flagged.filter(
            "NOT small"
        )
        if large_pairs.isEmpty():
            break
        pairs = _expand_node_pairs(large_pairs, depth + LEVELS_PER_PASS, max_distance)
    return small_pairs


def _expand_node_pairs(pairs: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Expand each pair into its distinct descendant pairs at ``depth`` that are within the error budget."""
    for side in _SIDES:
        branches = f"sequence(0L, {2**LEVELS_PER_PASS - 1}L)"
        descendants = expr(
            f"transform({branches}, branch -> `{side}` | shiftleft(branch, {KEY_BITS - depth}))"
        )
        pairs = pairs.withColumn(side, explode(descendants))
    left, right = map(F.col, _SIDES)
    within_budget = bit_count(left.bitwiseXOR(right)) <= error_budget(
        depth, max_distance
    )
    ordered_pair = least(left, right).alias("left"), greatest(left, right).alias(
        "right"
    )
    return (
        pairs.filter(within_budget)
        .select("trie", lit(depth).alias("depth"), *ordered_pair)
        .distinct()
    )


def _get_subtree_keys(
    keys: DataFrame, pairs: DataFrame, depths: list[int]
) -> DataFrame:
    """Return the keys in the subtree of each ``node`` that appears in ``pairs``."""

    def get_ancestor(depth: int) -> Column:
        mask = lit(-1 << (KEY_BITS - depth) if depth else 0).cast("long")
        return struct(
            lit(depth).alias("depth"), F.col("key").bitwiseAND(mask).alias("node")
        )

    nodes = pairs.select(*_LEVEL, explode(array(*_SIDES)).alias("node")).distinct()
    key_ancestors = keys.select(
        "trie", "key", inline(array(*map(get_ancestor, depths)))
    )
    return lookup(
        key_ancestors, nodes, [*_LEVEL, "node"], spread_by=["key"], how="semi"
    )


def _join_node_values(pairs: DataFrame, nodes: DataFrame, value_col: str) -> DataFrame:
    """Join in node values as ``left_<value_col>`` and ``right_<value_col>``, dropping pairs with an empty node."""
    for side in _SIDES:
        side_nodes = nodes.withColumnsRenamed(
            {"node": side, value_col: f"{side}_{value_col}"}
        )
        pairs = pairs.join(side_nodes.hint("merge"), [*_LEVEL, side])
    return pairs


def _swap_halves(key: Column) -> Column:
    return shiftleft(key, KEY_BITS // 2).bitwiseOR(
        shiftrightunsigned(key, KEY_BITS // 2)
    )
