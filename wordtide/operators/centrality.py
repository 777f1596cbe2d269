"""PageRank on a skewed undirected graph, where hub nodes may account for a large fraction of the edges.

Edges are partitioned evenly into the blocks of a ``KeyMatrix``, which spreads a hub's edges across all tasks. In each
iteration, a block receives one contribution per node, propagates it along its edges and returns a partial sum per node.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from wordtide.operators.key_matrix import ADDRESS_COLUMNS, Block, KeyMatrix
from wordtide.settings import KEYS_PER_BLOCK
from wordtide.storage.scratch import WorkingTable, short_lived_shuffles

# Each node has only one value, so a single task can handle the nodes of several blocks.
BLOCKS_PER_SHARD = 4


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over distinct ``(low, high)`` edges and return ``node``, ``degree`` and ``score``.

    Scores are initialized to 1 and always sum to the number of nodes.
    """
    with short_lived_shuffles(edges.sparkSession):
        endpoints = edges.select(array("low", "high").alias("ends"))
        block_size = 2 * KEYS_PER_BLOCK.get(edges.sparkSession)
        graph = KeyMatrix.of(
            endpoints,
            "ends",
            keys_per_block=block_size,
            blocks_per_shard=BLOCKS_PER_SHARD,
        )
        scores, scores_table = (
            graph.keys.select(*ADDRESS_COLUMNS, "uses", lit(1.0).alias("score")),
            WorkingTable(),
        )
        for _ in range(iterations):
            contribs = graph.sum_by_key(
                scores.selectExpr(*ADDRESS_COLUMNS, "score / uses AS share"),
                _propagate_scores,
                ["score"],
            )
            scores = scores_table.replace(
                contribs.withColumn("score", 1 - damping + damping * col("score"))
            )
    nodes = graph.keys.selectExpr(*ADDRESS_COLUMNS, "key AS node", "uses AS degree")
    return nodes.join(scores.hint("shuffle_hash"), ADDRESS_COLUMNS).select(
        "node", "degree", "score"
    )


def _propagate_scores(edges: Block) -> list[np.ndarray]:
    (contribs,), low, high = edges.values, edges.codes[::2], edges.codes[1::2]
    return [
        np.bincount(low, contribs[high], len(contribs))
        + np.bincount(high, contribs[low], len(contribs))
    ]
