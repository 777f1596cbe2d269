"""Find tree roots and connected components in O(log depth) iterations.

Each iteration is materialized as a table rather than checkpointed. A checkpoint retains Spark's size estimate,
which grows exponentially with repeated self-joins until query planning alone takes minutes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from wordtide.operators.lookup import LookupTable
from wordtide.storage.scratch import materialize

# Several broadcast joins can run in a single stage, which reduces the number of iterations.
HOPS_WHEN_BROADCAST = 7


def find_roots(edges: DataFrame) -> LookupTable:
    """Resolve ``(node, parent)`` edges, which must be acyclic, to ``(node, root, depth)``.

    Uses pointer jumping: each iteration replaces a node's furthest known ancestor with that ancestor's own,
    at least doubling the distance covered. Roots have no parent edge and are omitted from the result.
    """
    pointers = LookupTable.of(
        edges.select(
            "node",
            col("parent").alias("root"),
            lit(1).cast("long").alias("depth"),
            lit(True).alias("open"),
        )
    )
    while not pointers.table.filter("open").isEmpty():
        ancestors = pointers.renamed(
            node="root", root="_next", depth="_steps", open="_next_open"
        )
        active = pointers.table.filter("open")
        for _ in range(HOPS_WHEN_BROADCAST if pointers.is_small else 1):
            active = ancestors.attach(
                active, ["root"], spread_by=["node"], how="left"
            ).select(
                "node",
                coalesce("_next", "root").alias("root"),
                (col("depth") + coalesce("_steps", lit(0))).alias("depth"),
                coalesce("_next_open", lit(False)).alias("open"),
            )
        pointers = LookupTable.of_stored(
            materialize(pointers.table.filter("NOT open").unionByName(active))
        )
    return LookupTable(pointers.table.drop("open"), pointers.is_small)


def connected_components(edges: DataFrame) -> LookupTable:
    """Map each node of ``(low, high)`` edges, where ``low < high``, to ``root``, the smallest node in its component.

    Each iteration hooks every node to its smallest neighbor and contracts the resulting trees, so the number of
    active nodes halves at least every two iterations. The roots themselves are omitted from the result.
    """
    edges = materialize(edges)
    parent_edges = [
        edges.select(col("high").alias("node"), col("low").alias("parent")).limit(0)
    ]
    while not edges.isEmpty():
        roots = find_roots(
            edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("parent"))
        )
        parent_edges.append(roots.table.select("node", col("root").alias("parent")))
        for endpoint in ("low", "high"):
            edges = roots.renamed(node=endpoint).attach(
                edges, [endpoint], spread_by=["low", "high"], how="left"
            )
            edges = edges.withColumn(endpoint, coalesce("root", endpoint)).select(
                "low", "high"
            )
        edges = edges.select(
            least("low", "high").alias("low"), greatest("low", "high").alias("high")
        )
        edges = materialize(edges.filter(col("low") < col("high")).distinct())
    roots = find_roots(reduce(DataFrame.unionByName, parent_edges))
    return LookupTable(roots.table.drop("depth"), roots.is_small)
