"""Find tree roots and connected components in O(log depth) iterations.

Each iteration is materialized to shared storage. This truncates the query plan, and losing an
executor recomputes one task rather than the whole loop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import skew_aware_join
from tillbook.runtime import release_materialized, materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of every `node` using pointer jumping.

    Args:
        parents: One row per `node` with its `parent`: another node, or null for a root. A node
            whose ancestor chain contains a cycle gets a null root and depth.
    """
    is_root = F.col("parent").isNull()
    initial_state = parents.select(
        "node",
        F.coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("done"),
    )
    state = materialize(initial_state, "roots")
    prev_pending = None
    # Each iteration resolves a node while any can reach a root, so no progress implies cycles.
    while (pending := state.filter(~F.col("done")).count()) not in (0, prev_pending):
        prev_state = state
        state = materialize(_jump_pointers(state), "roots")
        prev_pending = pending
        release_materialized(prev_state)
    return state.select(
        "node",
        F.when(F.col("done"), F.col("ancestor")).alias("root"),
        F.when(F.col("done"), F.col("depth")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with the smallest node in its `component`.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees to
    their roots, then repeats on the edges between trees. Nodes with only self-loops are excluded.
    """
    edges, levels = _normalize_edges(edges), []
    while not edges.isEmpty():
        links = edges.select("high", "low").union(edges.select("low", F.lit(None)))
        parents = (
            links.toDF("node", "parent")
            .groupBy("node")
            .agg(F.min("parent").alias("parent"))
        )
        roots = find_roots(parents).select("node", "root")
        levels.append(roots)
        edges = _normalize_edges(_relabel(_relabel(edges, "high", roots), "low", roots))

    labels = levels.pop() if levels else edges
    while levels:
        labels = materialize(_relabel(levels.pop(), "root", labels), "components")
    return labels.toDF("node", "component")


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Point each unresolved node at its ancestor's ancestor, doubling the distance covered."""
    ancestors = state.toDF("ancestor", "next_ancestor", "steps", "reaches_root")
    updated = skew_aware_join(
        state.filter(~F.col("done")), ancestors, "ancestor"
    ).selectExpr(
        "node",
        "next_ancestor AS ancestor",
        "depth + steps AS depth",
        "reaches_root AS done",
    )
    return state.filter("done").union(updated).hint("rebalance")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
        "high", "low"
    )
    return materialize(
        ordered.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their labels, leaving unlabelled nodes unchanged."""
    joined = skew_aware_join(df, labels.toDF(column, "label"), column, "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(df.columns)
