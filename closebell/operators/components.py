"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations grows with the logarithm of a component's size. Every step is an
aggregation or a join, so no task has to hold all neighbours of a high-degree node in memory.
"""

from pyspark.sql import DataFrame

from closebell.functions.sql import join_aggregate_skew_aware, summarize
from closebell.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns. Edge direction, duplicates and self-loops are ignored.
    """
    ordered = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    current_edges = materialize(ordered.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = summarize(endpoints, ["member"], points="any(points)", links="count(*)")
    return degrees.filter("points AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = summarize(edges, ["node"], least="min(root)").withColumnRenamed(
        "node", "root"
    )
    joined = join_aggregate_skew_aware(edges, min_neighbours, "root", "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate_skew_aware(
        edges, summarize(edges, ["node"], least="min(root)"), "node"
    )
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()
