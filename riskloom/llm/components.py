"""Distributed connected components for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.skew import with_group_aggregate
from riskloom.sources.workspace import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in a two-column ``edge_list``.

    The root is the smallest node in the component. The algorithm alternates large-star and
    small-star steps (Kiveris et al., 2014). The edge count never grows, and a path graph converges
    in a logarithmic number of iterations. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edge_list.toDF("a", "b").filter("a != b")
    edges = checkpoint(
        valid_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find within a task, updating ``roots`` in place to each component's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(edges.union(edges.select("other", "node")))
    larger_neighbours = symmetric_edges.filter("other > node")
    return larger_neighbours.selectExpr(
        "other AS node", "least(node, smallest) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node_expr = "if(other = smallest, node, other) AS node"
    return _with_min_neighbour(edges).selectExpr(node_expr, "smallest AS other")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, "node", "other", F.min("other").alias("smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single smaller neighbour or only larger ones."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, other, 0, 1) AS (node, above, below)"
    )
    degrees = endpoints.groupBy("node").agg(
        (F.sum("above") + F.max("below")).alias("roles")
    )
    return degrees.filter("roles > 1").count() == 0
