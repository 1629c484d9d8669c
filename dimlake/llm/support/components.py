"""Connected components: within one task by pointer jumping, across tasks by star contraction."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.workspace import Store


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest whose nodes point directly to their component's minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node in a two-column edge table.

    The root is the smallest node of the component. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until only stars remain, which takes few iterations even for a long chain.
    High-degree nodes are safe from skew: a node's neighbours are only combined in a partially
    aggregated minimum and in a join that Spark can split.
    """
    edges = edges.toDF("node", "other").filter("node != other")
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbour_bounds = store(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("low"), F.max("other").alias("high")
            )
        )
        if neighbour_bounds.filter("low < node AND low != high").isEmpty():
            return neighbour_bounds.filter("low < node").selectExpr(
                "node", "low AS root"
            )
        large_star = store(
            symmetric_edges.filter("other > node")
            .join(neighbour_bounds, "node")
            .selectExpr("other AS node", "least(node, low) AS other")
            .distinct()
        )
        min_neighbours = store(
            large_star.groupBy("node").agg(F.min("other").alias("low"))
        )
        siblings = (
            large_star.join(min_neighbours, "node")
            .filter("other != low")
            .select("other", "low")
        )
        edges = store(min_neighbours.union(siblings).toDF("node", "other").distinct())
