"""Distributed connected components, without collecting the edges or a whole component on one machine."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in one task's edge list and, for each, the smallest node reachable through those edges.

    Emitting this instead of the edges preserves connectivity with one row per node rather than one per pair.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return nodes, nodes[root]


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each linked ``node`` with the smallest node in its ``component``. That root node has no row of its own.

    Edges are undirected. Duplicate edges, self-loops and edges with a null endpoint are ignored. The algorithm
    alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star forest, which takes at
    most O(log^2 n) iterations. Each iteration is materialized to shared storage.
    """
    edges = materialize(_to_canonical_edges(links, F.col(src_col), F.col(dst_col)))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _to_canonical_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return edges.distinct()


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_skewed(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_skewed(edges, _get_min_neighbours(edges, "high"), ["high"])
    src = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(F.col("low"))
    return _to_canonical_edges(joined, src, F.col("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
