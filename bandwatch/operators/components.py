"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
steps is logarithmic in the component size, and the number of edges never grows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from bandwatch.operators.lookup import join_lookup
from bandwatch.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (`node`, `other`) with its component's minimum id.

    Pass isolated nodes as self-loops.
    """
    canonical_edges = materialize(
        edges.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        ),
        "edges",
    )
    current_edges = canonical_edges.filter("node > other")
    while not _is_star_forest(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    self_loops = canonical_edges.selectExpr(
        "explode(array(node, other)) AS node"
    ).selectExpr("node", "node")
    return (
        current_edges.union(self_loops)
        .groupBy("node")
        .agg(F.min("other").alias("component"))
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum id, given undirected edges (src[i], dst[i])."""
    labels = np.arange(n_nodes)
    while True:
        new_labels = labels.copy()
        np.minimum.at(new_labels, src, labels[dst])
        np.minimum.at(new_labels, dst, labels[src])
        new_labels = new_labels[new_labels]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    neighbour_ranges = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("greatest"))
    )
    return neighbour_ranges.filter("least < node AND least < greatest").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("least")
    )
    return join_lookup(edges, min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    new_edges = _with_min_neighbour(_symmetrize_edges(edges)).filter("other > node")
    return materialize(
        new_edges.selectExpr("other AS node", "least AS other").distinct(), "edges"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = _with_min_neighbour(edges).selectExpr(
        "explode(array(node, other)) AS node", "least AS other"
    )
    return materialize(new_edges.filter("node > other").distinct(), "edges")
