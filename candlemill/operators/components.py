"""Connected components of a graph, each labelled with its minimum node ID."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.formulas import to_named_columns
from candlemill.operators.skew import salted_join
from candlemill.storage.scratch import materialise

# Target number of edges for one task to contract in memory.
EDGES_PER_PART = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its component, as `parent`. Root nodes get no row.

    `edges` has the same two columns and is undirected. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, no
    adjacency lists are collected, and the number of iterations is logarithmic in the path length.
    """
    edges = edges.filter("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def contract_locally(edges: DataFrame) -> DataFrame:
    """Contract each bounded partition of `edges` into stars with the same components. Nodes must be integers.

    This drops redundant edges and shortens paths, which saves `find_connected_components` most of its iterations.
    """

    def to_stars(partition: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [partition["node"].to_numpy(), partition["parent"].to_numpy()],
            return_inverse=True,
        )
        roots = nodes[
            find_connected_components_local(endpoints.reshape(2, -1), len(nodes))
        ]
        return pa.table({"node": nodes, "parent": roots}).filter(nodes != roots)

    n_partitions = max(1, math.ceil(edges.count() / EDGES_PER_PART))
    partitioned = edges.selectExpr(
        "node", "parent", f"pmod(xxhash64(node, parent), {n_partitions}) AS part"
    )
    return materialise(
        partitioned.groupBy("part").applyInArrow(to_stars, "node long, parent long")
    )


def find_connected_components_local(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with its component's minimum, in memory, given a (2, n_edges) array of node indices."""
    labels = np.arange(n_nodes)
    while not np.array_equal(*(roots := labels[endpoints])):
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*to_named_columns(lowest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], spread_by="node", how="left")
    return materialise(joined.selectExpr("node", "coalesce(lowest, parent) AS parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _get_min_parents(edges), ["node"], spread_by="parent")
    return materialise(
        joined.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (vertex, has_parent)"
    )
    vertex_flags = endpoints.groupBy("vertex").agg(
        *to_named_columns(is_tangled="any(has_parent) AND count(*) > 1")
    )
    return vertex_flags.filter("is_tangled").isEmpty()
