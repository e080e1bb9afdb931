"""Connected components of many separate graphs.

Graphs whose edge count fits in one task are solved there with union-find. Larger ones are reduced
to stars by the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which needs few iterations even for long chains and never collects a node's neighbours.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from rollbook.operators.lookup import lookup, split_by_keys
from rollbook.settings import Settings
from rollbook.storage import materialize, materialize_step

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE = ["graph", "node"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Args:
        edges: ``graph``, and two distinct nodes of that graph, ``node`` and ``other``.

    Returns:
        ``graph``, ``node`` and ``root``, for every node that is not itself a root.
    """
    edges = materialize(_orient_edges(edges))
    edge_counts = edges.groupBy("graph").count()
    large_graphs = materialize(
        edge_counts.where(
            col("count") > Settings.of(edges.sparkSession).task_rows
        ).select("graph")
    )
    if large_graphs.isEmpty():
        stars = _run_union_find_per_graph(edges)
    else:
        large_graph_edges, small_graph_edges = split_by_keys(
            edges, large_graphs, spread_by=["node", "other"]
        )
        stars = _run_union_find_per_graph(small_graph_edges).unionByName(
            _reduce_to_stars(large_graph_edges)
        )
    return stars.withColumnRenamed("other", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger node to its smaller node and deduplicate."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.select("graph", *endpoints).distinct()


def _run_union_find_per_graph(edges: DataFrame) -> DataFrame:
    return edges.groupBy("graph").applyInPandas(_union_find, edges.schema)


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    parents = {}

    def find_root(node):
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for endpoints in zip(edges["node"], edges["other"]):
        min_root, max_root = sorted(map(find_root, endpoints))
        if min_root != max_root:
            parents[max_root] = min_root
    nodes = list(parents)
    return pd.DataFrame(
        {
            "graph": edges["graph"].iloc[0],
            "node": nodes,
            "other": list(map(find_root, nodes)),
        }
    )


def _reduce_to_stars(edges: DataFrame) -> DataFrame:
    while not _is_star_forest(edges):
        edges = materialize_step(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy(*_NODE).agg(F.min("other").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = lookup(
        edges, min_neighbours, ["graph", "other"], spread_by=["node"], how="left"
    )
    return joined.select(*_NODE, coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges), _NODE, spread_by=["other"])
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return joined.select(
        "graph", source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single outgoing edge or incoming edges, but not both."""
    endpoints = edges.select(*_NODE, lit(1).alias("points")).union(
        edges.select("graph", "other", lit(0))
    )
    degrees = endpoints.groupBy(*_NODE).agg(
        F.sum("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") > 0) & (col("edges") > 1)).isEmpty()
