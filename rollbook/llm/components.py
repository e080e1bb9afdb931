"""Distributed connected components for a single graph of any size.

Each iteration sets every node's parent to its minimum neighbour, applies one step of pointer jumping
and moves the remaining edges to the parents, following Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (2019). Neighbours are only aggregated, never collected into lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from rollbook.llm.frames import skew_join
from rollbook.llm.scratch import ScratchSpace


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each node to the minimum node id in its connected component.

    Args:
        edges: ``id`` and ``other``, where ``other < id``.

    Returns:
        ``id`` and ``root`` for every non-root node.
    """
    while True:
        edges = scratch.table(_contract_edges(edges.select("id", "other")))
        (changed,) = edges.agg(bool_or("moved")).first()
        if not changed:
            return edges.select("id", col("other").alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("id").agg(F.min("other").alias("parent"))
    joined = skew_join(
        skew_join(edges, parents, "id"),
        parents.toDF("other", "beyond"),
        "other",
        "left",
    )
    src = when(col("other") == col("parent"), col("id")).otherwise(col("parent"))
    dst = coalesce("beyond", "other")
    changed = (col("other") != col("parent")) | col("beyond").isNotNull()
    return (
        joined.select(
            greatest(src, dst).alias("id"),
            least(src, dst).alias("other"),
            changed.alias("moved"),
        )
        .where(col("id") != col("other"))
        .groupBy("id", "other")
        .agg(bool_or("moved").alias("moved"))
    )
