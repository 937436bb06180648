"""Connected components by alternating large-star and small-star steps.

Both steps preserve connectivity and redirect edges towards the smallest node, until every component
is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The neighbours of
a high-degree node are never collected: their minimum is computed with a salted aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.skew import with_group_aggregates


def star_components(
    pairs: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(id, component)`` for each node in edges ``(a, b)`` that can reach a smaller node.

    ``component`` is the smallest reachable node. ``checkpoint`` writes each iteration's result to
    shared storage.
    """
    ordered = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = ordered.where(F.col("high") != F.col("low"))
    while True:
        edges = checkpoint(_small_star(_large_star(edges)))
        if _has_converged(edges):
            return edges.toDF("id", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    return (
        with_group_aggregates(
            symmetric_edges, ["node"], ["other"], least=(F.min, "other")
        )
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_group_aggregates(edges, ["high"], ["low"], least=(F.min, "low"))
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("edges") > 1)).count() == 0
