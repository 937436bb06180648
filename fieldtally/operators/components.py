"""Connected components by iterative randomised contraction.

Each iteration maps every node to the lowest-ranked node among itself and its neighbours, then
rewrites the edges to connect those representatives. With new random ranks each time, the graph
shrinks by a constant factor per iteration regardless of its shape, so even long chains converge in
O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

Every join is between two materialized tables. Both sides are therefore plain shuffles, which lets
adaptive query execution split the skewed partition of a hub node or a giant component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.sources.workspace import loop_tables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected edge list ``(a, b)``.

    The component ID is an arbitrary node in the component. Pass isolated nodes as self-loops. The
    first iteration ranks nodes by their natural order, so a star graph whose centre sorts first
    contracts in one iteration.
    """
    with loop_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.select("a", "b").distinct())
        mappings = []
        while True:
            mappings.append(checkpoint(_find_min_neighbours(edges, len(mappings))))
            edges = checkpoint(_contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break

        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = _relabel_components(mapping, checkpoint(labels))
        return materialize(labels)


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def node_rank(endpoint: str) -> Column:
        hash_value = F.xxhash64(endpoint, F.lit(iteration)) if iteration else F.lit(0)
        return F.struct(hash_value.alias("number"), F.col(endpoint).alias("holder"))

    min_rank = F.least(node_rank("a"), node_rank("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_rank.alias("ticket")
        )
        .groupBy("node")
        .agg(F.min("ticket")["holder"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _relabel_components(mapping: DataFrame, labels: DataFrame) -> DataFrame:
    return mapping.join(labels.toDF("component", "final"), "component", "left").select(
        "node", F.coalesce("final", "component").alias("component")
    )
