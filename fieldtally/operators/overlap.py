"""Pairwise membership overlap between a small number of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.operators.skew import get_shuffle_partitions


def compute_group_overlap(rows: DataFrame, member: str, group: str) -> DataFrame:
    """Return ``(group_a, group_b, size_a, size_b, shared, jaccard)`` for overlapping groups.

    To avoid a self-join on members, each member is aggregated to its set of groups, identical sets
    are counted, and only distinct sets are exploded into pairs. Every pair is an output row, so a
    set's size is bounded by the square root of twice the output row count. The pairs of a single
    set, such as that of a member of every group, are generated across many tasks.
    """
    group_sets = (
        rows.dropna(subset=[member, group])
        .groupBy(member)
        .agg(F.array_sort(F.collect_set(group)).alias("groups"))
        .groupBy("groups")
        .agg(F.count("*").alias("members"))
    )
    # Also pair each group with itself to compute its size in the same pass.
    remaining_groups = F.slice("groups", F.col("place") + 1, F.size("groups"))
    pairs = (
        group_sets.select("*", F.posexplode("groups").alias("place", "group_a"))
        .select("group_a", remaining_groups.alias("partners"), "members")
        .repartition(get_shuffle_partitions(rows), "partners")
        .select("group_a", F.explode("partners").alias("group_b"), "members")
        .groupBy("group_a", "group_b")
        .agg(F.sum("members").alias("shared"))
    )
    group_size = F.max(F.when(F.col("group_a") == F.col("group_b"), F.col("shared")))
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        pairs.select(
            "group_a",
            "group_b",
            group_size.over(Window.partitionBy("group_a")).alias("size_a"),
            group_size.over(Window.partitionBy("group_b")).alias("size_b"),
            "shared",
        )
        .where(F.col("group_a") < F.col("group_b"))
        .withColumn("jaccard", F.col("shared") / union_size)
    )
