"""Fuzzy name matching by edit distance, without an all-pairs comparison.

Names within ``k`` edits of each other share a variant formed by deleting up to ``k`` characters
from each, and the deletion positions bound their distance (Bocek, Hunt and Stiller, "Fast
Similarity Search in Large Dictionaries", 2007). Among reference names with the same variant and
positions, only the first can be the best match. Each query therefore has few candidates, no matter
how many names are similar to it.

Long strings have too many variants, so they are split into ``k + 1`` segments instead, at least one
of which is unchanged after ``k`` edits (Li, Deng, Wang and Feng, "Pass-Join", 2011). Neither method
misses a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_SHORT_NAME = 40


def find_closest_spellings(
    queries: DataFrame, references: DataFrame, blocking_key: str, max_distance: int
) -> DataFrame:
    """Return ``(blocking_key, wanted, known, distance)`` for each query name with a close match.

    Both inputs are ``(blocking_key, name)``, and only names with the same blocking key are
    compared. The distance is the Levenshtein distance after trimming spaces and lower-casing. Ties
    go to the first reference name in code point order.
    """
    queries = _folded(queries, blocking_key, "wanted")
    references = _folded(references, blocking_key, "known")
    is_short = F.length("known_folded") <= LONGEST_SHORT_NAME
    query_length = F.length("wanted_folded")
    short_queries = queries.where(query_length <= LONGEST_SHORT_NAME + max_distance)
    long_queries = queries.where(query_length > LONGEST_SHORT_NAME - max_distance)
    candidates = _join_on_deletion_variants(
        short_queries, references.where(is_short), blocking_key, max_distance
    ).union(
        _join_on_substrings(
            long_queries, references.where(~is_short), blocking_key, max_distance
        )
    )
    return (
        candidates.distinct()
        .withColumn(
            "distance",
            F.levenshtein(
                _normalize_name("wanted"), _normalize_name("known"), max_distance
            ),
        )
        .where(F.col("distance") >= 0)
        .groupBy(blocking_key, "wanted")
        .agg(F.min(F.struct("distance", "known")).alias("best"))
        .select(blocking_key, "wanted", "best.known", "best.distance")
    )


def _join_on_deletion_variants(
    queries: DataFrame, references: DataFrame, blocking_key: str, max_distance: int
) -> DataFrame:
    reference_variants = (
        _generate_deletion_variants(references, "known", max_distance)
        .groupBy(blocking_key, "variant", "places")
        .agg(F.min("known").alias("known"))
    )
    query_variants = _generate_deletion_variants(queries, "wanted", max_distance)
    return query_variants.join(reference_variants, [blocking_key, "variant"]).select(
        blocking_key, "wanted", "known"
    )


def _generate_deletion_variants(
    names: DataFrame, name_col: str, max_deletions: int
) -> DataFrame:
    """Generate each ``variant`` within ``max_deletions``, with deletion positions in ``places``."""
    variant = F.col("variant")
    position = F.col("place")
    initial_cols = {
        "variant": F.col(f"{name_col}_folded"),
        "place": F.lit(1),
        "places": F.lit(""),
    }
    remaining_positions = F.when(
        position <= F.length(variant), F.sequence(position, F.length(variant))
    )
    deletion_cols = {
        "variant": F.coalesce(F.overlay(variant, F.lit(""), position, 1), variant),
        "places": F.concat_ws(" ", "places", position),
    }
    # A null position skips the deletion in this and all later iterations.
    next_positions = F.explode_outer(F.array_append(remaining_positions, F.lit(None)))
    names = names.withColumns(initial_cols)
    for _ in range(max_deletions):
        names = names.withColumn("place", next_positions).withColumns(deletion_cols)
    return names


def _join_on_substrings(
    queries: DataFrame, references: DataFrame, blocking_key: str, max_distance: int
) -> DataFrame:
    num_segments = max_distance + 1
    segment_index = F.col("piece")
    reference_length = F.col("known_length")
    start = F.floor(segment_index * reference_length / num_segments).cast("int")
    size = (
        F.floor((segment_index + 1) * reference_length / num_segments).cast("int")
        - start
    )

    reference_segments = (
        references.withColumn("known_length", F.length("known_folded"))
        .withColumn("piece", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("text", F.substring("known_folded", start + 1, size))
    )
    shifted_start = start + F.col("shift")
    query_length = F.length("wanted_folded")
    query_segments = (
        queries.select("*", F.inline(_candidate_alignments(max_distance)))
        .withColumn("known_length", query_length - F.col("growth"))
        .where(
            (reference_length >= 0)
            & (shifted_start >= 0)
            & (shifted_start + size <= query_length)
        )
        .withColumn("text", F.substring("wanted_folded", shifted_start + 1, size))
    )
    join_keys = [blocking_key, "known_length", "piece", "text"]
    return query_segments.join(reference_segments, join_keys).select(
        blocking_key, "wanted", "known"
    )


def _folded(names: DataFrame, blocking_key: str, name_col: str) -> DataFrame:
    return names.toDF(blocking_key, name_col).withColumn(
        f"{name_col}_folded", _normalize_name(name_col)
    )


def _normalize_name(name: str) -> Column:
    return F.lower(F.trim(name))


def _candidate_alignments(max_distance: int) -> Column:
    """Enumerate the possible offsets of an unchanged segment for each difference in name length.

    There is always an unchanged segment with no more edits than segments on each side of it.
    """
    return F.array(
        *(
            F.struct(
                F.lit(length_diff).alias("growth"),
                F.lit(segment_index).alias("piece"),
                F.lit(shift).alias("shift"),
            )
            for length_diff in range(-max_distance, max_distance + 1)
            for segment_index in range(max_distance + 1)
            for shift in range(-segment_index, segment_index + 1)
            if abs(length_diff - shift) <= max_distance - segment_index
        )
    )
