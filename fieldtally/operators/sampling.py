"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.ordering import number_rows_across_partitions


def flag_stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    one_in: int,
    seed: int,
) -> DataFrame:
    """Add a ``drawn`` flag that is true for exactly ``n // one_in`` of each stratum's ``n`` rows.

    Each stratum is sorted by a seeded hash of ``id_cols``, which must be unique within it, and
    every ``one_in``-th row is selected. All rows are equally likely to be selected, and the sample
    is independent of input order and partitioning.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    hashed = rows.withColumn(
        "_ticket", F.xxhash64(F.lit(seed).cast("bigint"), *id_cols)
    )
    return (
        number_rows_across_partitions(hashed, strata, ["_ticket", *id_cols], "_place")
        .withColumn("drawn", F.col("_place") % one_in == 0)
        .drop("_ticket", "_place")
    )
