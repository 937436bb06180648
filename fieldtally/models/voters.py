"""Voter profiles and model features derived from the audience table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.contacts import filter_known_voters
from fieldtally.sources.schemas import VOTER_KEY


def build_voter_profiles(audience: DataFrame) -> DataFrame:
    """Deduplicate to one row per voter, taking the minimum ``segment`` and ``district``."""
    return (
        filter_known_voters(audience)
        .groupBy(*VOTER_KEY)
        .agg(F.min("segment").alias("segment"), F.min("district").alias("district"))
    )


def profile_features() -> dict[str, Column]:
    """Return the feature columns for the output of ``build_voter_profiles``.

    District is paired with state because district numbers are only unique within a state.
    """
    return {
        "segment": F.col("segment"),
        "state": F.col("state"),
        "district": F.struct("state", "district"),
    }
