"""Targeting operators for the voter audience, its carve-out, and the CRM's daily target list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.contacts import filter_known_voters
from fieldtally.settings import Settings
from fieldtally.sources.schemas import VOTER_KEY


def is_eligible(settings: Settings) -> Column:
    """Return whether an audience row is eligible under the district carve-out.

    The result is null, so a filter drops the row, when a required value is missing. State is always
    required, segment is required in the carve-out's state, and district is required when both the
    state and segment match the carve-out.
    """
    carve_out = settings.carve_out
    if carve_out is None:
        return F.when(F.col("state").isNotNull(), True)
    in_state = F.col("state") == carve_out.state
    in_segment = F.col("segment") == carve_out.segment
    return (
        F.when(~in_state, True)
        .when(in_state & ~in_segment, True)
        .when(in_state & in_segment, F.col("district").isin(*carve_out.districts))
    )


def crosswalk(audience: DataFrame) -> DataFrame:
    """Return the distinct mappings from vendor external ID to voter key, ignoring the carve-out."""
    return (
        filter_known_voters(audience)
        .where(F.col("external_id").isNotNull())
        .select("external_id", *VOTER_KEY)
        .distinct()
    )


def get_target_rows(target_exports: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(person_id, export_date)`` for the CRM report's subgroup, keeping duplicates."""
    in_subgroup = F.col("subgroup") == settings.target_subgroup
    return target_exports.where(in_subgroup & F.col("person_id").isNotNull()).drop(
        "subgroup"
    )


def get_targets_for_day(
    target_exports: DataFrame, day: Column, settings: Settings
) -> DataFrame:
    """Return the target subgroup's distinct ``person_id`` values in the export for ``day``."""
    day_targets = get_target_rows(target_exports, settings).where(
        F.col("export_date") == day
    )
    return day_targets.select("person_id").distinct()
