"""Aggregate per-person flags into funnel report rows.

Each person is reduced to one row of flags before aggregation, so a report's ten distinct counts
become plain counts and rows are not expanded once per measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.measures import is_true
from fieldtally.functions.text import clip
from fieldtally.settings import Settings
from fieldtally.sources.schemas import VOTER_KEY

# Maps each funnel stage to its (text, call) flags.
STAGES = {
    "attempted": ("texted", "called"),
    "canvassed": ("t_canvassed", "c_canvassed"),
    "ids": ("t_ids", "c_ids"),
}
CHANNEL_FLAGS = [flag for stage_flags in STAGES.values() for flag in stage_flags]

# Listed in report column order.
CONTACT_FLAGS = [
    "attempted",
    "canvassed",
    "texted",
    "t_canvassed",
    "called",
    "c_canvassed",
]
FLAGS = [*CONTACT_FLAGS, "ids", "t_ids", "c_ids"]
MEASURES = ["universe", *FLAGS]


def with_overall_flags(df: DataFrame) -> DataFrame:
    """Add an overall (text or call) flag for each stage whose per-channel flags are present."""
    return df.withColumns(
        {
            stage: F.col(text_flag) | F.col(call_flag)
            for stage, (text_flag, call_flag) in STAGES.items()
            if text_flag in df.columns
        }
    )


def flag_members(members: DataFrame, voter_flags: DataFrame) -> DataFrame:
    """Deduplicate ``members`` and join each voter's flags, defaulting to false if unmatched."""
    flagged = members.distinct().join(voter_flags, VOTER_KEY, "left")
    filled = flagged.withColumns({flag: is_true(flag) for flag in CHANNEL_FLAGS})
    return with_overall_flags(filled).select(*members.columns, *FLAGS)


def get_earned_credits(flags: DataFrame) -> DataFrame:
    """Return ``(person_id, state, method)`` for each ``text`` or ``call`` credit earned."""
    methods = F.array(F.when(F.col("t_ids"), "text"), F.when(F.col("c_ids"), "call"))
    return flags.select(*VOTER_KEY, F.explode(methods).alias("method")).dropna(
        subset="method"
    )


def funnel_counts(flags: Sequence[str] = tuple(FLAGS)) -> list[Column]:
    """Return count aggregates for the ``universe`` and each flag. Assumes one row per person."""
    return [
        F.count("person_id").alias("universe"),
        *(F.count_if(f).alias(f) for f in flags),
    ]


def aggregate_by_state_with_totals(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], settings: Settings
) -> DataFrame:
    """Aggregate by state and ``keys``, and by ``keys`` alone as a total over all states.

    There is no grand total across ``keys``, and empty input produces no total row.
    """
    state = F.when(F.grouping("state") == 1, settings.total_label).otherwise(
        F.col("state")
    )
    grouped = df.groupingSets([["state", *keys], list(keys)], "state", *keys)
    labelled = grouped.agg(state.alias("label"), *aggregates)
    return labelled.withColumn("state", F.col("label")).drop("label")


def voter_funnel(members: DataFrame, settings: Settings) -> DataFrame:
    """Compute the ten funnel measures per state and segment, with a total row per segment.

    ``members`` has one row of flags per voter and segment. With ``count_by_bare_id``, an ID shared
    by two states counts once in a total, except in ``attempted``, where it counts twice.
    """
    in_total = F.col("in_total")
    state = F.col("state")
    label = state_label(in_total, settings)
    # Only totals and truncated labels can span several states, so only they can have duplicate IDs.
    # Other rows are grouped without their ID, which allows partial aggregation before the shuffle.
    may_span_states = in_total | (F.length(state) >= settings.state_width)
    bare_id = F.when(
        may_span_states & F.lit(settings.count_by_bare_id), F.col("person_id")
    )

    def deduplicated_count(measure: str) -> Column:
        if measure == "attempted":
            return F.col(measure)
        return F.least(measure, F.when(F.col("bare_id").isNotNull(), 1))

    return (
        members.withColumn("in_total", F.explode(F.lit([False, True])))
        .groupBy(in_total, label.alias("state"), "segment", bare_id.alias("bare_id"))
        .agg(*funnel_counts())
        .groupBy(in_total, "state", "segment")
        .agg(
            *(F.sum(deduplicated_count(measure)).alias(measure) for measure in MEASURES)
        )
        .drop("in_total")
    )


def state_label(in_total: Column, settings: Settings) -> Column:
    """Return the total label for total rows, otherwise the state truncated to the report width."""
    truncated = clip(F.col("state"), settings.state_width)
    return F.when(in_total, settings.total_label).otherwise(truncated)


def crm_funnel(members: DataFrame, settings: Settings) -> DataFrame:
    """Compute the ten funnel measures per state, with a total row that sums them.

    ``members`` has one row of flags per person and state.
    """
    labelled = members.withColumn("segment", F.lit(settings.crm_segment))
    return aggregate_by_state_with_totals(
        labelled, ["segment"], funnel_counts(), settings
    )


def lookup_key() -> Column:
    """Return the spreadsheet lookup key for a report row; null if the segment is null."""
    return F.concat("state", "segment")


def is_total(settings: Settings) -> Column:
    """Return whether a report row is a total over all states."""
    return F.col("state") == settings.total_label


def report_sort_order(settings: Settings) -> list[Column]:
    """Return the sort order: state rows before totals, then by state and segment, nulls last."""
    return [
        is_total(settings).asc(),
        F.asc_nulls_last("state"),
        F.asc_nulls_last("segment"),
    ]
