"""Treatment effect estimates for a randomised trial of texts and calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import any_true, safe_divide
from fieldtally.operators.contacts import filter_known_voters
from fieldtally.operators.responses import shows_support
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY

CONTROL_ARM = "none"
TREATED_ARMS = ("text", "call")


def trial_effect_readout(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Estimate the effect of texts and calls on support: overall, by state and by segment.

    This is an intention-to-treat analysis: voters count in their assigned arm whether or not they
    answered the poll. Voters assigned to multiple arms are excluded. ``effect`` is the difference
    in support rate between treatment and control, and ``std_error`` is its unpooled standard
    error. Both are null for groups without controls.
    """
    campaign = Campaign(spark, source, settings)
    participants = (
        filter_known_voters(campaign["channel_trial"])
        .where(F.col("arm").isin(CONTROL_ARM, *TREATED_ARMS))
        .groupBy(*VOTER_KEY)
        .agg(
            F.collect_set("arm").alias("arms"),
            any_true(shows_support(F.col("answer_id"), settings)).alias("supports"),
        )
        .where(F.size("arms") == 1)
    )
    segments = (
        campaign["audience"]
        .groupBy(*VOTER_KEY)
        .agg(F.collect_set("segment").alias("segments"))
    )
    group_keys = F.concat(
        F.array(
            _build_group_key("all"), _build_group_key("state", state=F.col("state"))
        ),
        F.transform(
            F.coalesce("segments", F.array()),
            lambda segment: _build_group_key("segment", segment=segment),
        ),
    )
    group_cols = ["grain", "state", "segment"]
    is_control = F.col("arm") == CONTROL_ARM

    def control_total(measure: str) -> Column:
        return F.sum(F.when(is_control, F.col(measure)).otherwise(0)).over(
            Window.partitionBy(*group_cols)
        )

    p = safe_divide("supporters", "people")
    q = safe_divide("control_supporters", "control_people")
    variance = safe_divide(p * (1 - p), "people") + safe_divide(
        q * (1 - q), "control_people"
    )
    return (
        participants.join(segments, VOTER_KEY, "left")
        .select(F.inline(group_keys), F.col("arms")[0].alias("arm"), "supports")
        .groupBy(*group_cols, "arm")
        .agg(F.count("*").alias("people"), F.count_if("supports").alias("supporters"))
        .withColumns(
            {
                f"control_{measure}": control_total(measure)
                for measure in ("people", "supporters")
            }
        )
        .where(~is_control)
        .withColumns({"effect": p - q, "std_error": F.sqrt(variance)})
    )


def _build_group_key(
    grain: str, state: Column | None = None, segment: Column | None = None
) -> Column:
    values = {"grain": grain, "state": state, "segment": segment}
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in values.items())
    )
