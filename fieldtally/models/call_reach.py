"""Predict the probability that a call reaches the voter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import any_true
from fieldtally.functions.times import before, day_start, is_on_or_after
from fieldtally.models.logistic import LogisticModel, log2_bucket, traits
from fieldtally.operators.contacts import channel_flags, filter_known_voters
from fieldtally.operators.ordering import (
    preceding_count,
    preceding_max,
    aggregate_timeline,
)
from fieldtally.operators.timeline import to_events
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.workspace import materialize

# Additive smoothing: add this many pseudo-attempts, including one success, to each voter's history
# so that a single successful call does not give a 100% success rate.
IMAGINED_ATTEMPTS = 5
RATE_STEPS = 20


def call_reach_model(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Train a model on calls before the planning day and score the calls on or after it.

    The features are the hour of the call, the voter's segment and the outcomes of their strictly
    earlier texts and calls. ``reached`` is the true label, included for evaluation.
    """
    calls = materialize(_calls_with_history(Campaign(spark, source, settings)))
    features = traits(
        {
            "hour": F.when(F.col("at") != day_start("at"), F.hour("at")),
            "segment": F.col("known_segment"),
            "calls": log2_bucket("earlier_called"),
            "call_record": _success_rate_bucket(
                "earlier_c_canvassed", "earlier_called"
            ),
            "text_record": _success_rate_bucket(
                "earlier_t_canvassed", "earlier_texted"
            ),
        }
    )
    reached = F.col("c_canvassed")
    model = LogisticModel.fit(
        calls.where(before("at", settings.planning_day)), features, reached
    )
    return calls.where(is_on_or_after("at", settings.planning_day)).select(
        *VOTER_KEY,
        F.col("at").alias("contacted_at"),
        reached.alias("reached"),
        model.chance(features).alias("score"),
    )


def _calls_with_history(campaign: Campaign) -> DataFrame:
    """Return one row per call attempt, with the voter's segment and counts of earlier attempts.

    Audience rows are unioned into the timeline with null timestamps, so they sort first. This
    forward-fills the segment to every call without a second shuffle or a skewed join on a
    catch-all voter key.
    """
    flags = channel_flags(campaign.settings)
    voter_segments = filter_known_voters(campaign["audience"]).select(
        *VOTER_KEY, "segment"
    )
    history = to_events(campaign.named_touches, "touched_at", **flags).unionByName(
        voter_segments, allowMissingColumns=True
    )
    running_counts = {f"earlier_{flag}": preceding_count(F.col(flag)) for flag in flags}
    return aggregate_timeline(
        history,
        VOTER_KEY,
        ["at"],
        running={**running_counts, "known_segment": preceding_max(F.col("segment"))},
        fold=[
            *(any_true(flag).alias(flag) for flag in flags),
            F.min("segment").alias("segment"),
        ],
    ).where("called")


def _success_rate_bucket(successes_col: str, attempts_col: str) -> Column:
    return F.floor(
        RATE_STEPS
        * (F.col(successes_col) + 1)
        / (F.col(attempts_col) + IMAGINED_ATTEMPTS)
    )
