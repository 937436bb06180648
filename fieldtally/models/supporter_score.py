"""Supporter score model: predicts each voter's probability of being a supporter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.times import before, is_on_or_after
from fieldtally.models.logistic import LogisticModel, log2_bucket, traits
from fieldtally.models.voters import profile_features, build_voter_profiles
from fieldtally.operators.contacts import count_attempts_per_voter, filter_known_voters
from fieldtally.operators.responses import latest_answer_agg, shows_support
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.workspace import materialize


def supporter_score_model(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Train on surveyed voters and predict the probability of support for the whole audience.

    ``known_label`` is the training label, taken from a voter's latest answer between the cutoff
    and the planning day. ``later_label`` is the evaluation label, taken from their latest answer
    since then. The features are segment, state, district, any pre-cutoff answer, and the number of
    failed attempts before the planning day.
    """
    campaign = Campaign(spark, source, settings)
    prior_touches = campaign.named_touches.where(
        before("touched_at", settings.planning_day)
    )
    failed_attempts = count_attempts_per_voter(prior_touches, settings).select(
        *VOTER_KEY, (F.col("texts") + F.col("calls") - F.col("reached")).alias("misses")
    )
    voters = materialize(
        build_voter_profiles(campaign["audience"])
        .join(
            _answers_by_period(campaign["voter_responses"], settings), VOTER_KEY, "left"
        )
        .join(failed_attempts, VOTER_KEY, "left")
    )
    features = traits(
        {
            **profile_features(),
            "old_answer": F.col("old_answer"),
            "misses": log2_bucket("misses"),
        }
    )
    label = F.col("known_label")
    model = LogisticModel.fit(voters.where(label.isNotNull()), features, label)
    score = model.chance(features)
    return voters.select(*VOTER_KEY, "known_label", "later_label", score.alias("score"))


def _answers_by_period(responses: DataFrame, settings: Settings) -> DataFrame:
    since_cutoff = is_on_or_after("responded_at", settings.cutoff)
    known = before("responded_at", settings.planning_day)
    return (
        filter_known_voters(responses)
        .where(
            (F.col("question_id") == settings.support_question)
            & F.col("answer_id").isNotNull()
        )
        .groupBy(*VOTER_KEY)
        .agg(
            latest_answer_agg(known & ~since_cutoff).alias("old_answer"),
            shows_support(latest_answer_agg(known & since_cutoff), settings).alias(
                "known_label"
            ),
            shows_support(latest_answer_agg(~known & since_cutoff), settings).alias(
                "later_label"
            ),
        )
    )
