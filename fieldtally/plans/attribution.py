"""Gaps in the report's exact-timestamp attribution, and alternative attribution models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators import voter_credit
from fieldtally.operators.contacts import by_channel, is_call, is_text
from fieldtally.operators.ordering import preceding_count
from fieldtally.operators.timeline import to_events, last_flagged_time, build_timeline
from fieldtally.operators.voter_credit import Signal, has
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY


def answered_attempts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return logged texts and calls that match a supporter response on voter and timestamp."""
    touches_df, answers_df = _build_touch_and_answer_events(
        Campaign(spark, source, settings)
    )
    return (
        touches_df.unionByName(answers_df, allowMissingColumns=True)
        .groupBy(*VOTER_KEY, F.col("at").alias("matched_at"))
        .agg(
            *(F.bool_or(flag).alias(flag) for flag in ("texted", "called", "supports"))
        )
        .where("supports")
        .select("*", by_channel("matched", "texted", "called", settings))
        .where("matched")
        .select(*VOTER_KEY, "channel", "matched_at")
    )


def uncredited_supporters(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return uncredited supporters, classified by how close in time a touch was to a response."""
    campaign = Campaign(spark, source, settings)
    has_touch = has(Signal.TEXT | Signal.CALL)
    voters_df = (
        voter_credit.instants(
            campaign.all_touches, campaign["voter_responses"], settings
        )
        .groupBy(*VOTER_KEY, F.to_date("at"))
        .agg(
            *voter_credit.progress_aggregates(),
            F.min(F.when(has(Signal.SUPPORT), F.col("at"))).alias("first_answer_at"),
        )
        .groupBy(*VOTER_KEY)
        .agg(
            *voter_credit.progress_aggregates(),
            F.min("first_answer_at").alias("first_answer_at"),
            F.bool_or(has(Signal.SUPPORT) & has_touch).alias("on_day_of_touch"),
        )
    )
    has_credit = voter_credit.has_text_credit(settings) | voter_credit.has_call_credit(
        settings
    )
    reason = (
        F.when(has(Signal.SUPPORT_ON_CALL), "call_without_text")
        .when(F.col("on_day_of_touch"), "same_day")
        .when(has_touch, "other_day")
        .otherwise("no_touch")
    )
    return voters_df.where(has(Signal.SUPPORT) & ~has_credit).select(
        *VOTER_KEY, "first_answer_at", reason.alias("reason")
    )


def last_touch_attribution(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    within: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Attribute each supporter response to the latest logged text or call at or before it.

    ``within`` is the lookback window. Texts take precedence over calls with the same timestamp.
    Unmatched responses are kept with a null ``channel`` and ``touched_at``.
    """
    timeline_df = build_timeline(
        *_build_touch_and_answer_events(Campaign(spark, source, settings)),
        running={
            "last_text_at": last_flagged_time("texted"),
            "last_call_at": last_flagged_time("called"),
        },
    )

    def get_latest_touch_time(flag_col: str, prev_time_col: str) -> Column:
        event_time = F.col("at")
        return F.when(F.col(flag_col), event_time).when(
            F.col(prev_time_col) + within >= event_time, F.col(prev_time_col)
        )

    text_at = get_latest_touch_time("texted", "last_text_at")
    call_at = get_latest_touch_time("called", "last_call_at")
    touched_at = F.greatest(text_at, call_at)
    channel = F.when(touched_at == text_at, settings.text_channel).when(
        touched_at == call_at, settings.call_channel
    )
    return timeline_df.where("supports").select(
        *VOTER_KEY,
        F.col("at").alias("responded_at"),
        channel.alias("channel"),
        touched_at.alias("touched_at"),
    )


def shared_touch_attribution(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Compute linear multi-touch attribution by state and channel.

    Credit is split equally among all attempts at or before a voter's first supporter response.
    """
    timeline_df = build_timeline(
        *_build_touch_and_answer_events(Campaign(spark, source, settings)),
        running={"earlier_support": preceding_count(F.col("supports"))},
    )
    channel_mix_df = (
        timeline_df.where(F.col("earlier_support") == 0)
        .groupBy(*VOTER_KEY)
        .agg(
            F.count_if("texted").alias("texts"),
            F.count_if("called").alias("calls"),
            F.bool_or("supports").alias("supports"),
        )
        .where("supports")
        .groupBy("state", "texts", "calls")
        .agg(F.count("*").alias("supporters"))
    )
    attempt_count = F.col("supporters") * F.col("attempts_each")
    return (
        channel_mix_df.select(
            "*", by_channel("attempts_each", "texts", "calls", settings)
        )
        .where(F.col("attempts_each") > 0)
        .groupBy("state", "channel")
        .agg(
            F.sum(attempt_count).alias("attempts"),
            F.sum("supporters").alias("supporters"),
            F.sum(attempt_count / (F.col("texts") + F.col("calls"))).alias("credit"),
        )
    )


def _build_touch_and_answer_events(campaign: Campaign) -> tuple[DataFrame, DataFrame]:
    settings = campaign.settings
    return (
        to_events(
            campaign.touches,
            "touched_at",
            texted=is_text(settings),
            called=is_call(settings),
        ),
        to_events(campaign.supporter_answers, "responded_at", supports=F.lit(True)),
    )
