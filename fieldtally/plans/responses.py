"""Queries on survey responses and voter support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import any_true
from fieldtally.functions.times import before, is_on_or_after
from fieldtally.operators.responses import (
    get_support_answers,
    first_answer,
    is_qualifying_response,
    latest_answer_agg,
    get_latest_answers,
    shows_support,
    support_answers,
)
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY


def recent_responses(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return voter responses to any question on or after the cutoff."""
    responses = Campaign(spark, source, settings)["voter_responses"]
    return responses.where(is_on_or_after("responded_at", settings.cutoff))


def qualifying_responses(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the voter file and CRM responses that identify a supporter."""
    campaign = Campaign(spark, source, settings)
    voter_responses = campaign["voter_responses"].withColumn("origin", F.lit("voter"))
    crm_responses = campaign["crm_responses"].withColumn("origin", F.lit("crm"))
    return (
        voter_responses.unionByName(crm_responses, allowMissingColumns=True)
        .where(is_qualifying_response(settings))
        .select("origin", *VOTER_KEY, "responded_at", "answer_id")
    )


def response_kinds(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count response rows per state, classified as qualifying or by first exclusion reason."""
    kind = (
        F.when(F.col("responded_at").isNull(), "undated")
        .when(before("responded_at", settings.cutoff), "before_cutoff")
        .when(
            ~F.col("question_id").eqNullSafe(settings.support_question),
            "other_question",
        )
        .when(is_qualifying_response(settings), "qualifying")
        .otherwise("other_answer")
    )
    return (
        Campaign(spark, source, settings)["voter_responses"]
        .groupBy("state", kind.alias("kind"))
        .agg(F.count("*").alias("responses"))
    )


def supporter_counts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count voters per state who were asked about support, and those who ever expressed it."""
    answers = get_support_answers(
        Campaign(spark, source, settings)["voter_responses"], settings
    )
    return (
        answers.groupBy(*VOTER_KEY)
        .agg(any_true(shows_support(F.col("answer_id"), settings)).alias("supports"))
        .groupBy("state")
        .agg(F.count("*").alias("asked"), F.count_if("supports").alias("supporters"))
    )


def audience_latest_answers(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return each eligible voter with their latest support answer, or null if they have none."""
    campaign = Campaign(spark, source, settings)
    answers = get_support_answers(campaign["voter_responses"], settings)
    return campaign.eligible_voters().join(
        get_latest_answers(answers), VOTER_KEY, "left"
    )


def support_shifts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count voters asked more than once, by state and by first and latest support answer."""
    answers = support_answers(
        Campaign(spark, source, settings)["voter_responses"], settings
    )
    supported = shows_support(F.col("first_answer"), settings)
    supports_now = shows_support(F.col("last_answer"), settings)
    shift = (
        F.when(supported == supports_now, "same")
        .when(supports_now, "gained")
        .otherwise("lost")
    )
    return (
        answers.groupBy(*VOTER_KEY)
        .agg(
            first_answer().alias("first_answer"),
            latest_answer_agg().alias("last_answer"),
            (F.min("responded_at") < F.max("responded_at")).alias("asked_again"),
        )
        .where("asked_again")
        .groupBy("state", "first_answer", "last_answer")
        .agg(F.count("*").alias("people"))
        .withColumn("shift", shift)
    )
