"""Filters and aggregates for responses recorded in the voter file and the CRM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.times import is_on_or_after
from fieldtally.operators.contacts import filter_known_voters
from fieldtally.settings import Settings
from fieldtally.sources.schemas import VOTER_KEY


def shows_support(answer: Column, settings: Settings) -> Column:
    """Check whether an answer to the support question identifies a supporter."""
    return answer.isin(*settings.support_answers)


def is_qualifying_response(settings: Settings) -> Column:
    """Check whether a response is a supporter's answer to the support question since the cutoff."""
    return (
        (F.col("question_id") == settings.support_question)
        & shows_support(F.col("answer_id"), settings)
        & is_on_or_after("responded_at", settings.cutoff)
    )


def get_support_answers(voter_responses: DataFrame, settings: Settings) -> DataFrame:
    """Return known voters' non-null answers to the support question, with no date filter."""
    return filter_known_voters(voter_responses).where(
        (F.col("question_id") == settings.support_question)
        & F.col("answer_id").isNotNull()
    )


def support_answers(voter_responses: DataFrame, settings: Settings) -> DataFrame:
    """Return known voters' non-null answers to the support question on or after the cutoff."""
    answers = get_support_answers(voter_responses, settings)
    return answers.where(is_on_or_after("responded_at", settings.cutoff))


def get_latest_answers(answers: DataFrame) -> DataFrame:
    """Return each voter's latest ``answer_id`` and ``responded_at``. Null timestamps sort oldest."""
    return answers.groupBy(*VOTER_KEY).agg(
        latest_answer_agg().alias("answer_id"),
        F.max("responded_at").alias("responded_at"),
    )


def first_answer() -> Column:
    """Aggregate to the earliest answer, breaking ties by smallest id."""
    return F.min(F.struct("responded_at", "answer_id"))["answer_id"]


def latest_answer_agg(condition: Column | None = None) -> Column:
    """Aggregate to the latest answer that satisfies ``condition``, breaking ties by smallest id."""
    sort_key = F.struct("responded_at", F.bitwise_not("answer_id"), "answer_id")
    return F.max(sort_key if condition is None else F.when(condition, sort_key))[
        "answer_id"
    ]
