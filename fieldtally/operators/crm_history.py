"""Point-in-time CRM funnel flags for many dates, computed in a single pass over the logs.

Rerunning the report for each day would scan the logs once per day. Facts only accumulate, so it is
enough to compute each fact's *first-known date* per person and state, then derive a day's flags by
comparing those dates with that day. The attribution rules match ``crm_credit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.measures import is_true
from fieldtally.operators.contacts import channel_flags, committee_state, is_touch
from fieldtally.operators.funnel import FLAGS, with_overall_flags
from fieldtally.operators.responses import is_qualifying_response
from fieldtally.settings import Settings

_PERSON_STATE_KEY = ["person_id", "state"]


def flags_by_day(
    daily_targets: DataFrame,
    named_contacts: DataFrame,
    responses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return funnel flags for each day's targets in every state that had contacted them by then.

    Contacts count from their load date, and responses from their response date.
    """

    def is_known(fact: str) -> Column:
        return is_true(F.col(fact) <= F.col("export_date"))

    # Text credit is the only non-monotonic flag: a first call from another state reassigns it.
    is_reassigned = is_known("called_anywhere") & F.lit(
        settings.calling_states_take_text_credit
    )
    caller_credit = is_known("called") & is_known("support_on_any_text")
    flags = {
        **{flag: is_known(flag) for flag in channel_flags(settings)},
        "t_ids": F.when(is_reassigned, caller_credit).otherwise(
            is_known("support_on_text")
        ),
        "c_ids": is_known(
            "call_and_text" if settings.call_credit_needs_text else "support_on_call"
        ),
    }
    daily_flags = (
        _get_first_known_dates(_instants(named_contacts, responses, settings))
        .where(F.col("state").isin(settings.states))
        .join(daily_targets, "person_id")
        .where(is_known("contacted"))
        .withColumns(flags)
    )
    return with_overall_flags(daily_flags).select(
        "export_date", *_PERSON_STATE_KEY, *FLAGS
    )


def _instants(
    named_contacts: DataFrame, responses: DataFrame, settings: Settings
) -> DataFrame:
    """Return each fact's first-known date per person, state and touch timestamp."""
    load_date = F.to_date("loaded_at")
    supporter_answers = (
        responses.where(is_qualifying_response(settings))
        .select("person_id", F.col("responded_at").alias("at"))
        .distinct()
        .withColumn("answered_on", F.to_date("at"))
    )
    return (
        named_contacts.where(F.col("person_id").isNotNull())
        .groupBy(
            "person_id",
            committee_state(settings).alias("state"),
            F.when(is_touch(settings), F.col("contacted_at")).alias("at"),
        )
        .agg(
            F.min(load_date).alias("contacted"),
            *(
                F.min(F.when(is_touch(settings) & condition, load_date)).alias(flag)
                for flag, condition in channel_flags(settings).items()
            ),
        )
        .join(supporter_answers, ["person_id", "at"], "left")
        .withColumn(
            "support_on_text", _both_known_since(F.col("texted"), F.col("answered_on"))
        )
        .withColumn(
            "support_on_call", _both_known_since(F.col("called"), F.col("answered_on"))
        )
    )


def _get_first_known_dates(events: DataFrame) -> DataFrame:
    """Return one row per person and state with each fact's first-known date.

    Call credit requires a text at a different timestamp. The first-known text satisfies this for
    every call except one with the same timestamp, which uses the first-known text at any other.
    """
    base_facts = [
        "contacted",
        "t_canvassed",
        "called",
        "c_canvassed",
        "support_on_text",
    ]
    # Pre-aggregate events with the same first-known dates, so each window partition has at most
    # one row per state and date pair, even for a hot key such as a catch-all person ID.
    pre_aggregated = events.groupBy(
        *_PERSON_STATE_KEY, "texted", "support_on_call"
    ).agg(
        *_min_aggregates(*base_facts),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    person_window = Window.partitionBy("person_id")
    texted = F.col("texted")
    first_text = F.col("first_text")
    has_other_timestamp = (F.col("first_at") != first_text["first_at"]) | (
        F.col("last_at") != first_text["first_at"]
    )
    other_text_date = F.when(has_other_timestamp, first_text["texted"]).otherwise(
        F.min(F.when(has_other_timestamp, texted)).over(person_window)
    )
    text_sort_key = F.when(texted.isNotNull(), F.struct("texted", "first_at"))
    return (
        pre_aggregated.withColumns(
            {
                "first_text": F.min(text_sort_key).over(person_window),
                "called_anywhere": F.min("called").over(person_window),
                "support_on_any_text": F.min("support_on_text").over(person_window),
            }
        )
        .withColumn("other_text", other_text_date)
        .withColumn(
            "call_and_text",
            _both_known_since(F.col("support_on_call"), F.col("other_text")),
        )
        .groupBy(*_PERSON_STATE_KEY)
        .agg(
            *_min_aggregates(*base_facts, "texted", "support_on_call"),
            *_min_aggregates("call_and_text", "called_anywhere", "support_on_any_text"),
        )
    )


def _min_aggregates(*columns: str) -> list[Column]:
    return [F.min(column).alias(column) for column in columns]


def _both_known_since(left: Column, right: Column) -> Column:
    """Return the later of two first-known dates, or null if either is null."""
    return F.when(left >= right, left).when(left < right, right)
