"""Contact log operators: resolve lookup codes to names and deduplicate touches into attempts.

A *touch* is one logged text or call on or after the cutoff. Logs contain duplicate and corrected
rows, so an *attempt* is a distinct (voter, channel, timestamp) shared by one or more touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.codes import map_codes
from fieldtally.functions.measures import any_true
from fieldtally.functions.times import is_on_or_after
from fieldtally.operators.skew import broadcast_if_small
from fieldtally.settings import Settings
from fieldtally.sources.schemas import VOTER_KEY

ATTEMPT_KEY = [*VOTER_KEY, "channel", "touched_at"]


def is_text(settings: Settings) -> Column:
    return F.col("channel") == settings.text_channel


def is_call(settings: Settings) -> Column:
    return F.col("channel") == settings.call_channel


def is_touch(settings: Settings) -> Column:
    """Return whether a contact is a text or call dated on or after the cutoff."""
    is_text_or_call = F.col("channel").isin(
        settings.text_channel, settings.call_channel
    )
    return is_on_or_after("contacted_at", settings.cutoff) & is_text_or_call


def was_reached(settings: Settings) -> Column:
    """Return whether a contact resulted in a conversation. Never null."""
    return F.col("result").eqNullSafe(settings.reached_result)


def opted_out(settings: Settings) -> Column:
    """Return whether a contact resulted in an opt-out. Never null."""
    return F.col("result").eqNullSafe(settings.opt_out_result)


def committee_state(settings: Settings) -> Column:
    """Map a CRM contact's committee to its state or a placeholder label."""
    return map_codes(
        F.col("committee_id"), settings.committees, settings.other_committee_label
    )


def with_channel(contacts: DataFrame, contact_types: DataFrame) -> DataFrame:
    """Add the ``channel`` name from the contact type lookup; null for a null or unknown type."""
    return contacts.join(broadcast_if_small(contact_types), "contact_type_id", "left")


def with_result(contacts: DataFrame, results: DataFrame) -> DataFrame:
    """Add the ``result`` name from the results lookup; null for a null or unknown result ID."""
    return contacts.join(broadcast_if_small(results), "result_id", "left")


def touches(
    contacts: DataFrame, contact_types: DataFrame, settings: Settings
) -> DataFrame:
    """Return the texts and calls since the cutoff, with ``channel`` and ``touched_at`` columns."""
    return (
        with_channel(contacts, contact_types)
        .where(is_touch(settings))
        .withColumnRenamed("contacted_at", "touched_at")
    )


def filter_known_voters(df: DataFrame) -> DataFrame:
    """Drop rows with a null in the voter key, since they cannot match any voter."""
    return df.where(F.col("person_id").isNotNull() & F.col("state").isNotNull())


def attempts(named_touches: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate touches into attempts. An attempt is ``reached`` if any of its touches is."""
    return named_touches.groupBy(*ATTEMPT_KEY).agg(
        any_true(was_reached(settings)).alias("reached")
    )


def count_attempts_per_voter(named_touches: DataFrame, settings: Settings) -> DataFrame:
    """Count ``texts``, ``calls`` and ``reached`` attempts for each voter with a touch."""
    return (
        attempts(named_touches, settings)
        .groupBy(*VOTER_KEY)
        .agg(
            F.count_if(is_text(settings)).alias("texts"),
            F.count_if(is_call(settings)).alias("calls"),
            F.count_if("reached").alias("reached"),
            F.max("touched_at").alias("last_attempt_at"),
        )
    )


def channel_flags(settings: Settings) -> dict[str, Column]:
    """Return the funnel flag conditions for a single touch, keyed by flag name."""
    return {
        "texted": is_text(settings),
        "t_canvassed": is_text(settings) & was_reached(settings),
        "called": is_call(settings),
        "c_canvassed": is_call(settings) & was_reached(settings),
    }


def by_channel(
    value_name: str,
    text_value: Column | str,
    call_value: Column | str,
    settings: Settings,
) -> Column:
    """Explode into a text row and a call row, with ``channel`` and its value in ``value_name``."""
    channel_values = F.create_map(
        F.lit(settings.text_channel),
        text_value,
        F.lit(settings.call_channel),
        call_value,
    )
    return F.explode(channel_values).alias("channel", value_name)
