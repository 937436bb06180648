"""Per-voter funnel progress and channel attribution for supporter identification.

Joining a voter's texts, calls and answers would produce a cross product. Instead, all three are
converted to *signals* and aggregated twice: per timestamp, to find answers that coincide with a
text or call, and then per voter. Both are plain aggregations, so a catch-all voter's rows are first
distributed by timestamp and then partially aggregated before the shuffle.

The result is one small *progress* row per voter. Merging progress rows is order-independent and
idempotent, which lets the incremental job reuse this code.
"""

from __future__ import annotations

from enum import IntFlag

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.codes import build_bitmask, has_any_bit
from fieldtally.functions.measures import is_true
from fieldtally.functions.times import is_on_or_after
from fieldtally.operators.contacts import (
    is_call,
    is_text,
    filter_known_voters,
    was_reached,
)
from fieldtally.operators.responses import is_qualifying_response
from fieldtally.settings import Settings
from fieldtally.sources.schemas import VOTER_KEY

VOTER_TIME_KEY = [*VOTER_KEY, "at"]
SIGNAL_SCHEMA = "person_id bigint, state string, at timestamp_ntz, signals int"

# ``first_at`` and ``last_at`` span a voter's plain texts and the calls that coincide with support.
PROGRESS_SCHEMA = "person_id bigint, state string, signals int, first_at timestamp_ntz, last_at timestamp_ntz"
PROGRESS_MERGE_FUNCTIONS = {"signals": F.bit_or, "first_at": F.min, "last_at": F.max}


class Signal(IntFlag):
    """Bit flags for a voter's activity. The values are persisted and must not be renumbered."""

    # Set by a single touch or response. A plain text is any text that is not a pledge.
    PLAIN_TEXT = 1 << 0
    UNDATED_PLAIN_TEXT = 1 << 1
    TEXT_REACHED = 1 << 2
    PLEDGE = 1 << 3
    PLEDGE_SINCE_CUTOFF = 1 << 4
    CALL = 1 << 5
    CALL_REACHED = 1 << 6
    ANY_ANSWER = 1 << 7
    SUPPORT = 1 << 8

    # Derived from signals that share a timestamp.
    SUPPORT_ON_TEXT = 1 << 9
    SUPPORT_ON_CALL = 1 << 10

    TEXT = PLAIN_TEXT | PLEDGE


def has(signal: Signal) -> Column:
    """Check whether a row's ``signals`` bitmask has any of the given flags set."""
    return has_any_bit("signals", signal)


def build_touch_signals(
    touches: DataFrame, settings: Settings, *extra_cols: Column
) -> DataFrame:
    """Return ``(person_id, state, at, signals, *extra_cols)`` for touches.

    ``touches`` must have ``channel`` and ``result`` columns.
    """
    is_pledge = is_text(settings) & F.col("result").eqNullSafe(settings.pledge_result)
    is_plain_text = is_text(settings) & ~is_pledge
    signals = {
        Signal.PLAIN_TEXT: is_plain_text,
        Signal.UNDATED_PLAIN_TEXT: is_plain_text & F.col("touched_at").isNull(),
        Signal.TEXT_REACHED: is_pledge | (is_text(settings) & was_reached(settings)),
        Signal.PLEDGE: is_pledge,
        Signal.PLEDGE_SINCE_CUTOFF: is_pledge
        & is_on_or_after("touched_at", settings.cutoff),
        Signal.CALL: is_call(settings),
        Signal.CALL_REACHED: is_call(settings) & was_reached(settings),
    }
    return _build_signal_rows(touches, "touched_at", signals, *extra_cols)


def build_answer_signals(
    responses: DataFrame, settings: Settings, *extra_cols: Column
) -> DataFrame:
    """Return ``(person_id, state, at, signals, *extra_cols)`` for responses since the cutoff."""
    signals = {
        Signal.ANY_ANSWER: F.lit(True),
        Signal.SUPPORT: is_qualifying_response(settings),
    }
    recent_responses = responses.where(is_on_or_after("responded_at", settings.cutoff))
    return _build_signal_rows(recent_responses, "responded_at", signals, *extra_cols)


def instants(touches: DataFrame, responses: DataFrame, settings: Settings) -> DataFrame:
    """Return one progress row per voter and event timestamp ``at``."""
    signals = build_touch_signals(touches, settings).unionByName(
        build_answer_signals(responses, settings)
    )
    return signals_to_progress(merge_signals(signals))


def merge_signals(signals: DataFrame) -> DataFrame:
    """Merge signal rows into one row per voter and timestamp."""
    return signals.groupBy(*VOTER_TIME_KEY).agg(F.bit_or("signals").alias("signals"))


def signals_to_progress(merged_signals: DataFrame) -> DataFrame:
    """Convert per-timestamp signals to progress rows, adding flags for co-occurring signals."""
    support_on_call = has(Signal.SUPPORT) & has(Signal.CALL)
    derived_signals = {
        Signal.SUPPORT_ON_TEXT: has(Signal.SUPPORT) & has(Signal.TEXT),
        Signal.SUPPORT_ON_CALL: support_on_call,
    }
    span_time = F.when(has(Signal.PLAIN_TEXT) | support_on_call, F.col("at"))
    signals = F.col("signals").bitwiseOR(build_bitmask(derived_signals))
    span_cols = {"first_at": span_time, "last_at": span_time}
    return merged_signals.withColumns({"signals": signals, **span_cols})


def progress(touches: DataFrame, responses: DataFrame, settings: Settings) -> DataFrame:
    """Return one progress row for each voter with a touch or a response."""
    return merge_progress(instants(touches, responses, settings))


def merge_progress(rows: DataFrame) -> DataFrame:
    """Merge progress rows into one row per voter."""
    return rows.groupBy(*VOTER_KEY).agg(*progress_aggregates())


def progress_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge progress rows."""
    return [
        agg_fn(name).alias(name) for name, agg_fn in PROGRESS_MERGE_FUNCTIONS.items()
    ]


def has_text_credit(settings: Settings) -> Column:
    """Check whether a voter pledged, or stated support at the same timestamp as a text.

    An undated or pre-cutoff pledge counts only if ``old_pledges_earn_credit`` is enabled and the
    voter has answered any question since the cutoff.
    """
    has_credit = has(Signal.SUPPORT_ON_TEXT | Signal.PLEDGE_SINCE_CUTOFF)
    if settings.old_pledges_earn_credit:
        has_credit |= has(Signal.PLEDGE) & has(Signal.ANY_ANSWER)
    return has_credit


def has_call_credit(settings: Settings) -> Column:
    """Check whether a voter stated support at the same timestamp as a call.

    With ``call_credit_needs_text``, the voter must also have a plain text at a different time. If
    both exist, some call and text differ in time unless all of them share a single timestamp.
    """
    if not settings.call_credit_needs_text:
        return has(Signal.SUPPORT_ON_CALL)
    times_differ = is_true(F.col("first_at") < F.col("last_at")) | has(
        Signal.UNDATED_PLAIN_TEXT
    )
    return has(Signal.SUPPORT_ON_CALL) & has(Signal.PLAIN_TEXT) & times_differ


def compute_progress_flags(
    progress_rows: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Return the voter key, any ``extra_cols`` and the per-channel funnel flags."""
    return progress_rows.select(
        *VOTER_KEY,
        *extra_cols,
        has(Signal.TEXT).alias("texted"),
        has(Signal.TEXT_REACHED).alias("t_canvassed"),
        has(Signal.CALL).alias("called"),
        has(Signal.CALL_REACHED).alias("c_canvassed"),
        has_text_credit(settings).alias("t_ids"),
        has_call_credit(settings).alias("c_ids"),
    )


def _build_signal_rows(
    rows: DataFrame, time_col: str, signals: dict[Signal, Column], *extra_cols: Column
) -> DataFrame:
    return filter_known_voters(rows).select(
        *VOTER_KEY,
        F.col(time_col).alias("at"),
        build_bitmask(signals).alias("signals"),
        *extra_cols,
    )
