"""Build a single ordered event timeline for each voter.

Lookups such as "the latest text before this call" are usually written as a range join, which pairs
every call with every text for a catch-all voter. Instead, all event types are unioned into one
timeline, with running aggregates over the preceding timestamps.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.codes import build_bitmask, has_any_bit
from fieldtally.operators.ordering import (
    RunningAggregate,
    preceding_max,
    aggregate_timeline,
)
from fieldtally.sources.schemas import VOTER_KEY


def to_events(rows: DataFrame, time_col: Column | str, **flags: Column) -> DataFrame:
    """Convert rows to ``(person_id, state, at)`` events with the given named flags."""
    event_time = F.col(time_col) if isinstance(time_col, str) else time_col
    return rows.select(
        *VOTER_KEY,
        event_time.alias("at"),
        *(flag.alias(name) for name, flag in flags.items()),
    )


def build_timeline(
    *event_dfs: DataFrame, running: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Merge ``to_events`` outputs into one row per voter and timestamp, with running aggregates.

    A flag is true if any event at that timestamp sets it. Running aggregates may reference ``at``
    and the flags, and cover strictly earlier timestamps.
    """
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), event_dfs)
    flags = [column for column in events.columns if column not in (*VOTER_KEY, "at")]
    bits = {flag: 1 << i for i, flag in enumerate(flags)}
    # Each boolean takes eight bytes in a shuffled row, so pack the flags into a single bitmask.
    packed = build_bitmask({bit: F.col(flag) for flag, bit in bits.items()})
    unpacked = [
        F.bool_or(has_any_bit("flags", bit)).alias(flag) for flag, bit in bits.items()
    ]
    return aggregate_timeline(
        events.select(*VOTER_KEY, "at", packed.alias("flags")),
        VOTER_KEY,
        ["at"],
        running,
        unpacked,
    )


def last_flagged_time(flag: Column | str) -> RunningAggregate:
    """Take the latest preceding timestamp at which ``flag`` is true; null if there is none."""
    return preceding_max(
        F.when(F.col(flag) if isinstance(flag, str) else flag, F.col("at"))
    )


def count_true_flags(*flags: str) -> Column:
    """Count how many of the given flags are true in a row."""
    return reduce(lambda a, b: a + b, (F.col(flag).cast("bigint") for flag in flags))
