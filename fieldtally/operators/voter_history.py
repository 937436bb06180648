"""Compute historical daily snapshots of the voter funnel in a single pass over the logs.

Voter flags are monotonic: once set, they stay set. The first day of each flag is found by applying
the ``voter_credit`` rules to cumulative aggregates, and each daily report counts the flags first
set on or before that day. Every window partition contains at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldtally.operators import funnel, voter_credit
from fieldtally.operators.funnel import FLAGS, MEASURES
from fieldtally.operators.voter_credit import VOTER_TIME_KEY
from fieldtally.settings import Settings
from fieldtally.sources.schemas import VOTER_KEY

_REPORT_GROUP_KEYS = ["in_total", "label", "segment"]


def get_first_flag_days(signals_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the first day each flag is set per voter; ``day`` is when a signal became known."""
    cumulative_signals_df = (
        signals_df.groupBy(*VOTER_TIME_KEY, "day")
        .agg(F.bit_or("signals").alias("signals"))
        .withColumn(
            "signals", F.bit_or("signals").over(_cumulative_window(VOTER_TIME_KEY))
        )
    )
    merge_fns = voter_credit.PROGRESS_MERGE_FUNCTIONS
    progress_df = (
        voter_credit.signals_to_progress(cumulative_signals_df)
        .groupBy(*VOTER_KEY, "day")
        .agg(*voter_credit.progress_aggregates())
        .withColumns(
            {
                name: merge(name).over(_cumulative_window(VOTER_KEY))
                for name, merge in merge_fns.items()
            }
        )
    )
    return (
        funnel.with_overall_flags(
            voter_credit.compute_progress_flags(progress_df, settings, "day")
        )
        .groupBy(*VOTER_KEY)
        .agg(*(F.min(F.when(F.col(flag), F.col("day"))).alias(flag) for flag in FLAGS))
    )


def build_daily_funnel(
    members_df: DataFrame,
    flag_days_df: DataFrame,
    report_dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Build the voter report for each of ``report_dates``, with a ``report_date`` column.

    ``members_df`` has ``(person_id, state, segment)`` rows, counted as in ``funnel.voter_funnel``.
    """
    person_id = F.col("person_id")
    state_key = F.when(~F.lit(settings.count_by_bare_id), F.col("state"))
    first_day_aggs = {name: F.array(F.min(name)) for name in MEASURES}
    first_day_aggs["attempted"] = F.collect_list("attempted")
    daily_increments_df = (
        members_df.distinct()
        .join(flag_days_df, VOTER_KEY, "left")
        .withColumn(
            "universe",
            F.when(person_id.isNotNull(), min(report_dates, default=settings.cutoff)),
        )
        .withColumn("in_total", F.explode(F.lit([False, True])))
        .withColumn("label", funnel.state_label(F.col("in_total"), settings))
        .groupBy(*_REPORT_GROUP_KEYS, person_id, state_key)
        .agg(F.array(*first_day_aggs.values()).alias("starts"))
        .select(*_REPORT_GROUP_KEYS, F.posexplode("starts").alias("measure", "days"))
        .withColumn("day", F.explode("days"))
        .groupBy(*_REPORT_GROUP_KEYS, "day")
        .agg(
            *(
                F.count(F.when(F.col("measure") == index, F.col("day"))).alias(name)
                for index, name in enumerate(first_day_aggs)
            )
        )
    )
    # Forward-fill each group's running totals until its next increment. Null days contribute zero.
    running_window = _cumulative_window(_REPORT_GROUP_KEYS)
    day = F.col("day")
    valid_until = F.col("until")
    report_date = F.col("report_date")
    return (
        daily_increments_df.withColumns(
            {name: F.sum(name).over(running_window) for name in MEASURES}
        )
        .withColumn("until", F.lead("day").over(running_window))
        .withColumn(
            "report_date", F.explode(F.lit(list(report_dates)).cast("array<date>"))
        )
        .where(
            (day.isNull() | (day <= report_date))
            & (valid_until.isNull() | (report_date < valid_until))
        )
        .select("report_date", F.col("label").alias("state"), "segment", *MEASURES)
    )


def _cumulative_window(partition_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("day")
