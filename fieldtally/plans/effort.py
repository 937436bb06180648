"""Outreach effort queries: contact frequency, reach rates, call priority and opt-out compliance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import any_true, is_true, safe_divide
from fieldtally.functions.times import day_start, is_on_or_after
from fieldtally.operators.contacts import (
    attempts,
    channel_flags,
    count_attempts_per_voter,
    is_call,
    is_text,
    is_touch,
    opted_out,
    was_reached,
)
from fieldtally.operators.ordering import (
    preceding_count,
    preceding_sum,
    expand_range,
    aggregate_timeline,
    number_rows_across_partitions,
)
from fieldtally.operators.timeline import (
    count_true_flags,
    to_events,
    last_flagged_time,
    build_timeline,
)
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY


def call_queue(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Rank each state's unreached eligible voters by fewest attempts, then oldest last attempt.

    Voters who have ever opted out are excluded.
    """
    campaign = Campaign(spark, source, settings)
    unreached_df = (
        campaign.eligible_voters()
        .join(
            count_attempts_per_voter(campaign.named_touches, settings),
            VOTER_KEY,
            "left",
        )
        .join(campaign.opt_outs, VOTER_KEY, "left_anti")
        .fillna(0, ["texts", "calls", "reached"])
        .where(F.col("reached") == 0)
        .withColumn("attempts", F.col("texts") + F.col("calls"))
        .select("state", "person_id", "attempts", "last_attempt_at")
    )
    sort_cols = ["attempts", "last_attempt_at", "person_id"]
    return number_rows_across_partitions(unreached_df, ["state"], sort_cols, "position")


def contact_frequency(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count voters by segment and number of texts and calls, including those with no attempts."""
    campaign = Campaign(spark, source, settings)
    return (
        campaign.eligible_voters("segment")
        .join(
            count_attempts_per_voter(campaign.named_touches, settings),
            VOTER_KEY,
            "left",
        )
        .fillna(0, ["texts", "calls"])
        .groupBy("segment", "texts", "calls")
        .agg(
            F.count("*").alias("people"),
            F.count_if(F.col("reached") > 0).alias("reached"),
        )
    )


def channel_overlap(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count voters by segment and exact combination of channels attempted since the cutoff."""
    campaign = Campaign(spark, source, settings)
    # The size of each voter's collect_set is bounded by the channel lookup table.
    channel_mix = F.array_join(F.sort_array(F.collect_set("channel")), "|")
    voter_channels_df = (
        campaign.with_names(campaign.known_contacts)
        .where(
            is_on_or_after("contacted_at", settings.cutoff)
            & F.col("channel").isNotNull()
        )
        .groupBy(*VOTER_KEY)
        .agg(
            channel_mix.alias("channels"),
            any_true(was_reached(settings)).alias("reached"),
        )
    )
    return (
        campaign.eligible_voters("segment")
        .join(voter_channels_df, VOTER_KEY, "left")
        .fillna({"channels": ""})
        .groupBy("segment", "channels")
        .agg(F.count("*").alias("people"), F.count_if("reached").alias("reached"))
    )


def attempts_until_reached(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Compute the reach rate by channel and attempt number among voters not yet reached.

    Voters are pre-aggregated by attempt count to keep the window partitions small: ``n`` total
    attempts produce at most ``sqrt(2n)`` distinct counts.
    """
    voter_channel_key = [*VOTER_KEY, "channel"]
    timeline_df = aggregate_timeline(
        Campaign(spark, source, settings).named_touches.withColumn(
            "hit", was_reached(settings)
        ),
        voter_channel_key,
        ["touched_at"],
        running={"reached_before": preceding_count(F.col("reached"))},
        fold=[F.bool_or("hit").alias("reached")],
    )
    attempt_histogram_df = (
        timeline_df.where(F.col("reached_before") == 0)
        .groupBy(*voter_channel_key)
        .agg(F.count("*").alias("length"), F.bool_or("reached").alias("reached"))
        .groupBy("channel", "length")
        .agg(F.count("*").alias("runs"), F.count_if("reached").alias("successes"))
    )
    channel_window = Window.partitionBy("channel").orderBy("length")
    preceding_window = channel_window.rowsBetween(Window.unboundedPreceding, -1)
    total_voters = F.sum("runs").over(Window.partitionBy("channel"))
    attempt_ranges_df = attempt_histogram_df.withColumns(
        {
            "first_no": F.lag("length", default=0).over(channel_window) + 1,
            "everyone": total_voters,
            "people": total_voters
            - F.coalesce(F.sum("runs").over(preceding_window), F.lit(0)),
            "reached_before": F.coalesce(
                F.sum("successes").over(preceding_window), F.lit(0)
            ),
        }
    )
    reached_count = F.when(
        F.col("attempt_no") == F.col("length"), F.col("successes")
    ).otherwise(0)
    return expand_range(
        attempt_ranges_df, F.col("first_no"), F.col("length"), "attempt_no"
    ).select(
        "channel",
        "attempt_no",
        "people",
        reached_count.alias("reached"),
        (reached_count / F.col("people")).alias("reach_rate"),
        ((F.col("reached_before") + reached_count) / F.col("everyone")).alias(
            "cumulative_rate"
        ),
    )


def over_contacted_people(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    at_least: int = 4,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return voters whose peak text and call count in a sliding window is ``at_least`` or more.

    Each attempt adds 1 at its timestamp and subtracts 1 once the window duration, ``within``, has
    elapsed. A running sum of these deltas avoids recounting the window for every attempt.
    """
    is_expiry = F.col("lapsed")
    touches_df = Campaign(spark, source, settings).touches
    events_df = to_events(
        touches_df.withColumn("lapsed", F.explode(F.lit([False, True]))),
        F.when(is_expiry, F.col("touched_at") + within).otherwise(F.col("touched_at")),
        texted=is_text(settings) & ~is_expiry,
        called=is_call(settings) & ~is_expiry,
        text_lapses=is_text(settings) & is_expiry,
        call_lapses=is_call(settings) & is_expiry,
    )
    new_attempts = count_true_flags("texted", "called")
    delta = new_attempts - count_true_flags("text_lapses", "call_lapses")
    rolling_count = F.col("load_before") + delta
    return (
        build_timeline(events_df, running={"load_before": preceding_sum(delta)})
        .where(new_attempts > 0)
        .groupBy(*VOTER_KEY)
        .agg(
            F.max(rolling_count).alias("peak_attempts"),
            F.min(F.struct(-rolling_count, "at"))["at"].alias("peak_at"),
            F.sum(new_attempts).alias("total_attempts"),
        )
        .where(F.col("peak_attempts") >= at_least)
    )


def contacts_after_opt_out(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return voters who were texted or called after opting out.

    Opt-outs from any channel apply, including those before the cutoff.
    """
    campaign = Campaign(spark, source, settings)
    is_dated_opt_out = opted_out(settings) & F.col("contacted_at").isNotNull()
    touches_and_opt_outs_df = campaign.with_names(campaign.known_contacts).where(
        is_touch(settings) | is_dated_opt_out
    )
    timeline_df = build_timeline(
        to_events(
            touches_and_opt_outs_df,
            "contacted_at",
            texted=is_touch(settings) & is_text(settings),
            called=is_touch(settings) & is_call(settings),
            opted_out=is_dated_opt_out,
        ),
        running={"earlier_opt_outs": preceding_count(F.col("opted_out"))},
    )
    is_after_opt_out = F.col("earlier_opt_outs") > 0
    event_time = F.col("at")
    texted_after = is_after_opt_out & F.col("texted")
    called_after = is_after_opt_out & F.col("called")
    return (
        timeline_df.groupBy(*VOTER_KEY)
        .agg(
            F.min(F.when(F.col("opted_out"), event_time)).alias("opted_out_at"),
            F.count_if(texted_after).alias("texts_after"),
            F.count_if(called_after).alias("calls_after"),
            F.max(F.when(texted_after | called_after, event_time)).alias(
                "last_attempt_at"
            ),
        )
        .where(F.col("last_attempt_at").isNotNull())
    )


def call_reach_by_hour(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Compute call reach rate and lift over the state's rate by weekday (1 is Monday) and hour.

    Calls timestamped exactly at midnight were logged without a time of day and are excluded.
    """
    calls_df = Campaign(spark, source, settings).named_touches.where(
        is_call(settings) & (F.col("touched_at") != day_start("touched_at"))
    )
    state_window = Window.partitionBy("state")
    state_rate = F.sum("reached").over(state_window) / F.sum("calls").over(state_window)
    return (
        attempts(calls_df, settings)
        .groupBy(
            "state",
            (F.weekday("touched_at") + 1).alias("weekday"),
            F.hour("touched_at").alias("hour"),
        )
        .agg(F.count("*").alias("calls"), F.count_if("reached").alias("reached"))
        .withColumn("reach_rate", safe_divide("reached", "calls"))
        .withColumn("lift", safe_divide("reach_rate", state_rate))
    )


def text_before_call_lift(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    within: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Compare per-state reach rates of calls with (warm) and without (cold) a recent prior text."""
    touches_df = Campaign(spark, source, settings).named_touches
    timeline_df = build_timeline(
        to_events(touches_df, "touched_at", **channel_flags(settings)),
        running={"last_text_at": last_flagged_time("texted")},
    )
    is_warm = is_true(F.col("last_text_at") + within >= F.col("at"))
    is_reached = F.col("c_canvassed")
    lift = safe_divide(
        safe_divide("warm_reached", "warm_calls"),
        safe_divide("cold_reached", "cold_calls"),
    )
    return (
        timeline_df.where("called")
        .groupBy("state")
        .agg(
            F.count_if(is_warm).alias("warm_calls"),
            F.count_if(is_warm & is_reached).alias("warm_reached"),
            F.count_if(~is_warm).alias("cold_calls"),
            F.count_if(~is_warm & is_reached).alias("cold_reached"),
        )
        .withColumn("lift", lift)
    )
