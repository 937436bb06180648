"""Daily and weekly outreach trends and forecasts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import any_true, total, sum_if
from fieldtally.functions.times import (
    before,
    duration_hours,
    is_on_or_after,
    week_start,
)
from fieldtally.operators.contacts import (
    is_call,
    is_text,
    filter_known_voters,
    was_reached,
)
from fieldtally.operators.coverage import coverage_by_day
from fieldtally.operators.ordering import (
    with_running_aggregates,
    preceding_count,
    preceding_sum,
    group_sum,
)
from fieldtally.operators.timeline import (
    count_true_flags,
    to_events,
    last_flagged_time,
    build_timeline,
)
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY

DAYS_PER_WEEK = 7


def daily_cumulative_progress(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return cumulative voters attempted and reached by logged touches, per state and day."""
    campaign = Campaign(spark, source, settings)
    return coverage_by_day(
        campaign.eligible_voters(),
        campaign.named_touches,
        {"attempted": F.lit(True), "reached": was_reached(settings)},
        settings.cutoff,
        settings.final_day,
    )


def progress_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    days: int = 14,
) -> DataFrame:
    """Forecast the number of voters attempted in each state by the final day.

    The daily pace is the slope of a least-squares fit to the cumulative counts over the last
    ``days`` days, ending on the planning day. The forecast assumes that this pace stays constant.
    """
    if days < 2:
        raise ValueError("a pace needs at least two days")
    campaign = Campaign(spark, source, settings)
    last_day = settings.planning_day
    first_day = last_day - timedelta(days=days - 1)
    touches_to_date = campaign.touches.where(
        before("touched_at", last_day + timedelta(days=1))
    )
    daily_counts = coverage_by_day(
        campaign.eligible_voters(),
        touches_to_date,
        {"attempted": F.lit(True)},
        first_day,
        last_day,
    )

    def centered_offset(day: Column) -> Column:
        """Return half-days from the midpoint: integers summing to 0, so flat data has slope 0."""
        return F.datediff(day, F.lit(first_day)) + F.datediff(day, F.lit(last_day))

    offset = centered_offset(F.col("day"))
    slope = 2 * F.sum(offset * F.col("attempted")) / F.sum(offset * offset)
    projected = (
        F.avg("attempted") + slope * centered_offset(F.lit(settings.final_day)) / 2
    )
    return daily_counts.groupBy("state", "universe").agg(
        F.max("attempted").alias("attempted"),
        slope.alias("daily_pace"),
        F.least(projected, F.col("universe").cast("double")).alias("projected"),
    )


def rolling_week_reach(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count attempts and voters attempted and reached per state over a rolling seven-day window.

    Each voter is counted once per window, at their first attempt in it. The gap in days since
    the previous attempt determines whether an attempt is the first, so attempts are pre-aggregated
    by that gap and only the counts are exploded across the seven windows.
    """
    touches = Campaign(spark, source, settings).named_touches.where(
        before("touched_at", settings.final_day + timedelta(days=1))
    )
    flags = {
        "texted": is_text(settings),
        "called": is_call(settings),
        "reached": was_reached(settings),
    }
    timeline = build_timeline(
        to_events(touches, "touched_at", **flags),
        running={
            "attempted_at": last_flagged_time(F.lit(True)),
            "reached_at": last_flagged_time("reached"),
        },
    )

    def capped_days_since(time_col: str) -> Column:
        return F.least(F.datediff("at", time_col), F.lit(DAYS_PER_WEEK))

    def is_first_in_window(gap_col: str) -> Column:
        return F.col(gap_col) + F.col("days_later") >= DAYS_PER_WEEK

    return (
        timeline.groupBy(
            "state",
            "reached",
            F.to_date("at").alias("attempt_day"),
            capped_days_since("attempted_at").alias("attempt_gap"),
            capped_days_since("reached_at").alias("reach_gap"),
        )
        .agg(
            F.sum(count_true_flags("texted", "called")).alias("attempts"),
            F.count("*").alias("count"),
        )
        .withColumn("days_later", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .groupBy("state", F.date_add("attempt_day", "days_later").alias("day"))
        .agg(
            F.sum("attempts").alias("attempts"),
            sum_if(is_first_in_window("attempt_gap"), "count").alias("attempted"),
            sum_if(F.col("reached") & is_first_in_window("reach_gap"), "count").alias(
                "reached"
            ),
        )
        .where(F.col("day") <= settings.final_day)
    )


def weekly_channel_activity(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count weekly contacts and people per channel in both logs, with week-over-week change."""
    campaign = Campaign(spark, source, settings)
    voter_log = campaign["voter_contacts"].withColumn("origin", F.lit("voter"))
    # CRM people are keyed by id alone, so a constant empty state lets them use the voter key.
    crm_log = campaign["crm_contacts"].withColumns(
        {"origin": F.lit("crm"), "state": F.lit("")}
    )
    contacts = (
        campaign.with_names(voter_log.union(crm_log.select(voter_log.columns)))
        .where(is_on_or_after("contacted_at", settings.cutoff))
        .withColumn("week_start", week_start("contacted_at"))
    )
    group_cols = ["origin", "channel", "week_start"]
    contact_counts = contacts.groupBy(*group_cols).agg(
        F.count_distinct("contact_id").alias("contacts")
    )
    people_counts = (
        filter_known_voters(contacts)
        .groupBy(*group_cols, *VOTER_KEY)
        .agg(any_true(was_reached(settings)).alias("reached"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("people"), F.count_if("reached").alias("reached"))
    )
    previous_week_window = (
        Window.partitionBy("origin", "channel")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    previous_week_contacts = F.coalesce(
        F.sum("contacts").over(previous_week_window), F.lit(0)
    )
    return (
        contact_counts.unionByName(people_counts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                total(measure).alias(measure)
                for measure in ("contacts", "people", "reached")
            )
        )
        .withColumn("contacts_change", F.col("contacts") - previous_week_contacts)
    )


def first_contact_cohorts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return supporter counts and time to identification by state and week of first attempt.

    The median is derived from cumulative counts because Spark's exact median collects all of a
    group's values in a single task.
    """
    campaign = Campaign(spark, source, settings)
    timeline = build_timeline(
        to_events(campaign.touches, "touched_at", attempted=F.lit(True)),
        to_events(campaign.supporter_answers, "responded_at", supports=F.lit(True)),
        running={"earlier_attempts": preceding_count(F.col("attempted"))},
    )
    has_been_attempted = F.col("attempted") | (F.col("earlier_attempts") > 0)
    cohort_cols = ["state", "cohort_week"]
    delay_counts = (
        timeline.where(has_been_attempted)
        .groupBy(*VOTER_KEY)
        .agg(
            F.min("at").alias("attempted_at"),
            F.min(F.when(F.col("supports"), F.col("at"))).alias("identified_at"),
        )
        .groupBy(
            "state",
            week_start("attempted_at").alias("cohort_week"),
            duration_hours(F.col("identified_at") - F.col("attempted_at")).alias(
                "hours"
            ),
        )
        .count()
    )
    hours = F.col("hours")
    start_rank = F.col("faster")
    identified_count = F.when(hours.isNotNull(), F.col("count"))
    ranked_delays = with_running_aggregates(
        delay_counts,
        cohort_cols,
        ["hours"],
        {
            "faster": preceding_sum(identified_count),
            "identified": group_sum(identified_count),
        },
    )

    def delay_at_rank(rank: Column) -> Column:
        return F.max(
            F.when((start_rank <= rank) & (rank < start_rank + F.col("count")), hours)
        )

    median_rank = (F.col("identified") - 1) / 2
    return ranked_delays.groupBy(*cohort_cols).agg(
        F.sum("count").alias("people"),
        total(identified_count).alias("identified"),
        sum_if(hours <= 24, "count").alias("within_day"),
        sum_if(hours <= 24 * DAYS_PER_WEEK, "count").alias("within_week"),
        (
            (delay_at_rank(F.floor(median_rank)) + delay_at_rank(F.ceil(median_rank)))
            / 2
        ).alias("median_hours"),
    )
