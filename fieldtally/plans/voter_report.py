"""Voter funnel queries: the report's underlying datasets, variants and diagnostic views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import safe_divide, sum_if
from fieldtally.operators import funnel
from fieldtally.operators.contacts import is_text
from fieldtally.settings import AUTUMN_2020, PARTNER_DOORS_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY

# Rate name -> (numerator, denominator).
RATES = {
    "attempt_rate": ("attempted", "universe"),
    "reach_rate": ("canvassed", "attempted"),
    "text_reach_rate": ("t_canvassed", "texted"),
    "call_reach_rate": ("c_canvassed", "called"),
    "id_rate": ("ids", "attempted"),
}

# Grouping columns for each grain of the district breakdown.
GRAINS = {
    "state_district_segment": ("state", "district", "segment"),
    "state_district": ("state", "district"),
    "state_segment": ("state", "segment"),
    "state": ("state",),
    "segment": ("segment",),
    "all": (),
}


def unified_texts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the deduplicated union of logged texts and platform texts."""
    texts = Campaign(spark, source, settings).all_touches.where(is_text(settings))
    return texts.select(*VOTER_KEY, "result", "touched_at").distinct()


def attribute_voter_ids(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Attribute each identified supporter to text (including pledges), call or both."""
    return funnel.get_earned_credits(Campaign(spark, source, settings).voter_flags)


def voter_person_flags(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return funnel stage flags, with one row per eligible voter and segment."""
    campaign = Campaign(spark, source, settings)
    return funnel.flag_members(
        campaign.eligible_voters("segment"), campaign.voter_flags
    )


def voter_state_rows(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the voter report by state and segment, excluding totals so it is safe to pivot."""
    return (
        Campaign(spark, source, settings)
        .voter_funnel()
        .where(~funnel.is_total(settings))
    )


def voter_total_rows(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the voter report's national total row for each segment."""
    return (
        Campaign(spark, source, settings)
        .voter_funnel()
        .where(funnel.is_total(settings))
    )


def voter_progress_corrected(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the voter report with its counting quirks disabled.

    Call credit does not require a text, pre-cutoff pledges get no credit, and totals equal the sum
    of the state rows.
    """
    return Campaign(spark, source, settings.without_quirks()).voter_funnel()


def voter_progress_reconfigured(
    spark: SparkSession, source: Source, settings: Settings = PARTNER_DOORS_2020
) -> DataFrame:
    """Return the voter report for another drive, by default the partners' door-knocking drive."""
    return Campaign(spark, source, settings).voter_funnel()


def funnel_rates(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Compute funnel conversion rates and rank states by coverage within each segment."""
    report = Campaign(spark, source, settings).voter_funnel()
    rates = report.select(
        "state",
        "segment",
        *(safe_divide(*operands).alias(rate) for rate, operands in RATES.items()),
    )
    is_rankable = ~funnel.is_total(settings) & F.col("attempt_rate").isNotNull()
    rank_window = Window.partitionBy("segment", is_rankable).orderBy(
        F.desc("attempt_rate")
    )
    return rates.withColumn(
        "coverage_rank", F.when(is_rankable, F.rank().over(rank_window))
    )


def totals_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Compute each total's shortfall from the sum of its states, caused by cross-state id reuse."""
    report = Campaign(spark, source, settings).voter_funnel()
    is_total = funnel.is_total(settings)
    return (
        report.unpivot(["state", "segment"], funnel.MEASURES, "measure", "people")
        .groupBy("segment", "measure")
        .agg(
            sum_if(is_total, "people").alias("reported_total"),
            sum_if(~is_total, "people").alias("state_sum"),
        )
        .withColumn("shortfall", F.col("state_sum") - F.col("reported_total"))
    )


def district_funnel_subtotals(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Aggregate the voter funnel by state, district and segment, with subtotals at each grain.

    A voter listed in two districts counts in both, but only once in their state. Each of a voter's
    few audience rows is therefore flagged with the grains at which it counts, which needs no
    shuffle. Grouping sets with distinct counts would shuffle six copies of the audience.
    """
    campaign = Campaign(spark, source, settings)
    dimensions = ["district", "segment"]
    members = funnel.flag_members(
        campaign.eligible_voters(*dimensions), campaign.voter_flags
    )

    def is_first_voter_row(group_cols: tuple[str, ...]) -> Column:
        rolled_up_cols = [column for column in dimensions if column not in group_cols]
        if not rolled_up_cols:
            return F.lit(True)
        window = Window.partitionBy(
            *VOTER_KEY, *(column for column in dimensions if column in group_cols)
        )
        return F.row_number().over(window.orderBy(*rolled_up_cols)) == 1

    def null_if_rolled_up(column: str) -> Column:
        grains = [grain for grain, group_cols in GRAINS.items() if column in group_cols]
        return F.when(F.col("grain").isin(grains), F.col(column)).alias(column)

    grain_flags = {
        f"in_{grain}": is_first_voter_row(group_cols)
        for grain, group_cols in GRAINS.items()
    }
    counted_grains = F.array(*(F.when(F.col(f"in_{grain}"), grain) for grain in GRAINS))
    return (
        members.withColumns(grain_flags)
        .groupBy("state", *dimensions, *grain_flags)
        .agg(*funnel.funnel_counts(list(funnel.STAGES)))
        .withColumn("grain", F.explode(F.array_compact(counted_grains)))
        .groupBy("grain", *map(null_if_rolled_up, ["state", *dimensions]))
        .agg(
            *(F.sum(measure).alias(measure) for measure in ("universe", *funnel.STAGES))
        )
    )
