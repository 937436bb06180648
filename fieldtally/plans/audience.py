"""Voter audience queries: eligibility, exclusions and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import is_true
from fieldtally.functions.text import clip
from fieldtally.operators import funnel
from fieldtally.operators.audience import is_eligible
from fieldtally.operators.contacts import filter_known_voters
from fieldtally.operators.ordering import number_rows_across_partitions
from fieldtally.operators.sampling import flag_stratified_sample
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY


def eligible_audience(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return eligible audience rows unchanged, including duplicates."""
    return Campaign(spark, source, settings).eligible_rows


def excluded_audience(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return audience rows excluded from the reports.

    ``undecided`` flags rows excluded only because of a missing value.
    """
    eligibility_condition = is_eligible(settings)
    return (
        Campaign(spark, source, settings)["audience"]
        .where(~is_true(eligibility_condition))
        .withColumn("undecided", eligibility_condition.isNull())
    )


def identity_crosswalk(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return all fully populated mappings from external ID to voter."""
    return Campaign(spark, source, settings).crosswalk


def holdout_assignment(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    one_in: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Assign one in every ``one_in`` voters to a control group, stratified by state and segment.

    Assignment is deterministic. A voter in multiple segments is sampled in the one that sorts
    first by name.
    """
    voters_df = (
        filter_known_voters(Campaign(spark, source, settings).eligible_rows)
        .groupBy(*VOTER_KEY)
        .agg(F.min("segment").alias("segment"))
    )
    flagged_df = flag_stratified_sample(
        voters_df, ["state", "segment"], VOTER_KEY, one_in, seed
    )
    arm = F.when(F.col("drawn"), "control").otherwise("treatment")
    return flagged_df.select(*VOTER_KEY, "segment", arm.alias("arm"))


def audience_sizes(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count eligible voters by state and segment."""
    return (
        Campaign(spark, source, settings)
        .eligible_rows.groupBy("state", "segment")
        .agg(F.count_distinct("person_id").alias("voters"))
    )


def audience_sizes_with_totals(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return audience sizes with an all-states total row for each segment."""
    sizes_df = audience_sizes(spark, source, settings)
    return funnel.aggregate_by_state_with_totals(
        sizes_df, ["segment"], [F.sum("voters").alias("voters")], settings
    )


def audience_sheet(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return audience sizes sorted and numbered in report order, with totals last."""
    sizes_df = audience_sizes_with_totals(spark, source, settings)
    numbered_df = number_rows_across_partitions(
        sizes_df, [], funnel.report_sort_order(settings), "position"
    )
    return numbered_df.orderBy("position")


def audience_lookup(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return audience sizes with a spreadsheet lookup key built from state and segment."""
    return audience_sizes(spark, source, settings).withColumn(
        "lookup", funnel.lookup_key()
    )


def segment_shares(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Compute each segment's share of a state's voters. Shares can sum to more than 1."""
    members_df = Campaign(spark, source, settings).eligible_voters("segment")
    segment_counts_df = members_df.groupBy("state", "segment").agg(
        F.count("*").alias("voters")
    )
    state_counts_df = members_df.groupBy("state").agg(
        F.count_distinct("person_id").alias("state_voters")
    )
    return segment_counts_df.join(state_counts_df, "state").withColumn(
        "share", F.col("voters") / F.col("state_voters")
    )


def reused_id_counts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count eligible voters and distinct person IDs per segment.

    Fewer IDs than voters means that some IDs are reused across states.
    """
    return (
        Campaign(spark, source, settings)
        .eligible_rows.groupBy("segment")
        .agg(
            F.count_distinct(*VOTER_KEY).alias("voters"),
            F.count_distinct("person_id").alias("person_ids"),
        )
    )


def state_labels(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count the distinct raw state values and audience rows for each voter report state label."""
    return (
        Campaign(spark, source, settings)
        .eligible_rows.groupBy(
            clip(F.col("state"), settings.state_width).alias("label")
        )
        .agg(
            F.count_distinct("state").alias("spellings"),
            F.count("*").alias("audience_rows"),
        )
    )


def audience_roster(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Number eligible voters in state, segment and ID order, for splitting into work batches."""
    members_df = Campaign(spark, source, settings).eligible_voters("segment")
    sort_cols = ["state", F.asc_nulls_last("segment"), "person_id"]
    return number_rows_across_partitions(members_df, [], sort_cols, "position")
