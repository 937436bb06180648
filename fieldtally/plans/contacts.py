"""Row-level views and basic aggregations of the contact logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import any_true
from fieldtally.functions.times import hour_start, timestamp_ntz_literal
from fieldtally.operators import funnel
from fieldtally.operators.contacts import channel_flags, committee_state, is_text
from fieldtally.operators.ordering import number_rows
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY


def voter_contact_log(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the full voter contact log, validated against its schema."""
    return Campaign(spark, source, settings)["voter_contacts"]


def named_voter_contacts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Enrich the full voter contact log with channel and result names (null for unknown codes)."""
    campaign = Campaign(spark, source, settings)
    contacts_df = campaign["voter_contacts"]
    return campaign.with_names(contacts_df).select(
        *contacts_df.columns, "channel", "result"
    )


def combined_contact_log(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Union the voter and CRM contact logs in a common schema. IDs are scoped to ``origin``."""
    campaign = Campaign(spark, source, settings)

    def align_schema(contacts_df: DataFrame, origin: str) -> DataFrame:
        return contacts_df.select(
            F.lit(origin).alias("origin"), "contact_id", *VOTER_KEY, "contacted_at"
        )

    crm_df = campaign["crm_contacts"].withColumn("state", committee_state(settings))
    return align_schema(campaign["voter_contacts"], "voter").union(
        align_schema(crm_df, "crm")
    )


def voter_channel_touches(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return all logged text and call rows since the cutoff, with channel and result names."""
    campaign = Campaign(spark, source, settings)
    return campaign.named_touches_of(campaign["voter_contacts"]).select(
        "contact_id", *VOTER_KEY, "channel", "result", "touched_at"
    )


def logged_texts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return texts from the contact log, using the same schema as the platform's text feed."""
    touches_df = voter_channel_touches(spark, source, settings)
    return touches_df.where(is_text(settings)).select(
        *VOTER_KEY, "result", "touched_at"
    )


def rank_touches(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Rank touches within each person ID and channel, newest first."""
    sort_cols = [
        F.desc("touched_at"),
        *(F.asc_nulls_last(column) for column in ("result", "contact_id", "state")),
    ]
    touches_df = voter_channel_touches(spark, source, settings)
    recency_bucket = timestamp_ntz_literal(settings.cutoff) - hour_start("touched_at")
    return number_rows(
        touches_df, ["person_id", "channel"], sort_cols, "touch_rank", recency_bucket
    ).select(
        "channel",
        "person_id",
        "touch_rank",
        "contact_id",
        "state",
        "result",
        "touched_at",
    )


def latest_result_breakdown(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count voters by state, channel and latest result.

    Timestamp ties are broken by result name in ascending order, with nulls last.
    """
    recency_key = timestamp_ntz_literal(settings.cutoff) - F.col("touched_at")
    latest_result = F.min(F.struct(recency_key, F.isnull("result"), "result"))["result"]
    total_voters = F.sum("people").over(Window.partitionBy("state", "channel"))
    return (
        Campaign(spark, source, settings)
        .named_touches.groupBy(*VOTER_KEY, "channel")
        .agg(latest_result.alias("result"))
        .groupBy("state", "channel", "result")
        .agg(F.count("*").alias("people"))
        .withColumn("share", F.col("people") / total_voters)
    )


def contact_funnel(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Compute exact per-state counts of voters texted, called and reached in the contact log."""
    voter_flags_df = (
        Campaign(spark, source, settings)
        .named_touches.groupBy(*VOTER_KEY)
        .agg(
            *(
                any_true(condition).alias(flag)
                for flag, condition in channel_flags(settings).items()
            )
        )
    )
    return (
        funnel.with_overall_flags(voter_flags_df)
        .groupBy("state")
        .agg(*(F.count_if(flag).alias(flag) for flag in funnel.CONTACT_FLAGS))
    )


def daily_contact_volumes(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count voter contact rows per calendar day to help detect gaps and invalid dates."""
    return (
        voter_contact_log(spark, source, settings)
        .groupBy(F.to_date("contacted_at").alias("day"))
        .agg(F.count("*").alias("contact_rows"))
    )
