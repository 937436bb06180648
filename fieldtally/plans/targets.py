"""Queries on the CRM's daily target list: the current snapshot and membership history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators import membership
from fieldtally.operators.skew import find_skewed_keys, salted_join
from fieldtally.settings import AUTUMN_2020, Settings

ALL_SUBGROUPS = "All Subgroups"


def target_list_churn(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count people who stayed in, joined or left each subgroup between consecutive exports."""
    exports = Campaign(spark, source, settings)["target_exports"]
    return membership.compute_churn(membership.numbered_memberships(exports))


def target_membership_spells(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Losslessly compact the daily exports into contiguous membership intervals."""
    exports = Campaign(spark, source, settings)["target_exports"]
    return membership.find_membership_spells(membership.numbered_memberships(exports))


def todays_subgroup_sizes(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count distinct people per subgroup in the export that the CRM report currently reads."""
    return (
        _get_todays_export(Campaign(spark, source, settings))
        .groupBy("export_date", "subgroup")
        .agg(F.count_distinct("person_id").alias("people"))
    )


def todays_list_summary(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return today's subgroup sizes, followed by a total row that counts each person once."""
    total = (
        _get_todays_export(Campaign(spark, source, settings))
        .groupBy("export_date", F.lit(ALL_SUBGROUPS))
        .agg(F.count_distinct("person_id"))
    )
    return todays_subgroup_sizes(spark, source, settings).union(total)


def other_subgroup_exports(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return today's export rows with a non-null subgroup other than the CRM report's target."""
    export = _get_todays_export(Campaign(spark, source, settings))
    return export.where(F.col("subgroup") != settings.target_subgroup)


def target_contact_history(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return all CRM contact rows for the people on today's target list, with no date cutoff."""
    campaign = Campaign(spark, source, settings)
    contacts = campaign["crm_contacts"]
    skewed_keys = find_skewed_keys(contacts, ["person_id"])
    history = salted_join(
        contacts, campaign.targets, ["person_id"], "inner", skewed_keys
    )
    return history.select(contacts.columns)


def target_activity(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return today's targets with their latest contact and response timestamps, if any."""
    campaign = Campaign(spark, source, settings)
    return campaign.targets.join(
        _get_last_contact_times(campaign), "person_id", "left"
    ).join(_get_last_response_times(campaign), "person_id", "left")


def crm_last_seen(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the last response time, or else last contact time, per person in either CRM log."""
    campaign = Campaign(spark, source, settings)
    return (
        _get_last_contact_times(campaign)
        .join(_get_last_response_times(campaign), "person_id", "full")
        .select(
            "person_id",
            F.coalesce("last_responded_at", "last_contacted_at").alias("seen_at"),
        )
    )


def _get_todays_export(campaign: Campaign) -> DataFrame:
    return campaign["target_exports"].where(
        F.col("export_date") == campaign.snapshot_day
    )


def _get_last_contact_times(campaign: Campaign) -> DataFrame:
    return _get_latest_time_per_person(campaign["crm_contacts"], "contacted_at")


def _get_last_response_times(campaign: Campaign) -> DataFrame:
    return _get_latest_time_per_person(campaign["crm_responses"], "responded_at")


def _get_latest_time_per_person(df: DataFrame, time_col: str) -> DataFrame:
    valid_rows = df.where(F.col("person_id").isNotNull())
    return valid_rows.groupBy("person_id").agg(
        F.max(time_col).alias(f"last_{time_col}")
    )
