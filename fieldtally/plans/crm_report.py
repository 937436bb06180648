"""CRM funnel queries: report detail, credit transfers between states and excluded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import is_true
from fieldtally.operators import crm_credit, funnel
from fieldtally.operators.contacts import committee_state
from fieldtally.operators.overlap import compute_group_overlap
from fieldtally.settings import AUTUMN_2020, Settings


def crm_channel_touches(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return all CRM text and call rows since the cutoff, mapped to their committee's state."""
    campaign = Campaign(spark, source, settings)
    return (
        campaign.named_touches_of(campaign["crm_contacts"])
        .withColumn("state", committee_state(settings))
        .select("contact_id", "person_id", "state", "channel", "result", "touched_at")
    )


def snapshot_audience(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return one row per current target and state whose committee has ever contacted them."""
    campaign = Campaign(spark, source, settings)
    person_states_df = (
        campaign["crm_contacts"]
        .select("person_id", committee_state(settings).alias("state"))
        .where(F.col("state").isin(settings.states))
        .distinct()
    )
    return person_states_df.join(campaign.targets, "person_id").withColumn(
        "export_date", campaign.snapshot_day
    )


def attribute_crm_ids(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return identified CRM supporters, including non-targets, with credited state and method."""
    credit_sets_df = Campaign(spark, source, settings).crm_credit_sets
    return funnel.get_earned_credits(
        crm_credit.flags_by_state(credit_sets_df, settings.committee_labels, settings)
    )


def crm_person_flags(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the funnel flags for each current target in each of their states."""
    return Campaign(spark, source, settings).target_flags


def crm_progress_corrected(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Build the CRM report with corrected attribution rules.

    Text credit stays in the texting state, and call credit does not require a text.
    """
    campaign = Campaign(spark, source, settings.without_quirks())
    return funnel.crm_funnel(campaign.target_flags, settings).drop("segment")


def crm_credit_movement(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count total and reported text credit transfers from texting states to calling states."""
    campaign = Campaign(spark, source, settings)
    return crm_credit.count_text_credit_transfers(
        campaign.crm_credit_sets, campaign.targets, settings
    )


def unplaced_targets(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return current targets excluded from the report because no state committee contacted them."""
    campaign = Campaign(spark, source, settings)
    is_state_contact = is_true(F.col("committee_id").isin(*settings.state_committees))
    contact_summary_df = (
        campaign["crm_contacts"]
        .groupBy("person_id")
        .agg(
            F.bool_or(is_state_contact).alias("placed"),
            # People with a state contact are filtered out below, so avoid shuffling those IDs.
            F.count_distinct(F.when(~is_state_contact, F.col("contact_id"))).alias(
                "contacts"
            ),
            F.max("contacted_at").alias("last_contacted_at"),
        )
    )
    reason = F.when(F.col("contacts") == 0, "never_contacted").otherwise(
        "no_state_committee"
    )
    return (
        campaign.targets.join(contact_summary_df, "person_id", "left")
        .where(~is_true("placed"))
        .fillna({"contacts": 0})
        .select("person_id", reason.alias("reason"), "contacts", "last_contacted_at")
    )


def committee_overlap(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """For each committee pair, count the people contacted by both and therefore double-counted."""
    contacts_df = Campaign(spark, source, settings)["crm_contacts"]
    overlap_df = compute_group_overlap(
        contacts_df, member="person_id", group="committee_id"
    )
    return overlap_df.toDF(
        "committee_a", "committee_b", "people_a", "people_b", "shared", "jaccard"
    )


def committee_volumes(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count contact rows per committee, with its state label to help detect unmapped committees."""
    return (
        Campaign(spark, source, settings)["crm_contacts"]
        .groupBy("committee_id")
        .agg(F.count("*").alias("contact_rows"))
        .select(
            "committee_id", committee_state(settings).alias("state"), "contact_rows"
        )
    )


def state_committee_contacts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return CRM contacts made by state committees, which determine a person's states."""
    contacts_df = Campaign(spark, source, settings)["crm_contacts"]
    return contacts_df.where(F.col("committee_id").isin(*settings.state_committees))


def stateless_contacts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return CRM contacts not attributed to any state, with their non-state label."""
    return (
        Campaign(spark, source, settings)["crm_contacts"]
        .withColumn("state", committee_state(settings))
        .where(~F.col("state").isin(settings.states))
    )
