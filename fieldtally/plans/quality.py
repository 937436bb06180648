"""Data quality checks to run on the inputs before relying on a refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.times import duration_hours
from fieldtally.operators.health import check_referential_integrity
from fieldtally.operators.texting import extract_contact_ids
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY

CONTACT_LOGS = {"voter": "voter_contacts", "crm": "crm_contacts"}

# For each join key, LINKS maps each referencing table to the table it should match.
_MESSAGE_CONTACTS = "message_contacts"
LINKS = {
    tuple(VOTER_KEY): {
        "voter_contacts": "audience",
        "voter_responses": "audience",
        "audience": "voter_contacts",
    },
    ("person_id",): {
        "crm_contacts": "target_exports",
        "crm_responses": "crm_contacts",
        "target_exports": "crm_contacts",
    },
    ("message_id",): {
        "messages": "message_attributes",
        "message_attributes": "messages",
    },
    ("contact_id",): {"message_surveys": _MESSAGE_CONTACTS},
}


def input_health_check(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count rows, duplicates, null join keys and unmatched rows in each large input table.

    Raises ``InputError`` listing all mismatches if an input lacks its declared columns or types.
    """
    campaign = Campaign(spark, source, settings)
    table_names = [name for refs in LINKS.values() for name in refs]
    campaign.require(*table_names)
    tables = {name: campaign[name] for name in table_names}
    contact_ids = extract_contact_ids(campaign["message_attributes"], settings)
    tables[_MESSAGE_CONTACTS] = contact_ids.select("contact_id")
    return reduce(
        DataFrame.union,
        (
            check_referential_integrity(tables, join_key, refs)
            for join_key, refs in LINKS.items()
        ),
    )


def late_contact_profile(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count contacts by initial load delay, including how many were resent or corrected."""
    campaign = Campaign(spark, source, settings)
    delay = F.col("delay_days")
    lateness = (
        F.when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay == 0, "same_day")
        .when(delay == 1, "next_day")
        .when(delay <= 7, "within_week")
        .otherwise("later")
    )
    load_histories = (
        _summarize_load_history(campaign[table_name]).withColumn(
            "origin", F.lit(origin)
        )
        for origin, table_name in CONTACT_LOGS.items()
    )
    return (
        reduce(DataFrame.union, load_histories)
        .groupBy("origin", lateness.alias("lateness"))
        .agg(
            F.count("*").alias("contacts"),
            F.count_if("resent").alias("resent"),
            F.count_if("corrected").alias("corrected"),
        )
    )


def feed_freshness(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the lag in hours between each contact log's last sync and the run's update time."""
    campaign = Campaign(spark, source, settings)
    last_syncs = (
        campaign[table_name]
        .where(F.col("loaded_at") <= campaign.update_time)
        .agg(F.lit(origin).alias("origin"), F.max("loaded_at").alias("last_loaded_at"))
        for origin, table_name in CONTACT_LOGS.items()
    )
    return (
        reduce(DataFrame.union, last_syncs)
        .withColumn("update_time", campaign.update_time)
        .withColumn(
            "hours_behind",
            duration_hours(F.col("update_time") - F.col("last_loaded_at")),
        )
    )


def state_spelling_losses(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count eligible voters with touches that the report misses due to mismatched state values.

    A mismatch is a difference in case or surrounding spaces, in either the log or the audience.
    Voters are grouped by normalised state. ``uncounted`` voters have no other logged touch, so
    normalising the state would add them to the logged attempts.
    """
    campaign = Campaign(spark, source, settings)
    normalized_state = F.upper(F.trim("state")).alias("repaired")
    logged_spellings = campaign.touches.groupBy("person_id", normalized_state).agg(
        F.collect_set("state").alias("spellings")
    )
    has_exact_match = F.array_contains("spellings", F.col("state"))
    return (
        campaign.eligible_voters()
        .select(*VOTER_KEY, normalized_state)
        .join(logged_spellings, ["person_id", "repaired"])
        .where(F.size("spellings") > has_exact_match.cast("int"))
        .groupBy("repaired")
        .agg(
            F.count("*").alias("affected"),
            F.count_if(~has_exact_match).alias("uncounted"),
        )
        .withColumnRenamed("repaired", "state")
    )


def _summarize_load_history(contacts: DataFrame) -> DataFrame:
    payload = F.struct(*contacts.drop("contact_id", "loaded_at").columns)
    return contacts.groupBy("contact_id").agg(
        F.datediff(F.min("loaded_at"), F.min("contacted_at")).alias("delay_days"),
        (F.min("loaded_at") < F.max("loaded_at")).alias("resent"),
        (F.min(payload) != F.max(payload)).alias("corrected"),
    )
