"""Queries on texting platform messages and answers, with diagnostics for unmatched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import any_true, is_true
from fieldtally.functions.text import first_path_segment, whole_number
from fieldtally.functions.times import parse_day
from fieldtally.operators import texting
from fieldtally.operators.contacts import is_text
from fieldtally.operators.skew import (
    find_skewed_keys,
    many_to_many_left_join,
    salted_join,
)
from fieldtally.operators.texting import RECIPIENT_KEY
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.workspace import materialize


def scope_messages(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return messages sent since the cutoff from the organisation's own import folder."""
    return (
        Campaign(spark, source, settings)["messages"]
        .where(texting.in_scope(settings))
        .withColumn("folder", first_path_segment("import_source"))
    )


def extract_attributes(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return every (external id, contact id) pair per message, with nulls for missing ids."""
    campaign = Campaign(spark, source, settings)
    attributes = campaign["message_attributes"]
    messages = campaign["messages"].select("message_id").distinct()
    external_ids = texting.extract_external_ids(attributes, settings)
    messages_with_ids = materialize(
        texting.join_attributes(messages, external_ids, "left")
    )
    contact_ids = texting.extract_contact_ids(attributes, settings)
    return many_to_many_left_join(messages_with_ids, contact_ids, ["message_id"])


def resolve_identity(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Resolve in-scope messages to voters by joining their external ids to the crosswalk."""
    campaign = Campaign(spark, source, settings)
    sent = (
        campaign["messages"]
        .where(texting.in_scope(settings))
        .select("message_id")
        .distinct()
    )
    ids = texting.extract_external_ids(campaign["message_attributes"], settings)
    recipients = texting.join_attributes(sent, ids)
    skewed_keys = find_skewed_keys(ids, ["external_id"])
    return salted_join(
        recipients, campaign.crosswalk, ["external_id"], "inner", skewed_keys
    ).select("message_id", "external_id", *VOTER_KEY)


def classify_answers(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Classify each platform answer as a pledge, a conversation or neither."""
    return Campaign(spark, source, settings)["message_surveys"].select(
        *RECIPIENT_KEY,
        "question",
        "response",
        F.to_date("updated_at").alias("answered_on"),
        texting.classify_answer(settings).alias("result"),
    )


def platform_touches(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the distinct voter text touches derived from platform messages and their answers."""
    return Campaign(spark, source, settings).platform_touches.drop("channel").distinct()


def import_list_yield(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count total and resolved messages, and texted, canvassed and pledged voters, per list."""
    campaign = Campaign(spark, source, settings)
    message_counts = (
        campaign["messages"]
        .where(texting.in_scope(settings))
        .select("import_source", "message_id")
        .distinct()
        .join(_get_resolved_messages(campaign), "message_id", "left")
        .groupBy("import_source")
        .agg(
            F.count("*").alias("messages"),
            F.count("resolved").alias("resolved_messages"),
        )
    )
    # With null dates, a test contact's answers deduplicate to three touches per list, not hundreds.
    undated_answers = campaign["message_surveys"].withColumn("updated_at", F.lit(None))
    voter_counts = (
        texting.platform_touches(
            campaign.platform_links("import_source"), undated_answers, settings
        )
        .groupBy("import_source", *VOTER_KEY)
        .agg(
            any_true(F.col("result").isNotNull()).alias("canvassed"),
            any_true(F.col("result") == settings.pledge_result).alias("pledged"),
        )
        .groupBy("import_source")
        .agg(
            F.count("*").alias("people"),
            F.count_if("canvassed").alias("canvassed"),
            F.count_if("pledged").alias("pledged"),
        )
    )
    return message_counts.join(voter_counts, "import_source", "left").fillna(0)


def unmatched_platform_answers(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return distinct platform answers that match no voter, with the first failure reason."""
    campaign = Campaign(spark, source, settings)
    messages = (
        campaign["messages"]
        .select(
            "message_id",
            "first_name",
            is_true(texting.in_scope(settings)).alias("in_scope"),
        )
        .distinct()
        .join(_get_resolved_messages(campaign), "message_id", "left")
    )
    contact_ids = texting.extract_contact_ids(campaign["message_attributes"], settings)
    recipients = materialize(
        texting.join_attributes(messages, contact_ids)
        .groupBy(*RECIPIENT_KEY, "in_scope")
        .agg(any_true("resolved").alias("resolved"))
    )
    contacts = recipients.groupBy("contact_id").agg(
        F.bool_or("in_scope").alias("in_scope")
    )
    in_scope_recipients = recipients.where("in_scope").drop("in_scope")
    answers = campaign["message_surveys"]
    skewed_keys = find_skewed_keys(answers, ["contact_id"])
    joined = salted_join(
        answers.distinct(), contacts, ["contact_id"], "left", skewed_keys
    )
    joined = salted_join(
        joined, in_scope_recipients, RECIPIENT_KEY, "left", skewed_keys
    )
    reason = (
        F.when(F.col("in_scope").isNull(), "unknown_contact")
        .when(~F.col("in_scope"), "out_of_scope")
        .when(F.col("resolved").isNull(), "name_mismatch")
        .otherwise("unresolved_person")
    )
    return joined.where(~is_true("resolved")).select(
        *answers.columns, reason.alias("reason")
    )


def days_texted(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return the distinct dates each voter was texted, from the contact log or the platform."""
    return (
        _get_text_days_by_feed(Campaign(spark, source, settings))
        .drop("logged")
        .distinct()
    )


def text_feed_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count texted voters per state and day found in the log only, the platform only, or both."""
    in_log = F.col("in_log")
    on_platform = F.col("on_platform")
    return (
        _get_text_days_by_feed(Campaign(spark, source, settings))
        .groupBy(*VOTER_KEY, "day")
        .agg(
            F.bool_or("logged").alias("in_log"),
            F.bool_or(~F.col("logged")).alias("on_platform"),
        )
        .groupBy("state", "day")
        .agg(
            F.count_if(~on_platform).alias("log_only"),
            F.count_if(~in_log).alias("platform_only"),
            F.count_if(in_log & on_platform).alias("in_both"),
        )
    )


def import_folder_volumes(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count message rows and uploaded lists per import folder, regardless of owner."""
    return _aggregate_folder_volumes(Campaign(spark, source, settings)["messages"])


def own_folder_spellings(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count message rows and uploaded lists per spelling of the organisation's import folder."""
    messages = Campaign(spark, source, settings)["messages"]
    return _aggregate_folder_volumes(
        messages.where(texting.is_from_own_folder(settings))
    )


def cutoff_preview(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    day: str = "11-Sep-2020",
) -> DataFrame:
    """Count message rows kept and dropped per folder by cutoff ``day``, in either date format."""
    cutoff = F.coalesce(
        parse_day(F.lit(day)), F.raise_error(f"cannot read {day!r} as a day")
    )
    meets_cutoff = is_true(F.to_date("sent_at") >= cutoff)
    return (
        Campaign(spark, source, settings)["messages"]
        .groupBy(first_path_segment("import_source").alias("folder"))
        .agg(
            F.count_if(meets_cutoff).alias("kept"),
            F.count_if(~meets_cutoff).alias("dropped"),
        )
        .withColumn("cutoff", cutoff)
    )


def message_details(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return one row per in-scope message and distinct attribute, with the earliest send time."""
    campaign = Campaign(spark, source, settings)
    messages = (
        campaign["messages"]
        .where(texting.in_scope(settings))
        .groupBy("message_id")
        .agg(F.min("sent_at").alias("sent_at"))
    )
    return texting.join_attributes(messages, campaign["message_attributes"], "left")


def attributes_by_external_id(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Join each distinct attribute to every external id on its message; null if there is none."""
    attributes = Campaign(spark, source, settings)["message_attributes"]
    external_ids = texting.extract_external_ids(attributes, settings)
    return many_to_many_left_join(attributes, external_ids, ["message_id"])


def attribute_answer_counts(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return all attribute rows, adding the contact's answer count to contact id attributes."""
    campaign = Campaign(spark, source, settings)
    attributes = campaign["message_attributes"]
    is_contact_id = F.col("name").eqNullSafe(settings.contact_id_attribute)
    contacts = attributes.where(is_contact_id)
    counts = (
        campaign["message_surveys"]
        .groupBy("contact_id")
        .count()
        .toDF("value", "answers")
    )
    joined = salted_join(
        contacts, counts, ["value"], "left", find_skewed_keys(contacts, ["value"])
    )
    return attributes.where(~is_contact_id).unionByName(
        joined, allowMissingColumns=True
    )


def mangled_contact_ids(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Find answer contact ids that match a message's only numerically, such as ``40027810.0``."""
    campaign = Campaign(spark, source, settings)
    known_ids = texting.extract_contact_ids(campaign["message_attributes"], settings)
    return (
        campaign["message_surveys"]
        .withColumn("repaired_id", whole_number("contact_id").cast("string"))
        .where(F.col("repaired_id") != F.col("contact_id"))
        .groupBy("contact_id", "repaired_id")
        .agg(F.count("*").alias("answers"))
        .join(
            known_ids.select(F.col("contact_id").alias("repaired_id")).distinct(),
            "repaired_id",
        )
        .select("contact_id", "repaired_id", "answers")
    )


def _get_resolved_messages(campaign: Campaign) -> DataFrame:
    """Return ``(message_id, resolved)`` for messages with an external id that maps to a voter."""
    ids = texting.extract_external_ids(
        campaign["message_attributes"], campaign.settings
    )
    known_ids = campaign.crosswalk.select("external_id").distinct()
    return (
        salted_join(
            ids,
            known_ids,
            ["external_id"],
            "inner",
            find_skewed_keys(ids, ["external_id"]),
        )
        .select("message_id", F.lit(True).alias("resolved"))
        .distinct()
    )


def _get_text_days_by_feed(campaign: Campaign) -> DataFrame:
    log_days = campaign.touches.where(is_text(campaign.settings)).select(
        *VOTER_KEY, F.to_date("touched_at").alias("day"), F.lit(True).alias("logged")
    )
    platform_days = texting.get_days_messaged(
        campaign["messages"],
        campaign["message_attributes"],
        campaign.crosswalk,
        campaign.settings,
    )
    return log_days.unionByName(platform_days.withColumn("logged", F.lit(False)))


def _aggregate_folder_volumes(messages: DataFrame) -> DataFrame:
    return messages.groupBy(first_path_segment("import_source").alias("folder")).agg(
        F.count("*").alias("message_rows"),
        F.count_distinct("import_source").alias("lists"),
    )
