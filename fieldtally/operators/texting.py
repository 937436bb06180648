"""Derive voter touches from the texting platform's messages, key/value attributes and answers.

A message's attributes identify its voter by external id and its recipient by contact id. Answers
are keyed by contact id and first name. Test contacts and placeholder ids appear on very large
numbers of messages, so every step drops the message id and deduplicates as early as possible.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import equals_ignoring_case, first_path_segment
from fieldtally.functions.times import day_start, is_on_or_after
from fieldtally.operators.skew import (
    IS_CROWDED,
    SkewedKeys,
    find_skewed_keys,
    salted_join,
)
from fieldtally.settings import Settings
from fieldtally.sources.schemas import VOTER_KEY

# Answers are joined to messages on both contact id and first name.
RECIPIENT_KEY = ["contact_id", "first_name"]

# A message's external ids and contact ids form a cross product, so its threshold is much lower.
MESSAGE_ATTRIBUTE_SKEW_THRESHOLD = 1_000


def is_from_own_folder(settings: Settings) -> Column:
    """Check whether a message's list was uploaded to the organisation's import folder."""
    return equals_ignoring_case(
        first_path_segment("import_source"), settings.import_folder
    )


def in_scope(settings: Settings) -> Column:
    """Check whether a message belongs to the organisation and was sent on or after the cutoff."""
    return is_on_or_after("sent_at", settings.cutoff) & is_from_own_folder(settings)


def is_pledge(settings: Settings) -> Column:
    """Check whether an answer is a pledge; null if the response matches but the question is null."""
    return (F.col("response") == settings.pledge_response) & (
        F.col("question") == settings.pledge_question
    )


def classify_answer(settings: Settings) -> Column:
    """Label an answer as a pledge or a conversation, or null if it cannot be classified."""
    pledge = is_pledge(settings)
    return F.when(pledge, settings.pledge_result).when(
        ~pledge & F.col("response").isNotNull(), settings.reached_result
    )


def extract_external_ids(attributes: DataFrame, settings: Settings) -> DataFrame:
    """Extract ``(message_id, external_id)`` from the attributes, keeping duplicates."""
    return _extract_attribute(attributes, settings.external_id_attribute, "external_id")


def extract_contact_ids(attributes: DataFrame, settings: Settings) -> DataFrame:
    """Extract ``(message_id, contact_id)`` from the attributes, keeping duplicates."""
    return _extract_attribute(attributes, settings.contact_id_attribute, "contact_id")


def join_attributes(
    messages: DataFrame, attribute_rows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join messages to their deduplicated attribute rows.

    ``messages`` should be distinct. Message ids that are skewed in the attributes are salted.
    """
    skewed_keys = find_skewed_keys(attribute_rows, ["message_id"])
    if skewed_keys is None:
        # Repartition first so that deduplication and the join share one shuffle.
        return messages.join(
            attribute_rows.repartition("message_id").distinct(), "message_id", how
        )
    matched = salted_join(
        attribute_rows.distinct(), messages, ["message_id"], "inner", skewed_keys
    )
    if how == "inner":
        return matched
    unmatched = messages.join(
        attribute_rows.select("message_id").distinct(), "message_id", "anti"
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


class RecipientLinks(NamedTuple):
    """Two mapping tables that link recipients of in-scope messages to voters through ``address``.

    ``recipients`` holds distinct ``(address, contact_id, first_name)`` rows, with a null contact id
    for messages that have none. ``voters`` holds distinct ``(address, person_id, state)`` rows.
    """

    recipients: DataFrame
    voters: DataFrame


def link_recipients(
    messages: DataFrame,
    attributes: DataFrame,
    crosswalk: DataFrame,
    settings: Settings,
    group_by: Sequence[str] = (),
) -> RecipientLinks:
    """Link recipients to voters, grouped by the message columns in ``group_by``.

    An address is normally an external id. A skewed message gets a single surrogate address for all
    its voters, which avoids a cross product of its external ids and contact ids.
    """
    sent = (
        messages.where(in_scope(settings))
        .select("message_id", "first_name", *group_by)
        .distinct()
    )
    addresses = extract_external_ids(attributes, settings).toDF("message_id", "address")
    contact_ids = extract_contact_ids(attributes, settings)
    voters = crosswalk.withColumnRenamed("external_id", "address")
    # Without skew, joining the few duplicates is cheaper than deduplicating first.
    is_id_attribute = F.col("name").isin(
        settings.external_id_attribute, settings.contact_id_attribute
    )
    skewed_keys = find_skewed_keys(
        attributes.where(is_id_attribute),
        ["message_id"],
        MESSAGE_ATTRIBUTE_SKEW_THRESHOLD,
    )
    if skewed_keys is not None:
        addresses, voters = _consolidate_skewed_addresses(
            addresses, voters, skewed_keys
        )
        addresses = addresses.distinct()
        contact_ids = contact_ids.distinct()
    message_addresses = sent.join(addresses, "message_id")
    # Salting can add a row with a null contact id for a skewed message, but it matches no answers.
    recipients = salted_join(
        contact_ids, message_addresses, ["message_id"], "right", skewed_keys
    )
    return RecipientLinks(recipients.drop("message_id").distinct(), voters)


def platform_touches(
    links: RecipientLinks, answers: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(person_id, state, result, touched_at)`` touches, preceded by any grouping columns.

    Each message gives its voters one touch with a null result and timestamp, plus one for each
    answer from its recipient, dated to the day of the answer regardless of the cutoff. A voter with
    multiple addresses can have duplicate touches.
    """
    group_by = links.recipients.drop("address", *RECIPIENT_KEY).columns
    outcomes = answers.select(
        *RECIPIENT_KEY,
        classify_answer(settings).alias("result"),
        day_start("updated_at").alias("touched_at"),
    ).distinct()
    answer_and_null_rows = F.inline(
        F.array(F.struct("result", "touched_at"), F.lit(None))
    )
    # A recipient or address has at most three outcomes per calendar day. Both joins also reshuffle
    # both sides, which is the plan shape that AQE needs to split skewed partitions.
    return (
        links.recipients.join(outcomes, RECIPIENT_KEY, "left")
        .select(*group_by, "address", answer_and_null_rows)
        .distinct()
        .join(links.voters, "address")
        .select(*group_by, *VOTER_KEY, "result", "touched_at")
    )


def get_days_messaged(
    messages: DataFrame, attributes: DataFrame, crosswalk: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(person_id, state, day)`` for the days a voter was sent an in-scope message."""
    sent = messages.where(in_scope(settings)).select(
        "message_id", F.to_date("sent_at").alias("day")
    )
    return (
        join_attributes(sent.distinct(), extract_external_ids(attributes, settings))
        .select("external_id", "day")
        .distinct()
        .join(crosswalk, "external_id")
        .select(*VOTER_KEY, "day")
    )


def _consolidate_skewed_addresses(
    addresses: DataFrame, voters: DataFrame, skewed_keys: SkewedKeys
) -> tuple[DataFrame, DataFrame]:
    surrogate_address = F.concat(F.lit("message "), "message_id")
    id_address = F.concat(F.lit("id "), "address")
    flagged = skewed_keys.mark(addresses)
    address = F.when(F.col(IS_CROWDED), surrogate_address).otherwise(id_address)
    surrogate_links = (
        flagged.where(IS_CROWDED)
        .distinct()
        .join(voters, "address")
        .select(surrogate_address, *VOTER_KEY)
    )
    return (
        flagged.withColumn("address", address).drop(IS_CROWDED),
        voters.select(id_address.alias("address"), *VOTER_KEY).union(
            surrogate_links.distinct()
        ),
    )


def _extract_attribute(attributes: DataFrame, name: str, output_col: str) -> DataFrame:
    return attributes.where(
        (F.col("name") == name) & F.col("value").isNotNull()
    ).select("message_id", F.col("value").alias(output_col))
