"""Identity resolution for the texting platform: id clustering and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators.components import connected_components
from fieldtally.operators.skew import find_skewed_keys, salted_join
from fieldtally.operators.spelling import find_closest_spellings
from fieldtally.operators.texting import (
    RECIPIENT_KEY,
    extract_contact_ids,
    join_attributes,
)
from fieldtally.settings import AUTUMN_2020, Settings

# One-character prefixes that namespace the two id types and make external ids sort first.
_EXTERNAL, _CONTACT = "0", "1"


def identity_clusters(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Cluster external ids that are transitively connected by shared messages and contact ids.

    Answers can be attributed to any member of a cluster, so large clusters should be reviewed.
    """
    attr_name = F.col("name")
    prefix = F.when(attr_name == settings.external_id_attribute, _EXTERNAL).otherwise(
        _CONTACT
    )
    ids = (
        Campaign(spark, source, settings)["message_attributes"]
        .where(
            attr_name.isin(
                settings.external_id_attribute, settings.contact_id_attribute
            )
        )
        .where(
            F.col("value").isNotNull() & ~F.col("value").isin(*settings.placeholder_ids)
        )
        .select("message_id", F.concat(prefix, "value").alias("a"))
    )
    # Linking each id to the minimum id on its message gives the same components as all pairs.
    min_ids = ids.groupBy("message_id").agg(F.min("a").alias("b"))
    edges = salted_join(
        ids, min_ids, ["message_id"], "inner", find_skewed_keys(ids, ["message_id"])
    )

    node = F.col("node")
    nodes = connected_components(edges).withColumn(
        "external_id", F.when(node.startswith(_EXTERNAL), F.substr(node, F.lit(2)))
    )
    clusters = nodes.groupBy("component").agg(
        F.min("external_id").alias("cluster_id"),
        F.count("external_id").alias("external_ids"),
        F.count_if(F.col("external_id").isNull()).alias("contact_ids"),
    )
    members = nodes.where(F.col("external_id").isNotNull())
    skewed_keys = find_skewed_keys(members, ["component"])
    return salted_join(members, clusters, ["component"], "inner", skewed_keys).select(
        "external_id", "cluster_id", "external_ids", "contact_ids"
    )


def near_name_matches(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    max_distance: int = 2,
) -> DataFrame:
    """Fuzzy-match each unmatched survey first name to the closest on that contact's messages."""
    campaign = Campaign(spark, source, settings)
    message_names = (
        campaign["messages"].select("message_id", "first_name").dropna().distinct()
    )
    contact_ids = extract_contact_ids(campaign["message_attributes"], settings)
    recipients = (
        join_attributes(message_names, contact_ids).select(*RECIPIENT_KEY).distinct()
    )
    respondents = campaign["message_surveys"].select(*RECIPIENT_KEY).dropna().distinct()
    unmatched = respondents.join(recipients, RECIPIENT_KEY, "left_anti")
    return find_closest_spellings(
        unmatched, recipients, "contact_id", max_distance
    ).toDF("contact_id", "survey_name", "message_name", "distance")
