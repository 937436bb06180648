"""Supporter follow-up lists and pledge consistency metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import safe_divide
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY


def turnout_chase_list(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Return eligible supporters to remind to vote, with the channel that last reached each.

    Support is based on the voter's latest support answer, falling back to a pledge if there is
    none. Opted-out voters are excluded. A voter counts as reached by a logged conversation or by
    any answer or pledge on the texting platform; otherwise ``reached_by`` is null.
    """
    campaign = Campaign(spark, source, settings)
    is_reached = F.col("result").isin(settings.reached_result, settings.pledge_result)
    last_success = F.max(F.when(is_reached, F.struct("touched_at", "channel")))
    contact_history = campaign.all_touches.groupBy(*VOTER_KEY).agg(
        last_success["channel"].alias("reached_by"),
        F.max("touched_at").alias("last_attempt_at"),
    )
    basis = F.when(F.col("supports"), "answer").otherwise("pledge")
    return (
        campaign.eligible_voters()
        .join(campaign.latest_views, VOTER_KEY, "left")
        .join(
            _get_pledged_voters(campaign).withColumn("pledged", F.lit(True)),
            VOTER_KEY,
            "left",
        )
        .where(F.coalesce("supports", "pledged"))
        .join(campaign.opt_outs, VOTER_KEY, "left_anti")
        .join(contact_history, VOTER_KEY, "left")
        .select(*VOTER_KEY, basis.alias("basis"), "reached_by", "last_attempt_at")
    )


def pledge_consistency(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Count pledged voters per state, those also asked about support, and those who confirmed it.

    The report counts every pledged voter as a supporter; ``support_rate`` checks that assumption.
    """
    campaign = Campaign(spark, source, settings)
    return (
        _get_pledged_voters(campaign)
        .join(campaign.latest_views, VOTER_KEY, "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("pledged"),
            F.count("supports").alias("asked"),
            F.count_if("supports").alias("supporters"),
        )
        .withColumn("support_rate", safe_divide("supporters", "asked"))
    )


def _get_pledged_voters(campaign: Campaign) -> DataFrame:
    pledges = campaign.platform_touches.where(
        F.col("result") == campaign.settings.pledge_result
    )
    return pledges.select(*VOTER_KEY).distinct()
