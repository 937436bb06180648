"""Approximate aggregations that use fixed-size sketches to reduce shuffle cost."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.times import duration_hours
from fieldtally.operators.contacts import channel_flags
from fieldtally.operators.funnel import CONTACT_FLAGS, STAGES
from fieldtally.operators.ordering import preceding_max, aggregate_timeline
from fieldtally.operators.texting import extract_external_ids
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY

# A theta sketch is exact up to its 2^14 entries; above that, the standard error is 0.8%.
THETA_LOG_ENTRIES = 14

GAP_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Tracking this many items keeps each count's error below 0.05% of the feed's row count.
TRACKED_RECORDS = 10_000


def approx_contact_funnel(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Estimate distinct voters texted, called and reached per state, plus a total (null state).

    Scans once and shuffles only sketches. Row order and duplicates do not affect the estimates.
    """
    channel_sketches = (
        F.theta_sketch_agg(
            F.when(condition, F.col("person_id")), THETA_LOG_ENTRIES
        ).alias(flag)
        for flag, condition in channel_flags(settings).items()
    )
    stage_sketches = {
        stage: F.theta_union(*STAGES[stage], THETA_LOG_ENTRIES)
        for stage in ("attempted", "canvassed")
    }
    touches = Campaign(spark, source, settings).named_touches
    sketches = (
        touches.groupBy("state").agg(*channel_sketches).withColumns(stage_sketches)
    )
    # Each voter belongs to one state, so the per-state estimates can be summed for the total.
    return sketches.rollup("state").agg(
        *(F.sum(F.theta_sketch_estimate(flag)).alias(flag) for flag in CONTACT_FLAGS)
    )


def approx_recontact_gap_quantiles(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Estimate quantiles of the hours between a voter's consecutive attempts on each channel."""
    attempts = aggregate_timeline(
        Campaign(spark, source, settings).touches,
        [*VOTER_KEY, "channel"],
        ["touched_at"],
        running={"previous_at": preceding_max(F.col("touched_at"))},
    )
    gap = F.col("touched_at") - F.col("previous_at")
    quantiles = F.percentile_approx(
        gap, list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        attempts.where(F.col("previous_at").isNotNull())
        .groupBy("state", "channel")
        .agg(
            F.count("*").alias("gaps"),
            *(
                duration_hours(quantiles[i]).alias(name)
                for i, name in enumerate(GAP_QUANTILES)
            ),
        )
    )


def approx_heavy_records(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    share: float = 0.01,
) -> DataFrame:
    """Find heavy hitters (catch-all and placeholder ids) with at least ``share`` of a feed's rows.

    The threshold is lowered to 75% of ``share`` to avoid false negatives from estimation error.
    """
    campaign = Campaign(spark, source, settings)
    person_key = F.col("person_id").cast("string")
    voter_key = F.concat(person_key, F.lit(":"), "state")
    external_ids = extract_external_ids(campaign["message_attributes"], settings)
    feed_keys = {
        "voter_contacts": campaign["voter_contacts"].select(voter_key),
        "voter_responses": campaign["voter_responses"].select(voter_key),
        "crm_contacts": campaign["crm_contacts"].select(person_key),
        "crm_responses": campaign["crm_responses"].select(person_key),
        "message_attributes": external_ids.select("external_id"),
    }
    feeds = (
        df.toDF("record").withColumn("feed", F.lit(feed))
        for feed, df in feed_keys.items()
    )
    min_share = 0.75 * share
    # At most this many keys can each account for min_share of the rows.
    max_candidates = math.ceil(1 / min_share)
    top_k = F.expr(f"approx_top_k(record, {max_candidates}, {TRACKED_RECORDS})")
    return (
        reduce(DataFrame.union, feeds)
        .where(F.col("record").isNotNull())
        .groupBy("feed")
        .agg(top_k.alias("heaviest"), F.count("*").alias("feed_rows"))
        .select(
            "feed", F.inline("heaviest").alias("record", "estimated_rows"), "feed_rows"
        )
        .where(F.col("estimated_rows") >= min_share * F.col("feed_rows"))
    )
