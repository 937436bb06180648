"""Publish the audience and target lists used by field staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.campaign import Campaign, Source
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.locations import open_location
from fieldtally.sources.workspace import new_work_folder

FROZEN_AUDIENCE_TABLE = "frozen_audience"
CURRENT_TARGETS_TABLE = "current_targets"


def freeze_audience(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Snapshot today's eligible voters to a new table; fail if the table already exists."""
    voters = Campaign(spark, source, settings).eligible_voters("segment")
    destination = open_location(spark, output or new_work_folder(spark, "lists"))
    destination.create(FROZEN_AUDIENCE_TABLE, voters)
    return destination.read(FROZEN_AUDIENCE_TABLE)


def publish_targets(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the published CRM target list with today's snapshot."""
    campaign = Campaign(spark, source, settings)
    targets = campaign.targets.withColumn("export_date", campaign.snapshot_day)
    destination = open_location(spark, output or new_work_folder(spark, "lists"))
    destination.replace(CURRENT_TARGETS_TABLE, targets)
    return destination.read(CURRENT_TARGETS_TABLE)
