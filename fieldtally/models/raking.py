"""Estimate audience-wide support by raking (iterative proportional fitting) respondent weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.workspace import materialize

MARGINS = ["state", "segment"]

# Up to this many cells are coalesced into one partition, which avoids two shuffles per iteration.
CELLS_PER_PARTITION = 100_000


def raked_support_estimate(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    sweeps: int = 20,
) -> DataFrame:
    """Estimate supporters per state and segment by weighting respondents to match the audience.

    Response rates differ between voter groups. Raking corrects for this nonresponse bias by
    alternately scaling respondent weights to the audience's state totals and segment totals.
    """
    campaign = Campaign(spark, source, settings)
    cells = (
        campaign["audience"]
        .select(*VOTER_KEY, "segment")
        .dropna()
        .distinct()
        .join(campaign.latest_views, VOTER_KEY, "left")
        .groupBy(*MARGINS)
        .agg(
            F.count("*").alias("members"),
            F.count("supports").alias("respondents"),
            F.count_if("supports").alias("supporters"),
        )
    )
    estimate = F.col("weight") * F.col("supporters")
    return rake(cells, MARGINS, sweeps).select(
        *MARGINS,
        "respondents",
        "supporters",
        "weight",
        estimate.alias("estimated_supporters"),
    )


def rake(cells: DataFrame, margins: list[str], sweeps: int) -> DataFrame:
    """Return cells that have ``respondents``, with a ``weight`` fitted to the ``members`` margins.

    All respondents in a cell share a weight, so each iteration runs on cells, not individuals.
    """
    windows = {margin: Window.partitionBy(margin) for margin in margins}
    cells = materialize(cells)
    if cells.count() <= CELLS_PER_PARTITION:
        cells = cells.coalesce(1)
    weighted_cells = (
        cells.withColumns(
            {f"{m}_members": F.sum("members").over(w) for m, w in windows.items()}
        )
        .where(F.col("respondents") > 0)
        .withColumn("weight", F.lit(1.0))
    )
    weight = F.col("weight")
    weight_updates = [
        weight
        * F.col(f"{margin}_members")
        / F.sum(weight * F.col("respondents")).over(window)
        for margin, window in windows.items()
    ]
    for updated_weight in weight_updates * sweeps:
        weighted_cells = weighted_cells.withColumn("weight", updated_weight)
    return weighted_cells.select(*cells.columns, "weight")
