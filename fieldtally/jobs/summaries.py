"""Daily HyperLogLog sketches for estimating distinct voters over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.times import week_start
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.locations import open_location
from fieldtally.sources.workspace import new_work_folder

SUMMARY_TABLE = "daily_reach"

# A HyperLogLog sketch of 2^14 registers takes 16 KB at most and has a 0.8% standard error.
HLL_LOG_REGISTERS = 14


def build_daily_sketches(touches: DataFrame) -> DataFrame:
    """Build one HLL sketch of attempted voters per state and day."""
    return touches.groupBy("state", F.to_date("touched_at").alias("day")).agg(
        F.hll_sketch_agg("person_id", HLL_LOG_REGISTERS).alias("people")
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct voters attempted per state."""
    running_sketch = F.hll_union_agg("people").over(
        Window.partitionBy("state").orderBy("week_start")
    )
    return (
        daily_sketches.groupBy("state", week_start("day").alias("week_start"))
        .agg(F.hll_union_agg("people").alias("people"))
        .select(
            "state",
            "week_start",
            F.hll_sketch_estimate("people").alias("week_people"),
            F.hll_sketch_estimate(running_sketch).alias("people_to_date"),
        )
    )


def approx_reach_from_daily_summaries(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Write the daily sketches, then estimate weekly and cumulative reach from the stored table."""
    destination = open_location(spark, output or new_work_folder(spark, "summaries"))
    destination.replace(
        SUMMARY_TABLE, build_daily_sketches(Campaign(spark, source, settings).touches)
    )
    return estimate_weekly_reach(destination.read(SUMMARY_TABLE))
