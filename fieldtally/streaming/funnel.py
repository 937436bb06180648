"""Exact funnel counts of logged texts and calls, updated incrementally as contacts arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators.audience import is_eligible
from fieldtally.operators.contacts import channel_flags, filter_known_voters
from fieldtally.operators.funnel import CONTACT_FLAGS, STAGES
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.workspace import materialize
from fieldtally.streaming.flags import create_counter_table
from fieldtally.streaming.job import StreamJob


class VoterFunnelStream(StreamJob):
    """Count each voter once per flag, in the batch where they first qualify for it.

    Spark's state store holds one small row per voter: their segments and flags, each with the
    timestamp of the batch that added it. A batch reads and writes state only for its own voters.
    Voters added to the audience later are counted with all their earlier contacts. Voters are
    never removed from the audience.
    """

    def __init__(self, campaign: Campaign, output: str | None = None) -> None:
        super().__init__(campaign, output)
        self._counts = create_counter_table(
            self.spark,
            f"{self.output}/funnel",
            "state string, segment string",
            ["universe", *CONTACT_FLAGS],
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        batch_time = F.current_timestamp()
        campaign = self.campaign
        flags = channel_flags(self.settings)
        touches_df = campaign.named_touches_of(
            campaign.stream("voter_contacts", files_per_batch)
        )
        flag_times_df = touches_df.select(
            *VOTER_KEY, *(F.when(flags[flag], batch_time).alias(flag) for flag in flags)
        )
        audience_df = (
            campaign.stream("audience")
            .where(is_eligible(self.settings))
            .select(
                *VOTER_KEY,
                F.struct("segment", batch_time.alias("listed")).alias("listing"),
            )
        )

        def is_earlier_listing(other: Column) -> Column:
            same_segment = other["segment"].eqNullSafe(F.col("segment"))
            return same_segment & (other["listed"] < F.col("listed"))

        def is_newly_qualified(flag: str) -> Column:
            first_set_at = F.least(*STAGES[flag]) if flag in STAGES else F.col(flag)
            return (
                first_set_at.isNotNull()
                & (F.greatest(first_set_at, "listed") == batch_time)
            ).alias(flag)

        return (
            filter_known_voters(
                flag_times_df.unionByName(audience_df, allowMissingColumns=True)
            )
            .groupBy(*VOTER_KEY)
            .agg(
                F.collect_set("listing").alias("listings"),
                *(F.min(f).alias(f) for f in flags),
            )
            .select("*", F.inline("listings"))
            .where(~F.exists("listings", is_earlier_listing))
            .select(
                "state",
                "segment",
                (F.col("listed") == batch_time).alias("universe"),
                *map(is_newly_qualified, CONTACT_FLAGS),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = (F.count_if(name).alias(name) for name in ("universe", *CONTACT_FLAGS))
        # Materialize even if the batch is already merged, as evaluating it updates the state store.
        increments_df = materialize(batch_df.groupBy("state", "segment").agg(*counts))
        self._counts.merge_batch(batch_id, increments_df)

    def result(self) -> DataFrame:
        return self._counts.read()


def stream_voter_funnel(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Stream the voter contacts and return the funnel counts by state and segment."""
    return VoterFunnelStream(Campaign(spark, source, settings), output).catch_up()
