"""Incrementally sessionize each voter's texts and calls into bursts of back-to-back attempts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import is_true
from fieldtally.functions.times import hour_start
from fieldtally.operators.contacts import filter_known_voters, was_reached
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.upsert_table import UpsertTable, day_bucket
from fieldtally.sources.workspace import materialize
from fieldtally.streaming.flags import FlagTable, newly
from fieldtally.streaming.job import StreamJob

# Maximum gap within a burst. Attempts in the same clock hour therefore always share a burst.
MAX_BURST_GAP = timedelta(hours=1)


class ContactBurstStream(StreamJob):
    """Maintain all bursts of two or more attempts. A late-arriving attempt can merge two bursts.

    Attempts are pre-aggregated by clock hour before sessionization, so even a hot key such as a
    catch-all voter contributes only one row per hour to the window. Bursts only grow, so a newer
    burst supersedes the stored bursts it contains. Each burst is stored in every date partition it
    spans, so a batch reads and rewrites only the partitions around its own attempts.
    """

    def __init__(self, campaign: Campaign, output: str | None = None) -> None:
        super().__init__(campaign, output)
        self._attempts = FlagTable(
            self.spark,
            f"{self.output}/attempts",
            "person_id bigint, state string, channel string, touched_at timestamp_ntz",
            ["seen", "reached"],
            dated_by="touched_at",
            max_pending=self.batches_between_rewrites,
        )
        self._bursts = UpsertTable(
            self.spark,
            f"{self.output}/bursts",
            "person_id bigint, state string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "attempts bigint, reached boolean, day date",
            lambda spans_df: _drop_nested_spans(spans_df, "day"),
            day_bucket("day"),
            self.batches_between_rewrites,
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.campaign.stream("voter_contacts", files_per_batch)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        touches_df = self.campaign.named_touches_of(filter_known_voters(batch_df))
        flags = {"seen": F.lit(True), "reached": was_reached(self.settings)}
        with self._attempts.raising(
            batch_id, touches_df.withColumns(flags)
        ) as changed_df:
            spans_df = _aggregate_hourly_spans(changed_df, F.count_if(newly("seen")))
            if not self._attempts.rows.is_empty():
                spans_df = spans_df.unionByName(self._earlier_spans(changed_df))
            bursts_df = _merge_spans(spans_df, MAX_BURST_GAP, F.sum).where(
                F.col("attempts") > 1
            )
            days = F.sequence(
                *(F.unix_date(F.to_date(bound)) for bound in ("started_at", "ended_at"))
            )
            daily_df = bursts_df.withColumn(
                "day", F.explode(F.transform(days, F.date_from_unix_date))
            )
            self._bursts.merge_batch(batch_id, daily_df)

    def result(self) -> DataFrame:
        return (
            self._bursts.read()
            .where(F.col("day") == F.to_date("started_at"))
            .drop("day")
        )

    def _earlier_spans(self, changed_df: DataFrame) -> DataFrame:
        """Read nearby stored bursts and single attempts that changed attempts may merge with."""
        touched_at = F.col("touched_at")
        days = F.explode(
            F.array(
                F.to_date(touched_at - MAX_BURST_GAP),
                F.to_date(touched_at + MAX_BURST_GAP),
            )
        ).alias("day")
        lookup_df = materialize(changed_df.select(*VOTER_KEY, days).distinct())
        attempts_df = self._attempts.rows.like(
            lookup_df.withColumn("touched_at", F.col("day")), VOTER_KEY
        )
        bursts_df = self._bursts.like(lookup_df, VOTER_KEY).drop("day")
        return _drop_nested_spans(
            bursts_df.unionByName(
                _aggregate_hourly_spans(attempts_df, F.count_distinct(touched_at))
            )
        )


def stream_contact_bursts(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Stream the voter contacts and return the bursts of attempts at most an hour apart."""
    return ContactBurstStream(Campaign(spark, source, settings), output).catch_up()


def _aggregate_hourly_spans(attempts_df: DataFrame, count_expr: Column) -> DataFrame:
    return (
        attempts_df.groupBy(*VOTER_KEY, hour_start("touched_at").alias("hour"))
        .agg(
            F.min("touched_at").alias("started_at"),
            F.max("touched_at").alias("ended_at"),
            count_expr.alias("attempts"),
            F.bool_or("reached").alias("reached"),
        )
        .drop("hour")
    )


def _drop_nested_spans(spans_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep only the outermost spans, assuming spans are either nested or disjoint."""
    return _merge_spans(spans_df, timedelta(0), F.max, *extra_keys)


def _merge_spans(
    spans_df: DataFrame,
    max_gap: timedelta,
    agg_attempts: Callable[[str], Column],
    *extra_keys: str,
) -> DataFrame:
    """Merge each voter's spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*VOTER_KEY, *extra_keys).orderBy(
        "started_at", "ended_at"
    )
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "opens", ~is_true(F.col("started_at") <= previous_end + max_gap)
        )
        .withColumn("burst", F.count_if("opens").over(window))
        .groupBy(*VOTER_KEY, *extra_keys, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            agg_attempts("attempts").alias("attempts"),
            F.bool_or("reached").alias("reached"),
        )
        .drop("burst")
    )
