"""Streaming text and call counts per state and hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.times import hour_start
from fieldtally.operators.contacts import was_reached
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.streaming.flags import FlagTable, create_counter_table, newly
from fieldtally.streaming.job import StreamJob

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_HOURLY_KEY_SCHEMA = "state string, channel string, hour_start timestamp_ntz"


class HourlyActivityStream(StreamJob):
    """Counts distinct contacts by event-time hour, reporting late arrivals separately.

    A contact is late if all its rows were loaded more than ``LATE_ARRIVAL_THRESHOLD`` after its
    event time. It is reclassified if an on-time row arrives in a later batch.
    """

    def __init__(self, campaign: Campaign, output: str | None = None) -> None:
        super().__init__(campaign, output)
        self._contacts = FlagTable(
            self.spark,
            f"{self.output}/contacts",
            f"{_HOURLY_KEY_SCHEMA}, contact_id bigint",
            ["seen", "timely", "reached"],
            dated_by="hour_start",
            max_pending=self.batches_between_rewrites,
        )
        self._counts = create_counter_table(
            self.spark,
            f"{self.output}/hours",
            _HOURLY_KEY_SCHEMA,
            ["contacts", "reached", "late_contacts"],
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        contacts = self.campaign.stream("voter_contacts", files_per_batch)
        return contacts.where(F.col("contacted_at") <= F.col("loaded_at"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_on_time = F.col("loaded_at") <= F.col("touched_at") + LATE_ARRIVAL_THRESHOLD
        contact_flags = self.campaign.named_touches_of(batch).withColumns(
            {
                "hour_start": hour_start("touched_at"),
                "seen": F.lit(True),
                "timely": is_on_time,
                "reached": is_on_time & was_reached(self.settings),
            }
        )
        on_time_delta = newly("timely").cast("int")
        count_deltas = {
            "contacts": on_time_delta,
            "reached": newly("reached").cast("int"),
            "late_contacts": newly("seen").cast("int") - on_time_delta,
        }
        with self._contacts.raising(batch_id, contact_flags) as changed:
            self._counts.merge_batch(batch_id, changed.withColumns(count_deltas))

    def result(self) -> DataFrame:
        return self._counts.read()


def stream_hourly_activity(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Stream the voter contacts and return their counts per state, channel and hour."""
    return HourlyActivityStream(Campaign(spark, source, settings), output).catch_up()
