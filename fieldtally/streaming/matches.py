"""Match streaming supporter responses to texts and calls by voter and timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators.contacts import (
    by_channel,
    is_call,
    is_text,
    filter_known_voters,
    touches,
)
from fieldtally.operators.responses import is_qualifying_response
from fieldtally.operators.timeline import to_events
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.upsert_table import UpsertTable, day_bucket
from fieldtally.streaming.flags import FlagTable
from fieldtally.streaming.job import StreamJob


class AnswerMatchStream(StreamJob):
    """Emits a match as soon as both the attempt and the response have arrived, in either order.

    The two logs are unioned into one event stream keyed by voter and timestamp. This avoids the
    fan-out a join would cause when both sides contain duplicates.
    """

    def __init__(self, campaign: Campaign, output: str | None = None) -> None:
        super().__init__(campaign, output)
        self._instants = FlagTable(
            self.spark,
            f"{self.output}/instants",
            "person_id bigint, state string, at timestamp_ntz",
            ["texted", "called", "supports"],
            dated_by="at",
            max_pending=self.batches_between_rewrites,
        )
        self._matches = UpsertTable(
            self.spark,
            f"{self.output}/matches",
            "person_id bigint, state string, channel string, matched_at timestamp_ntz",
            lambda df: df,
            day_bucket("matched_at"),
            self.batches_between_rewrites,
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        campaign, settings = self.campaign, self.settings
        contacts = campaign.stream("voter_contacts", files_per_batch)
        responses = campaign.stream("voter_responses", files_per_batch)
        attempt_events = to_events(
            touches(contacts, campaign["contact_types"], settings),
            "touched_at",
            texted=is_text(settings),
            called=is_call(settings),
        )
        response_events = to_events(
            responses.where(is_qualifying_response(settings)),
            "responded_at",
            supports=F.lit(True),
        )
        return filter_known_voters(
            attempt_events.unionByName(response_events, allowMissingColumns=True)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def is_new_match(attempt_flag: str) -> Column:
            was_matched = F.col(f"was_{attempt_flag}") & F.col("was_supports")
            return F.col(attempt_flag) & F.col("supports") & ~was_matched

        is_new = by_channel(
            "is_new", *map(is_new_match, ("texted", "called")), self.settings
        )
        with self._instants.raising(batch_id, batch) as changed:
            matches = changed.where("supports").select("*", is_new).where("is_new")
            self._matches.merge_batch(
                batch_id, matches.withColumnRenamed("at", "matched_at")
            )

    def result(self) -> DataFrame:
        return self._matches.read()


def stream_answer_matches(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Stream voter contacts and responses, and return attempts matched to a supporter response."""
    return AnswerMatchStream(Campaign(spark, source, settings), output).catch_up()
