"""Incrementally maintain a table of pledged voters from the texting platform's responses."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators import texting
from fieldtally.operators.skew import broadcast_if_small
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.upsert_table import UpsertTable
from fieldtally.sources.workspace import materialize
from fieldtally.streaming.job import StreamJob

LINK_BUCKETS = 64

_LINK_INPUT_TABLES = ("messages", "message_attributes", "audience")


class PledgeStream(StreamJob):
    """Tracks each voter's first and last pledge dates. Pledges are never retracted.

    The recipient-to-voter mapping is stored under ``output`` and recomputed at startup only if the
    input files have changed. Each upload gets sequential IDs, so ID ranges are hashed into
    ``link_buckets`` buckets and a batch reads only the buckets containing its IDs. Use about one
    bucket per million messages, and do not change the bucket count for an existing output.
    """

    def __init__(
        self,
        campaign: Campaign,
        output: str | None = None,
        link_buckets: int = LINK_BUCKETS,
    ) -> None:
        super().__init__(campaign, output)
        self._pledged = UpsertTable(
            self.spark,
            f"{self.output}/pledged",
            "person_id bigint, state string, first_pledged_on date, last_pledged_on date",
            lambda df: df.groupBy(*VOTER_KEY).agg(*_pledge_date_aggregates()),
            max_pending=self.batches_between_rewrites,
        )

        def create_link_table(name: str, schema: str, key: str) -> UpsertTable:
            bucket_expr = (
                f"pmod(hash(left({key}, length({key}) - 3)), {link_buckets:d})"
            )
            path = f"{self.output}/{name}"
            return UpsertTable(
                self.spark, path, schema, lambda df: df.distinct(), bucket_expr
            )

        self._recipients = create_link_table(
            "recipients",
            "contact_id string, first_name string, address string",
            "contact_id",
        )
        self._voters = create_link_table(
            "voters", "address string, person_id bigint, state string", "address"
        )

    def prepare(self) -> None:
        files = sorted(
            file
            for name in _LINK_INPUT_TABLES
            for file in self.campaign[name].inputFiles()
        )
        file_list_hash = sha256("\n".join(files).encode()).hexdigest()
        if not files or file_list_hash not in self._voters.deliveries():
            links = self.campaign.platform_links()
            self._recipients.merge(
                file_list_hash, links.recipients.dropna(), again=True
            )
            self._voters.merge(file_list_hash, links.voters, again=True)

    def source(self, files_per_batch: int | None) -> DataFrame:
        day = F.to_date("updated_at")
        return (
            self.campaign.stream("message_surveys", files_per_batch)
            .where(texting.is_pledge(self.settings))
            .select(
                *texting.RECIPIENT_KEY,
                day.alias("first_pledged_on"),
                day.alias("last_pledged_on"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        address_pledges = _propagate_pledge_dates(
            batch, self._recipients, texting.RECIPIENT_KEY
        )
        self._pledged.merge_batch(
            batch_id,
            _propagate_pledge_dates(address_pledges, self._voters, ["address"]),
        )

    def result(self) -> DataFrame:
        return self._pledged.read()


def stream_platform_pledges(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Stream the platform's survey responses and return the voters who have pledged."""
    return PledgeStream(Campaign(spark, source, settings), output).catch_up()


def _propagate_pledge_dates(
    pledges: DataFrame, links: UpsertTable, join_keys: list[str]
) -> DataFrame:
    """Aggregate pledge dates per key and join them to the link table.

    A small batch is broadcast. A large one is materialized like the link table, giving a plan in
    which adaptive query execution can split skewed join keys.
    """
    dates_by_key = materialize(
        pledges.groupBy(*join_keys).agg(*_pledge_date_aggregates())
    )
    return links.like(dates_by_key, join_keys).join(
        broadcast_if_small(dates_by_key), join_keys
    )


def _pledge_date_aggregates() -> list[Column]:
    return [
        F.min("first_pledged_on").alias("first_pledged_on"),
        F.max("last_pledged_on").alias("last_pledged_on"),
    ]
