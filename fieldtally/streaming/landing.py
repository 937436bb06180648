"""Ingest the CRM contact stream into a landing table, writing each distinct row exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators.contacts import committee_state
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.batch_table import BatchTable
from fieldtally.sources.schemas import extend_schema
from fieldtally.sources.workspace import cached
from fieldtally.streaming.job import StreamJob


class ContactLandingStream(StreamJob):
    """Writes valid rows enriched with channel, result and state, and quarantines invalid rows.

    Duplicates share a load time, so deduplication only scans the load dates present in the batch.
    """

    def __init__(self, campaign: Campaign, output: str | None = None) -> None:
        super().__init__(campaign, output)
        self._landed = BatchTable(
            self.spark,
            f"{self.output}/contacts",
            extend_schema(
                "crm_contacts", "state string, channel string, result string"
            ),
            dated_by="loaded_at",
        )
        self.quarantine = BatchTable(
            self.spark,
            f"{self.output}/quarantine",
            extend_schema("crm_contacts", "reason string"),
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.campaign.stream("crm_contacts", files_per_batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rejection_reason = F.when(F.isnull("person_id"), "no_person").when(
            F.isnull("contacted_at"), "no_time"
        )
        invalid_rows = batch.where(rejection_reason.isNotNull())
        self.quarantine.write(
            batch_id, invalid_rows.withColumn("reason", rejection_reason)
        )

        valid_rows = batch.where(rejection_reason.isNull()).distinct()
        if not self._landed.has_batches_before(batch_id):
            self._land(batch_id, valid_rows)
            return
        with cached(valid_rows):
            existing_rows = self._landed.earlier_like(
                batch_id, valid_rows, valid_rows.columns
            )
            self._land(
                batch_id, valid_rows.subtract(existing_rows.select(valid_rows.columns))
            )

    def result(self) -> DataFrame:
        return self._landed.read()

    def _land(self, batch_id: int, contacts: DataFrame) -> None:
        enriched = self.campaign.with_names(contacts)
        self._landed.write(
            batch_id, enriched.withColumn("state", committee_state(self.settings))
        )


def stream_contact_landing(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Stream the CRM contacts into a deduplicated table and return that table."""
    return ContactLandingStream(Campaign(spark, source, settings), output).catch_up()
