"""Load vendor exports into tables and quarantine invalid rows.

The CSV loaders run as streaming queries that stop after processing all available files. The
checkpoint tracks processed files, so reloading a directory only ingests new ones.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign
from fieldtally.operators.validation import STATUS_OK, with_contact_status
from fieldtally.sources.batch_table import BatchTable
from fieldtally.sources.daily_table import DailyTable
from fieldtally.sources.delimited import PROVENANCE_SCHEMA, csv_records, stream_lines
from fieldtally.sources.schemas import SCHEMAS, conform_to_schema, extend_schema
from fieldtally.sources.upsert_table import UpsertTable
from fieldtally.sources.workspace import cached
from fieldtally.streaming.job import StreamJob

UNREADABLE = "unreadable"


class ContactFileLoader(StreamJob):
    """Loads CSV exports of the voter contact log, routing each row to contacts or quarantine.

    Rows are validated against the campaign's lookup tables.
    """

    def __init__(
        self, campaign: Campaign, files: str, output: str | None = None
    ) -> None:
        super().__init__(campaign, output)
        self._files = files
        self.contacts = BatchTable(
            self.spark, f"{self.output}/contacts", SCHEMAS["voter_contacts"]
        )
        self.quarantine = BatchTable(
            self.spark,
            f"{self.output}/quarantine",
            extend_schema("voter_contacts", f"status string, {PROVENANCE_SCHEMA}"),
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        return stream_lines(self.spark, self._files, files_per_batch)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("unreadable_line").isNull(), F.col("status")).otherwise(
            UNREADABLE
        )
        lookups = self.campaign["contact_types"], self.campaign["results"]
        with (
            csv_records(batch_df, "voter_contacts") as parsed,
            cached(
                with_contact_status(parsed, *lookups).withColumn("status", status)
            ) as validated,
        ):
            self.contacts.write(batch_id, validated.where(F.col("status") == STATUS_OK))
            self.quarantine.write(
                batch_id, validated.where(F.col("status") != STATUS_OK)
            )

    def result(self) -> DataFrame:
        """Return all rows loaded so far, accepted or quarantined, with their ``status``."""
        accepted = self.contacts.read().withColumn("status", F.lit(STATUS_OK))
        return accepted.union(self.quarantine.read().select(accepted.columns))


class SurveyFileLoader(StreamJob):
    """Loads CSV exports of platform survey answers, deduplicated with a count in ``copies``."""

    def __init__(
        self, campaign: Campaign, files: str, output: str | None = None
    ) -> None:
        super().__init__(campaign, output)
        self._files = files
        columns = SCHEMAS["message_surveys"].names
        # Duplicates share a timestamp, so an export only rewrites the weekly buckets it covers.
        self.answers = UpsertTable(
            self.spark,
            f"{self.output}/answers",
            extend_schema("message_surveys", "copies bigint"),
            lambda df: df.groupBy(*columns).agg(F.sum("copies").alias("copies")),
            bucket="coalesce(weekofyear(updated_at), 0)",
        )
        self.quarantine = BatchTable(
            self.spark,
            f"{self.output}/quarantine",
            extend_schema("message_surveys", f"reason string, {PROVENANCE_SCHEMA}"),
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        return stream_lines(self.spark, self._files, files_per_batch)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = F.when(F.col("unreadable_line").isNotNull(), UNREADABLE).when(
            F.coalesce("contact_id", F.lit("")) == "", "no_contact"
        )
        with (
            csv_records(batch_df, "message_surveys") as parsed,
            cached(parsed.withColumn("reason", reason)) as validated,
        ):
            self.quarantine.write(
                batch_id, validated.where(F.col("reason").isNotNull())
            )
            accepted = validated.where(F.col("reason").isNull())
            self.answers.merge_batch(batch_id, accepted.withColumn("copies", F.lit(1)))

    def result(self) -> DataFrame:
        return self.answers.read()


class TargetListStore:
    """Daily target lists, partitioned by date so each day can be read or overwritten separately."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._quarantine = f"{output}/quarantine"
        self.table = DailyTable(
            spark,
            f"{output}/target_exports.parquet",
            SCHEMAS["target_exports"],
            "export_date",
        )

    def load(self, delivery: str, exports: DataFrame) -> None:
        """Overwrite the delivery's date partitions; quarantine rows with a null person ID or date."""
        if not re.fullmatch(r"[\w.-]+", delivery):
            raise ValueError(f"{delivery!r} cannot name a delivery's folder")
        reason = F.when(F.isnull("person_id"), "no_person").when(
            F.isnull("export_date"), "no_date"
        )
        validated = conform_to_schema(exports, "target_exports").withColumn(
            "reason", reason
        )
        rejected = validated.where(F.col("reason").isNotNull())
        rejected.write.mode("overwrite").parquet(
            f"{self._quarantine}/delivery={delivery}"
        )
        self.table.replace_days(
            validated.where(F.col("reason").isNull()).drop("reason").distinct()
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their rejection reason and delivery."""
        schema = extend_schema("target_exports", "reason string, delivery string")
        return self._spark.read.schema(schema).parquet(self._quarantine)

    def sizes(self) -> DataFrame:
        """Count people per export date and subgroup, plus distinct people per date."""
        # Flag one row per person and date so people in several subgroups count once in the daily
        # total. Each window partition holds only that person's distinct rows for the date.
        person_day_window = Window.partitionBy("export_date", "person_id").orderBy(
            "subgroup"
        )
        return (
            self.table.read()
            .withColumn("stands_for_day", F.row_number().over(person_day_window) == 1)
            .groupBy("export_date", "subgroup")
            .agg(
                F.count("*").alias("people"),
                F.count_if("stands_for_day").alias("day_people"),
            )
            .withColumn(
                "day_people",
                F.sum("day_people").over(Window.partitionBy("export_date")),
            )
        )
