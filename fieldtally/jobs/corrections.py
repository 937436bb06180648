"""Maintain a table with the latest version of each contact."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.jobs.deliveries import AUTUMN_2020_DELIVERY_STARTS, split_by_load_date
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import extend_schema
from fieldtally.sources.upsert_table import UpsertTable
from fieldtally.sources.workspace import new_work_folder

# The latest version is the maximum by these columns, with nulls sorting lowest. Including every
# column breaks ties deterministically, regardless of the order in which versions arrive.
VERSION_ORDER_COLUMNS = [
    "loaded_at",
    "result_id",
    "contacted_at",
    "contact_type_id",
    "person_id",
    "state",
]

BUCKETS = 4096
IDS_PER_RUN = 1_000_000


class CurrentContacts:
    """Stores one row per contact: its full latest record and its first load timestamp.

    Contact ids increase monotonically and corrections arrive within days, so ranges of
    ``ids_per_run`` consecutive ids are assigned to buckets round-robin and a delivery rewrites
    only the few affected buckets. Set it to about one day of ids and do not change it once the
    table exists. Unordered ids give the same result but rewrite more buckets.
    """

    def __init__(
        self, spark: SparkSession, output: str, ids_per_run: int = IDS_PER_RUN
    ) -> None:
        self.table = UpsertTable(
            spark,
            f"{output}/contacts",
            extend_schema("voter_contacts", "first_loaded_at timestamp_ntz"),
            _get_latest_versions,
            bucket=f"pmod(contact_id div {ids_per_run:d}, {BUCKETS})",
        )

    def merge(self, delivery_name: str, contacts: DataFrame) -> None:
        """Upsert a delivery's new and corrected contacts."""
        self.table.merge(
            delivery_name, contacts.withColumn("first_loaded_at", F.col("loaded_at"))
        )


def merge_contact_corrections(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
    delivery_starts: Iterable[date] = AUTUMN_2020_DELIVERY_STARTS,
) -> DataFrame:
    """Upsert new contact log rows into the current contacts table and return the table."""
    contact_log = Campaign(spark, source, settings)["voter_contacts"]
    store = CurrentContacts(spark, output or new_work_folder(spark, "corrections"))
    for name, contacts in split_by_load_date(
        contact_log, delivery_starts, store.table.deliveries()
    ).items():
        store.merge(name, contacts)
    return store.table.read()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("contact_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER_COLUMNS)).alias("latest"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select("contact_id", "latest.*", "first_loaded_at")
    )
