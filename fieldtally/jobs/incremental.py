"""Incrementally update the voter report without rescanning the contact log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.jobs.deliveries import AUTUMN_2020_DELIVERY_STARTS, split_by_load_date
from fieldtally.operators import voter_credit
from fieldtally.operators.voter_credit import (
    VOTER_TIME_KEY,
    build_answer_signals,
    build_touch_signals,
)
from fieldtally.session import map_concurrently
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.upsert_table import UpsertTable, day_bucket
from fieldtally.sources.workspace import materialize, new_work_folder

DELIVERIES_BETWEEN_REWRITES = 7

_PLATFORM = "platform"


class ProgressStore:
    """Persistent per-voter progress that deliveries can be upserted into in any order.

    A second table, ``instants``, holds signals per voter and timestamp, bucketed by day. Each
    delivery is read once and matched against the stored signals for the days it covers, so a contact
    and its response are credited regardless of arrival order. Progress rows store the inputs to
    attribution; credit is assigned at report time. A store must always use its initial settings.
    """

    def __init__(self, campaign: Campaign, output: str) -> None:
        self._campaign = campaign
        self.table = UpsertTable(
            campaign.spark,
            f"{output}/progress",
            voter_credit.PROGRESS_SCHEMA,
            voter_credit.merge_progress,
            max_pending=DELIVERIES_BETWEEN_REWRITES,
        )
        self.instants = UpsertTable(
            campaign.spark,
            f"{output}/instants",
            voter_credit.SIGNAL_SCHEMA,
            voter_credit.merge_signals,
            bucket=day_bucket("at"),
            max_pending=DELIVERIES_BETWEEN_REWRITES,
        )

    def deliveries(self) -> list[str]:
        """Return the names of the committed deliveries, oldest first."""
        return self.instants.deliveries()

    def merge_platform(self) -> None:
        """Merge new signals from the texting platform and voter responses.

        These tables have no load timestamp, so they are read in full and diffed against the store.
        """
        self._merge(_PLATFORM, self._new_platform_instants())

    def merge_contacts(self, delivery: str, contacts: DataFrame) -> None:
        """Merge one delivery of voter contacts, skipping it if already committed."""
        if delivery not in self.deliveries():
            self._merge(delivery, self._contact_instants(contacts))

    def merge_responses(self, delivery: str, responses: DataFrame) -> None:
        """Merge one delivery of voter responses, skipping it if already committed."""
        if delivery not in self.deliveries():
            self._merge(
                delivery,
                _instants(build_answer_signals(responses, self._campaign.settings)),
            )

    def catch_up(self, contacts: Mapping[str, DataFrame]) -> None:
        """Merge the platform data, then each uncommitted contact delivery in order.

        Inputs are read concurrently, since only the merges depend on one another.
        """
        committed = self.deliveries()
        read_tasks = {_PLATFORM: self._new_platform_instants} | {
            delivery: partial(self._contact_instants, df)
            for delivery, df in contacts.items()
            if delivery not in committed
        }
        signal_dfs = map_concurrently(self._campaign.spark, call, read_tasks.values())
        for delivery, signals in zip(read_tasks, signal_dfs, strict=True):
            self._merge(delivery, signals)

    def report(self) -> DataFrame:
        """Compute the voter report's measures using only the stored progress and the audience."""
        flags = voter_credit.compute_progress_flags(
            self.table.read(), self._campaign.settings
        )
        return self._campaign.voter_funnel(flags)

    def _contact_instants(self, contacts: DataFrame) -> DataFrame:
        touches = self._campaign.named_touches_of(contacts)
        return _instants(build_touch_signals(touches, self._campaign.settings))

    def _new_platform_instants(self) -> DataFrame:
        campaign = self._campaign
        settings = self._campaign.settings
        texts = build_touch_signals(campaign.platform_touches, settings)
        current = _instants(
            texts.union(build_answer_signals(campaign["voter_responses"], settings))
        )
        if self.instants.is_empty():
            return current
        stored = self.instants.like(current, VOTER_TIME_KEY).withColumn(
            "before", F.col("signals")
        )
        return materialize(
            stored.unionByName(current, allowMissingColumns=True)
            .groupBy(*VOTER_TIME_KEY)
            .agg(
                F.bit_or("signals").alias("signals"), F.bit_or("before").alias("before")
            )
            .where(~F.col("signals").eqNullSafe(F.col("before")))
            .drop("before")
        )

    def _merge(self, delivery: str, new_signals: DataFrame) -> None:
        combined = self.instants.like(new_signals, VOTER_TIME_KEY).unionByName(
            new_signals
        )
        progress = voter_credit.signals_to_progress(
            voter_credit.merge_signals(combined)
        )
        write_tasks = [
            partial(self.table.prepare, delivery, progress),
            partial(self.instants.prepare, delivery, new_signals),
        ]
        # Commit progress first: a failure between commits only replays its merge, which is idempotent.
        for commit in map_concurrently(self._campaign.spark, call, write_tasks):
            commit()


def voter_progress_incremental(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
    delivery_starts: Iterable[date] = AUTUMN_2020_DELIVERY_STARTS,
) -> DataFrame:
    """Merge all new input data into the progress store and return the voter report."""
    campaign = Campaign(spark, source, settings)
    store = ProgressStore(campaign, output or new_work_folder(spark, "progress"))
    store.catch_up(
        split_by_load_date(
            campaign["voter_contacts"], delivery_starts, store.deliveries()
        )
    )
    return store.report()


def _instants(signals: DataFrame) -> DataFrame:
    return materialize(voter_credit.merge_signals(signals))
