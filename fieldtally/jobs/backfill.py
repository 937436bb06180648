"""Backfill report history with end-of-day snapshots."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.times import before, is_on_or_after
from fieldtally.operators import funnel, texting, voter_history
from fieldtally.operators.audience import get_target_rows
from fieldtally.operators.crm_history import flags_by_day
from fieldtally.operators.voter_credit import build_answer_signals, build_touch_signals
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.daily_table import DailyTable
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.workspace import materialize, new_work_folder

_MEASURES = ", ".join(f"{measure} bigint" for measure in funnel.MEASURES)
VOTER_HISTORY_SCHEMA = f"report_date date, state string, segment string, {_MEASURES}"
CRM_HISTORY_SCHEMA = f"export_date date, state string, {_MEASURES}"


def voter_progress_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
    days: Collection[date] = (),
) -> DataFrame:
    """Backfill the voter report for the given days and return the history table.

    Defaults to all days since the cutoff on which contacts were loaded. Each snapshot uses the
    contacts loaded, messages sent and answers given as of that day, with the current audience.
    Only the backfilled days are overwritten, including those that now have no rows.
    """
    campaign = Campaign(spark, source, settings)
    if not days:
        recent_contacts = campaign["voter_contacts"].where(
            is_on_or_after("loaded_at", settings.cutoff)
        )
        days = [
            day
            for (day,) in recent_contacts.select(F.to_date("loaded_at"))
            .distinct()
            .collect()
        ]
    snapshots = materialize(
        voter_history.build_daily_funnel(
            campaign.eligible_rows.select(*VOTER_KEY, "segment"),
            voter_history.get_first_flag_days(
                _signals_with_known_date(campaign), settings
            ),
            sorted(set(days)),
            settings,
        )
    )
    output = output or new_work_folder(spark, "backfill")
    history = DailyTable(
        spark, f"{output}/voter_history", VOTER_HISTORY_SCHEMA, "report_date"
    )
    if snapshots.isEmpty():
        history.empty_days(set(history.days()) & set(days))
    history.replace_days(snapshots)
    return history.read()


def crm_progress_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
    days: Collection[date] = (),
) -> DataFrame:
    """Backfill the CRM report for the given export days (default all) and return the history table.

    Only the backfilled days are overwritten, including those that now have no rows.
    """
    campaign = Campaign(spark, source, settings)
    exports = campaign["target_exports"]
    contacts = campaign["crm_contacts"]
    if days:
        exports = exports.where(F.col("export_date").isin(*days))
        contacts = contacts.where(before("loaded_at", max(days) + timedelta(days=1)))
    flags = flags_by_day(
        get_target_rows(exports, settings).distinct(),
        campaign.with_names(contacts),
        campaign["crm_responses"],
        settings,
    )
    snapshots = funnel.aggregate_by_state_with_totals(
        flags, ["export_date"], funnel.funnel_counts(), settings
    )

    output = output or new_work_folder(spark, "backfill")
    history = DailyTable(
        spark, f"{output}/crm_history", CRM_HISTORY_SCHEMA, "export_date"
    )
    if stored_days := set(history.days()):
        snapshots = materialize(snapshots)
        rebuilt_days = set(days) or _collect_export_dates(exports)
        history.empty_days(
            (stored_days & rebuilt_days) - _collect_export_dates(snapshots)
        )
    history.replace_days(snapshots)
    return history.read()


def _signals_with_known_date(campaign: Campaign) -> DataFrame:
    """Return all voter touch and answer signals, with the ``day`` each became available."""
    settings = campaign.settings
    messages = campaign["messages"].withColumn("sent_on", F.to_date("sent_at"))
    links = texting.link_recipients(
        messages,
        campaign["message_attributes"],
        campaign.crosswalk,
        settings,
        ["sent_on"],
    )
    texts = texting.platform_touches(links, campaign["message_surveys"], settings)
    texts = texts.withColumn("channel", F.lit(settings.text_channel))
    known_date = F.greatest("sent_on", F.to_date("touched_at"))
    return (
        build_touch_signals(
            campaign.named_touches, settings, F.to_date("loaded_at").alias("day")
        )
        .union(build_touch_signals(texts, settings, known_date))
        .union(
            build_answer_signals(
                campaign["voter_responses"], settings, F.to_date("responded_at")
            )
        )
    )


def _collect_export_dates(df: DataFrame) -> set[date]:
    return {day for (day,) in df.select("export_date").distinct().collect()}
