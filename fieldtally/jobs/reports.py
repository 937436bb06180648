"""Full refresh of the voter and CRM progress reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators import funnel
from fieldtally.session import map_concurrently
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.locations import open_location
from fieldtally.sources.paths import SharedPath
from fieldtally.sources.schemas import CRM_TABLES, VOTER_TABLES
from fieldtally.sources.workspace import materialize, new_work_folder


def voter_report(campaign: Campaign) -> DataFrame:
    """Build the voter audience funnel by state and segment, with a total row per segment."""
    return campaign.voter_funnel().select(
        "state",
        "segment",
        funnel.lookup_key().alias("lookup"),
        *funnel.MEASURES,
        campaign.update_time.alias("update_time"),
    )


def crm_report(campaign: Campaign) -> DataFrame:
    """Build the funnel for today's CRM targets by state, with a total row."""
    return funnel.crm_funnel(campaign.target_flags, campaign.settings).select(
        "state", "segment", *funnel.MEASURES, campaign.update_time.alias("update_time")
    )


@dataclass(frozen=True)
class Report:
    """A report definition: output table, input tables and build function."""

    table: str
    inputs: tuple[str, ...]
    build: Callable[[Campaign], DataFrame]


REPORTS = {
    "voter": Report("voter_progress", VOTER_TABLES, voter_report),
    "crm": Report("crm_progress", CRM_TABLES, crm_report),
}


def refresh_reports(
    spark: SparkSession,
    source: Source,
    output: str | None,
    run_at: datetime | None = None,
    settings: Settings | None = None,
    reports: Iterable[str] = tuple(REPORTS),
) -> dict[str, DataFrame]:
    """Rebuild reports, overwrite their tables in ``output`` and return them keyed by report name.

    All reports share one run timestamp: ``run_at``, falling back to the settings, then to now.
    Inputs are validated up front and every report is materialized before any table is overwritten,
    so an earlier failure leaves the previous results intact. The overwrite is brief but not atomic:
    a failure during it leaves the table empty until the next run.
    """
    selected = {name: REPORTS[name] for name in reports}
    campaign = Campaign(spark, source, (settings or Settings()).at(run_at))
    campaign.require(*(name for report in selected.values() for name in report.inputs))
    destination = open_location(spark, output or new_work_folder(spark, "reports"))
    report_dfs = map_concurrently(
        spark, lambda report: materialize(report.build(campaign)), selected.values()
    )
    for report, df in zip(selected.values(), report_dfs, strict=True):
        # Reports are small (one row per state and segment), so write one sorted file for readers.
        sorted_df = df.coalesce(1).sortWithinPartitions(
            funnel.report_sort_order(campaign.settings)
        )
        destination.replace(report.table, sorted_df)
    return {name: destination.read(report.table) for name, report in selected.items()}


def refresh_from_settings_file(
    spark: SparkSession, settings_file: str, output: str, run_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Run ``refresh_reports`` on the tables listed under ``inputs`` in a TOML settings file.

    The file can be on any file system that Spark supports.
    """
    settings = Settings.from_toml_text(SharedPath(spark, settings_file).read_text())
    return refresh_reports(spark, {}, output, run_at, settings)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports, adding a ``report`` column with each report's name."""
    labeled_dfs = (df.withColumn("report", F.lit(name)) for name, df in reports.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def voter_progress(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Refresh the voter report: counts of voters attempted, reached and identified, by channel."""
    return refresh_reports(spark, source, output, settings=settings, reports=["voter"])[
        "voter"
    ]


def crm_progress(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Refresh the CRM report: the voter report's funnel measures for today's target list."""
    return refresh_reports(spark, source, output, settings=settings, reports=["crm"])[
        "crm"
    ]


def refresh_progress_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Refresh both reports and return their union, numbering each report's rows in sort order."""
    report_dfs = refresh_reports(spark, source, output, settings=settings)
    report_window = Window.partitionBy("report").orderBy(
        *funnel.report_sort_order(settings)
    )
    return union_reports(report_dfs).select(
        "report",
        F.row_number().over(report_window).alias("position"),
        *report_dfs["voter"].columns,
    )
