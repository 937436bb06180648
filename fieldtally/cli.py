"""Outreach funnel reports, loads, streams and analyses on Spark."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from fieldtally.campaign import Campaign
from fieldtally.jobs.backfill import crm_progress_backfill, voter_progress_backfill
from fieldtally.jobs.corrections import IDS_PER_RUN, CurrentContacts
from fieldtally.jobs.incremental import ProgressStore
from fieldtally.jobs.lists import freeze_audience, publish_targets
from fieldtally.jobs.loading import ContactFileLoader, SurveyFileLoader, TargetListStore
from fieldtally.jobs.reports import REPORTS, refresh_reports
from fieldtally.jobs.summaries import approx_reach_from_daily_summaries
from fieldtally.jobs.writeback import platform_writeback
from fieldtally.operators.funnel import report_sort_order
from fieldtally.queries import QUERIES, get_query_summary
from fieldtally.session import build_session
from fieldtally.settings import Settings
from fieldtally.sources.locations import CATALOG_PREFIX, open_location
from fieldtally.sources.schemas import InputError, conform_to_schema
from fieldtally.streaming.bursts import ContactBurstStream
from fieldtally.streaming.funnel import VoterFunnelStream
from fieldtally.streaming.hourly import HourlyActivityStream
from fieldtally.streaming.landing import ContactLandingStream
from fieldtally.streaming.matches import AnswerMatchStream
from fieldtally.streaming.pledges import PledgeStream

STREAMS = {
    "funnel": VoterFunnelStream,
    "hourly": HourlyActivityStream,
    "bursts": ContactBurstStream,
    "matches": AnswerMatchStream,
    "pledges": PledgeStream,
    "landing": ContactLandingStream,
}
BACKFILLS = {"voter": voter_progress_backfill, "crm": crm_progress_backfill}
CSV_LOADERS = {"contacts": ContactFileLoader, "answers": SurveyFileLoader}
PUBLICATIONS = {
    "audience": freeze_audience,
    "targets": publish_targets,
    "daily-reach": approx_reach_from_daily_summaries,
}

_ANY_LOCATION = f"a folder, or {CATALOG_PREFIX}<database>"

Command = Callable[[Campaign, Namespace], None]


def refresh(campaign: Campaign, args: Namespace) -> None:
    """Rebuild the progress reports and replace their stored tables."""
    reports = args.report or REPORTS
    refresh_reports(
        campaign.spark, args.input, args.output, None, campaign.settings, reports
    )


def backfill(campaign: Campaign, args: Namespace) -> None:
    """Rebuild the reports' histories for some or all days."""
    for report in args.report or BACKFILLS:
        BACKFILLS[report](
            campaign.spark, args.input, campaign.settings, args.output, args.day
        )


def writeback(campaign: Campaign, args: Namespace) -> None:
    """Export the platform's conversations and pledges that the voter file lacks, each once."""
    platform_writeback(campaign.spark, args.input, campaign.settings, args.output)


def merge_progress(campaign: Campaign, args: Namespace) -> None:
    """Merge a delivery of either voter log, and any new platform rows, and print the report."""
    store = ProgressStore(campaign, args.output)
    store.merge_platform()
    merge = store.merge_contacts if args.kind == "contacts" else store.merge_responses
    merge(
        f"{args.kind} {args.delivery}",
        _read_delivery(campaign, args, f"voter_{args.kind}"),
    )
    store.report().orderBy(report_sort_order(campaign.settings)).show(
        args.rows, truncate=False
    )


def merge_contacts(campaign: Campaign, args: Namespace) -> None:
    """Merge a delivery of voter contacts into the table of their current versions."""
    contacts = _read_delivery(campaign, args, "voter_contacts")
    CurrentContacts(campaign.spark, args.output, args.ids_per_run).merge(
        args.delivery, contacts
    )


def load_targets(campaign: Campaign, args: Namespace) -> None:
    """Store a delivery of the daily target list, replacing the days that it holds."""
    exports = _read_delivery(campaign, args, "target_exports")
    TargetListStore(campaign.spark, args.output).load(args.delivery, exports)


def load_csv(campaign: Campaign, args: Namespace) -> None:
    """Load the CSV files of a folder that have not been loaded before."""
    CSV_LOADERS[args.kind](campaign, args.files, args.output).catch_up()


def publish(campaign: Campaign, args: Namespace) -> None:
    """Store the eligible audience, today's targets or the daily reach summaries."""
    PUBLICATIONS[args.kind](campaign.spark, args.input, campaign.settings, args.output)


def stream(campaign: Campaign, args: Namespace) -> None:
    """Keep a stored result current as input files arrive."""
    job = STREAMS[args.kind](campaign, args.output)
    job.start(args.every, args.files_per_batch).awaitTermination()


def query(campaign: Campaign, args: Namespace) -> None:
    """Run a query, and store its result under its name or print the first rows."""
    result = QUERIES[args.name](campaign.spark, args.input, campaign.settings)
    if args.output:
        open_location(campaign.spark, args.output).replace(args.name, result)
    else:
        result.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fieldtally", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def add(command: Command, needs_input: bool = True) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(run=command, input={}, settings=None, run_at=None)
        sub.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_spark_setting,
            help="a Spark key=value",
        )
        if command in (refresh, publish, query):
            sub.add_argument(
                "--output", required=command is not query, help=_ANY_LOCATION
            )
        else:
            sub.add_argument(
                "--output", required=True, type=_folder, help="the job's own folder"
            )
        sub.add_argument("--settings", help="a TOML file with the drive's settings")
        if needs_input:
            sub.add_argument(
                "--input", help=f"{_ANY_LOCATION}; the settings can name others"
            )
            sub.add_argument(
                "--run-at",
                type=datetime.fromisoformat,
                help="as 2020-10-31T07:30Z; default now",
            )
        return sub

    def add_delivery(sub: ArgumentParser) -> ArgumentParser:
        sub.add_argument("--delivery", required=True, help="a name for this delivery")
        sub.add_argument(
            "--files", required=True, help="the delivery's Parquet file or folder"
        )
        return sub

    add(refresh).add_argument(
        "--report", action="append", choices=REPORTS, help="default both"
    )

    sub = add(backfill)
    sub.add_argument(
        "--report", action="append", choices=BACKFILLS, help="default both"
    )
    sub.add_argument(
        "--day",
        action="append",
        default=[],
        type=date.fromisoformat,
        help="default all",
    )

    add(writeback)

    sub = add_delivery(add(merge_progress))
    sub.add_argument("kind", choices=["contacts", "responses"])
    sub.add_argument("--rows", type=int, default=200, help="how many rows to print")

    sub = add_delivery(add(merge_contacts, needs_input=False))
    sub.add_argument(
        "--ids-per-run", type=int, default=IDS_PER_RUN, help="about a day's worth"
    )

    add_delivery(add(load_targets, needs_input=False))

    sub = add(load_csv)
    sub.add_argument("kind", choices=CSV_LOADERS)
    sub.add_argument(
        "--files", required=True, help="the folder that the exports are put in"
    )

    add(publish).add_argument("kind", choices=PUBLICATIONS)

    sub = add(stream)
    sub.add_argument("kind", choices=STREAMS)
    sub.add_argument(
        "--every", help='keep running, as in "5 minutes"; default: catch up and stop'
    )
    sub.add_argument("--files-per-batch", type=int, help="default all that are waiting")

    sub = add(query)
    sub.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    sub.add_argument("--rows", type=int, default=50, help="how many rows to print")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in QUERIES:
            print(f"{name:32}{get_query_summary(name)}")
        return 0
    try:
        settings = Settings.from_toml(args.settings) if args.settings else Settings()
        settings = settings.at(args.run_at)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use these settings: {error}")
    spark = build_session(f"fieldtally {args.command}", dict(args.conf))
    try:
        args.run(Campaign(spark, args.input, settings), args)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _read_delivery(campaign: Campaign, args: Namespace, table: str) -> DataFrame:
    columns = campaign.settings.stored_as(table).columns
    try:
        return conform_to_schema(
            campaign.spark.read.parquet(args.files), table, columns
        )
    except AnalysisException as error:
        raise InputError(
            f"{args.files} cannot be read ({error.getCondition()})"
        ) from error


def _spark_setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not of the form key=value")
    return key, value


def _folder(location: str) -> str:
    if location.startswith(CATALOG_PREFIX):
        raise ArgumentTypeError(
            "this job keeps its tables in a folder, not in a catalog"
        )
    return location
