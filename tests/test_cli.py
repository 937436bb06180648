"""Test that every job can be run from the CLI."""

import pytest

from fieldtally import Campaign, cli
from fieldtally.campaign_sql import TARGETS
from fieldtally.jobs.backfill_sql import CRM_HISTORY
from fieldtally.jobs.corrections import CurrentContacts
from fieldtally.jobs.corrections_sql import CURRENT_CONTACTS
from fieldtally.jobs.loading import TargetListStore
from fieldtally.jobs.reports_sql import CRM_PROGRESS
from fieldtally.plans.texting_sql import SCOPE_MESSAGES
from fieldtally.plans.voter_report_sql import VOTER_FUNNEL
from fieldtally.queries import QUERIES
from fieldtally.settings import AUTUMN_2020
from fieldtally.sources.delimited import write_csv
from fieldtally.streaming.results_sql import HOURLY_ACTIVITY
from tests.compare import assert_matches_sql
from tests.tables import append_parquet_file, tangled_tables, write_tables


@pytest.fixture
def campaign(spark, tangled):
    return Campaign(spark, tangled, AUTUMN_2020)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, tangled, output):
    def run_command(*args):
        common_args = [
            "--input",
            tangled,
            "--output",
            output,
            "--run-at",
            "2020-10-31T07:30Z",
        ]
        assert cli.main([*args, *common_args]) == 0

    return run_command


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_refresh(spark, run, tangled, output):
    run("refresh", "--report", "crm")
    assert_matches_sql(
        spark.read.parquet(f"{output}/crm_progress.parquet"), tangled, CRM_PROGRESS
    )


def test_backfill_single_day(spark, run, tangled, output):
    run("backfill", "--day", "2020-10-19")
    stored_df = spark.read.parquet(f"{output}/crm_history").drop("export_date")
    expected_sql = f"SELECT * EXCLUDE export_date FROM ({CRM_HISTORY}) WHERE export_date = '2020-10-19'"
    assert assert_matches_sql(stored_df, tangled, expected_sql) > 0


def test_query_with_settings_file(spark, run, tangled, output, tmp_path):
    (tmp_path / "drive.toml").write_text('import_folder = "Partners"')
    run("query", "scope_messages", "--settings", str(tmp_path / "drive.toml"))
    stored_df = spark.read.parquet(f"{output}/scope_messages.parquet")
    assert (
        assert_matches_sql(
            stored_df, tangled, SCOPE_MESSAGES.replace("outreach", "partners")
        )
        > 0
    )


def test_publish(spark, run, tangled, output):
    run("publish", "targets")
    assert_matches_sql(
        spark.read.parquet(f"{output}/current_targets.parquet"), tangled, TARGETS
    )


def test_stream(run, campaign, tangled, output):
    run("stream", "hourly")
    assert_matches_sql(
        cli.STREAMS["hourly"](campaign, output).result(), tangled, HOURLY_ACTIVITY
    )


def test_load_csv(run, campaign, tangled, output, tmp_path):
    csv_dir = str(tmp_path / "files")
    write_csv(campaign["voter_contacts"], csv_dir)
    run("load-csv", "contacts", "--files", csv_dir)
    loaded_df = cli.CSV_LOADERS["contacts"](campaign, csv_dir, output).result()
    assert_matches_sql(loaded_df.drop("status"), tangled, "FROM voter_contacts")


def test_merge_progress_prints_report_and_includes_new_platform_rows(
    spark, output, tmp_path, capsys
):
    tables = tangled_tables(seed=1)
    messages = tables.pop("messages")
    input_dir = write_tables(tmp_path / "in", **tables)
    delivery_args = [
        "--delivery",
        "all",
        "--files",
        f"{input_dir}/voter_contacts.parquet",
    ]
    argv = [
        "merge-progress",
        "contacts",
        *delivery_args,
        "--input",
        input_dir,
        "--output",
        output,
    ]
    assert cli.main(argv) == 0
    assert "All States" in capsys.readouterr().out
    append_parquet_file(input_dir, "messages", messages)
    assert cli.main(argv) == 0
    report_df = cli.ProgressStore(
        Campaign(spark, input_dir, AUTUMN_2020), output
    ).report()
    assert_matches_sql(report_df, input_dir, VOTER_FUNNEL)


def test_writeback(run, tmp_path):
    run("writeback")
    assert list(tmp_path.glob("out/uploads/run=1/for_state=PA/*.csv"))


def test_delivery_commands_do_not_require_input_option(spark, tangled, output):
    for command, table_name in {
        "merge-contacts": "voter_contacts",
        "load-targets": "target_exports",
    }.items():
        delivery_args = [
            "--delivery",
            "all",
            "--files",
            f"{tangled}/{table_name}.parquet",
        ]
        assert cli.main([command, *delivery_args, "--output", output]) == 0
    assert_matches_sql(
        CurrentContacts(spark, output).table.read(), tangled, CURRENT_CONTACTS
    )
    valid_targets_sql = "SELECT DISTINCT * FROM target_exports WHERE person_id NOTNULL AND export_date NOTNULL"
    assert_matches_sql(
        TargetListStore(spark, output).table.read(), tangled, valid_targets_sql
    )


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["query", "eligible_audience", "--input", str(tmp_path)]) == 1
    assert "input table audience cannot be read" in capsys.readouterr().err


def test_run_at_requires_time_zone(tangled, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "query",
                "eligible_audience",
                "--input",
                tangled,
                "--run-at",
                "2020-10-31T07:30",
            ]
        )
    assert "needs a time zone" in capsys.readouterr().err


def test_missing_delivery_is_reported_without_traceback(
    spark, tmp_path, output, capsys
):
    delivery_args = ["--delivery", "a", "--files", str(tmp_path / "nowhere")]
    assert cli.main(["merge-contacts", *delivery_args, "--output", output]) == 1
    assert "nowhere cannot be read" in capsys.readouterr().err


def test_stream_rejects_catalog_output(tangled, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["stream", "hourly", "--input", tangled, "--output", "catalog:reports"]
        )
    assert "not in a catalog" in capsys.readouterr().err
