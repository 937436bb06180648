"""Tests for refresh and merge jobs: reruns, recovery, input validation and storage locations."""

from datetime import UTC, datetime, timedelta
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fieldtally import Campaign, InputError
from fieldtally.campaign_sql import ELIGIBLE_MEMBERS, TARGETS
from fieldtally.jobs import incremental, reports_sql
from fieldtally.jobs.corrections import CurrentContacts, merge_contact_corrections
from fieldtally.jobs.corrections_sql import CURRENT_CONTACTS
from fieldtally.jobs.deliveries import AUTUMN_2020_DELIVERY_STARTS, split_by_load_date
from fieldtally.jobs.incremental import ProgressStore, voter_progress_incremental
from fieldtally.jobs.lists import freeze_audience, publish_targets
from fieldtally.jobs.reports import (
    REPORTS,
    crm_progress,
    refresh_progress_reports,
    refresh_reports,
)
from fieldtally.plans.voter_report_sql import VOTER_FUNNEL
from fieldtally.settings import AUTUMN_2020
from fieldtally.sources.schemas import SCHEMAS, conform_to_schema
from fieldtally.sources.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    new_work_folder,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    SMS,
    STRONG,
    SUPPORT_QUESTION,
    TEXTED,
    append_parquet_file,
    at,
    make_dataframe,
    tangled_tables,
    write_tables,
)

EARLIER_RUN_SETTINGS = AUTUMN_2020.at(datetime(2020, 10, 20, tzinfo=UTC))


@pytest.fixture
def campaign(spark, tangled):
    return Campaign(spark, tangled, AUTUMN_2020)


@pytest.fixture
def deliveries(campaign):
    return split_by_load_date(campaign["voter_contacts"], AUTUMN_2020_DELIVERY_STARTS)


def test_refresh_overwrites_stale_and_partially_written_reports(
    spark, sample, tangled, tmp_path
):
    crm_progress(spark, sample, EARLIER_RUN_SETTINGS, str(tmp_path))
    # Simulate partial output from a run that was interrupted while writing the voter report.
    partial_output = tmp_path / "voter_progress.parquet"
    (partial_output / "_temporary").mkdir(parents=True)
    (partial_output / "part-0.parquet").write_text("cut off")

    refreshed = refresh_progress_reports(spark, tangled, output=str(tmp_path))
    assert_matches_sql(refreshed, tangled, reports_sql.REFRESH_PROGRESS_REPORTS)


def test_failed_refresh_preserves_previous_report(spark, campaign, tangled, tmp_path):
    previous_report = crm_progress(spark, tangled, output=str(tmp_path))
    tables = {name: campaign[name] for name in REPORTS["crm"].inputs}
    tables["crm_responses"] = tables["crm_responses"].where(
        F.raise_error("lost disk").isNull()
    )
    with pytest.raises(Exception, match="lost disk"):
        crm_progress(spark, tables, output=str(tmp_path))
    assert_matches_sql(previous_report, tangled, reports_sql.CRM_PROGRESS)


def test_run_timestamp_defaults_to_now(spark, tmp_path):
    source = write_tables(tmp_path / "in", audience=[(1, "AZ", "New", 1, None)])
    report = refresh_reports(spark, source, str(tmp_path / "out"))["voter"]
    now = datetime.now(ZoneInfo("America/Los_Angeles")).replace(tzinfo=None)
    assert abs(report.first().update_time - now) < timedelta(minutes=5)


def test_all_input_errors_are_reported_before_writing(spark, tmp_path):
    source = tmp_path / "in"
    for name in SCHEMAS.keys() - {"messages", "audience"}:
        append_parquet_file(source, name, [])
    invalid_schema = "person_id double, state string, segment string, district int"
    make_dataframe(spark, invalid_schema, []).write.parquet(
        str(source / "audience.parquet")
    )

    with pytest.raises(InputError) as exc_info:
        refresh_reports(spark, str(source), str(tmp_path / "out"))
    assert "messages cannot be read" in str(exc_info.value)
    assert "column person_id is double, not bigint" in str(exc_info.value)
    assert "column external_id is missing" in str(exc_info.value)
    assert not (tmp_path / "out").exists()


def test_schema_accepts_extra_columns_case_differences_and_narrow_integers(spark):
    df = make_dataframe(
        spark, "note string, RESULT string, result_id int", [("x", "Busy", 7)]
    )
    conformed = conform_to_schema(df, "results")
    assert conformed.dtypes == [("result_id", "bigint"), ("result", "string")]
    assert tuple(conformed.first()) == (7, "Busy")


def test_inputs_and_reports_support_catalog_tables(spark, campaign, tangled):
    spark.sql("CREATE DATABASE field")
    for name in REPORTS["crm"].inputs:
        campaign[name].write.saveAsTable(f"field.{name}")
    crm_progress(spark, "catalog:field", EARLIER_RUN_SETTINGS, "catalog:field")
    crm_progress(spark, "catalog:field", AUTUMN_2020, "catalog:field")
    assert_matches_sql(
        spark.table("field.crm_progress"), tangled, reports_sql.CRM_PROGRESS
    )


def test_audience_snapshot_is_never_overwritten(spark, sample, tangled, tmp_path):
    snapshot = freeze_audience(spark, tangled, output=str(tmp_path))
    with pytest.raises(AnalysisException):
        freeze_audience(spark, sample, output=str(tmp_path))
    assert_matches_sql(snapshot, tangled, ELIGIBLE_MEMBERS)


def test_publish_targets_overwrites_previous_targets(spark, tangled, tmp_path):
    assert not publish_targets(
        spark, tangled, EARLIER_RUN_SETTINGS, str(tmp_path)
    ).isEmpty()
    assert_matches_sql(
        publish_targets(spark, tangled, output=str(tmp_path)), tangled, TARGETS
    )


def test_progress_resumes_from_first_uncommitted_delivery(
    spark, campaign, deliveries, tangled, tmp_path
):
    store = ProgressStore(campaign, str(tmp_path))
    store.merge_platform()
    store.merge_contacts(*next(iter(deliveries.items())))
    report = voter_progress_incremental(spark, tangled, output=str(tmp_path))
    assert_matches_sql(report, tangled, VOTER_FUNNEL)
    assert store.table.deliveries() == ["platform", *deliveries]


def test_failure_between_the_two_commits_of_a_delivery_loses_no_data(
    spark, campaign, deliveries, tangled, tmp_path, monkeypatch
):
    def fail_commit():
        raise InterruptedError

    store = ProgressStore(campaign, str(tmp_path))
    store.merge_platform()
    monkeypatch.setattr(store.instants, "prepare", lambda *_: fail_commit)
    with pytest.raises(InterruptedError):
        store.merge_contacts(*next(iter(deliveries.items())))
    assert len(store.table.deliveries()) == 2 and store.deliveries() == ["platform"]
    report = voter_progress_incremental(spark, tangled, output=str(tmp_path))
    assert_matches_sql(report, tangled, VOTER_FUNNEL)


def test_progress_merge_is_idempotent_and_order_independent(
    campaign, deliveries, tangled, tmp_path
):
    store = ProgressStore(campaign, str(tmp_path))
    for i, contacts in enumerate(
        [*reversed(deliveries.values()), *deliveries.values()]
    ):
        store.merge_contacts(str(i), contacts)
    store.merge_contacts("empty", campaign["voter_contacts"].limit(0))
    store.merge_platform()
    assert_matches_sql(store.report(), tangled, VOTER_FUNNEL)


def test_late_arriving_responses_are_merged(spark, campaign, tangled, tmp_path):
    initial_tables = {name: campaign[name] for name in SCHEMAS}
    initial_tables["voter_responses"] = campaign["voter_responses"].limit(0)
    initial_store = ProgressStore(
        Campaign(spark, initial_tables, AUTUMN_2020), str(tmp_path)
    )
    initial_store.merge_platform()
    initial_store.merge_contacts("contacts", campaign["voter_contacts"])

    store = ProgressStore(campaign, str(tmp_path))
    store.merge_responses("responses", campaign["voter_responses"])
    assert_matches_sql(store.report(), tangled, VOTER_FUNNEL)


def test_rerun_ingests_all_newly_appended_rows(spark, tmp_path):
    tables = tangled_tables(seed=4)
    tables["voter_contacts"].sort(key=lambda row: row[-1])
    source = write_tables(tmp_path / "in")
    output = str(tmp_path / "out")
    for start, end in [(0, 0.4), (0.4, 0.9), (0.9, 1)]:
        for name, rows in tables.items():
            append_parquet_file(
                source, name, rows[int(start * len(rows)) : int(end * len(rows))]
            )
        report = voter_progress_incremental(spark, source, output=output)
        assert_matches_sql(report, source, VOTER_FUNNEL)
        contacts = merge_contact_corrections(spark, source, output=output)
        assert_matches_sql(contacts, source, CURRENT_CONTACTS)


def test_answer_is_attributed_to_text_in_either_delivery_order(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", audience=[(n, "AZ", "New", 1, None) for n in (1, 2)]
    )
    store = ProgressStore(Campaign(spark, source, AUTUMN_2020), str(tmp_path))
    ts = at("10-01")
    contacts = [(n, n, "AZ", ts, SMS, TEXTED, ts) for n in (1, 2)]
    texts = make_dataframe(spark, SCHEMAS["voter_contacts"], contacts)
    answers = [(n, "AZ", ts, SUPPORT_QUESTION, STRONG) for n in (1, 2)]
    store.merge_contacts("before", texts.where("person_id = 1"))
    store.merge_responses(
        "answers", make_dataframe(spark, SCHEMAS["voter_responses"], answers)
    )
    store.merge_contacts("after", texts.where("person_id = 2"))
    assert_rows_equal(store.report().select("texted", "t_ids"), [(2, 2)] * 2)


def test_delivery_pushes_down_load_time_filters_and_prunes_files_by_day(
    campaign, deliveries, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    _, october, _ = deliveries.values()
    plan = october._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at,2020-10-01" in plan
    assert "LessThanOrEqual(loaded_at,2020-10-31" in plan

    monkeypatch.setattr(incremental, "DELIVERIES_BETWEEN_REWRITES", 0)
    store = ProgressStore(campaign, str(tmp_path))
    store.merge_contacts("october", october)
    single_row = store.instants.read().where("to_date(at) = '2020-10-06'").limit(1)
    files = store.instants.like(materialize(single_row), ["person_id"]).inputFiles()
    assert len(files) == 1 < len(store.instants.read().inputFiles())


def test_corrections_merge_is_idempotent_and_order_independent(
    spark, deliveries, tangled, tmp_path
):
    store = CurrentContacts(spark, str(tmp_path), ids_per_run=40)
    first, second, third = deliveries.values()
    for i, contacts in enumerate([third, first, second, first]):
        store.merge(str(i), contacts)
    assert_matches_sql(store.table.read(), tangled, CURRENT_CONTACTS)


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "work")
