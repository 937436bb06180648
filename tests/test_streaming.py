"""Check that streaming jobs match batch results regardless of arrival order or restarts."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from fieldtally import Campaign
from fieldtally.jobs.deliveries import AUTUMN_2020_DELIVERY_STARTS, split_by_load_date
from fieldtally.plans.attribution_sql import ANSWERED_ATTEMPTS
from fieldtally.settings import AUTUMN_2020
from fieldtally.sources.upsert_table import UpsertTable
from fieldtally.streaming import (
    bursts,
    funnel,
    hourly,
    landing,
    matches,
    pledges,
    results_sql,
)
from fieldtally.streaming.job import StreamJob
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    CANVASSED,
    PHONE,
    PLEDGE_QUESTION,
    SMS,
    TEXTED,
    append_parquet_file,
    at,
    tangled_tables,
    write_tables,
)

ONE_SHOT_RUNS = {
    funnel.stream_voter_funnel: results_sql.LOGGED_FUNNEL,
    hourly.stream_hourly_activity: results_sql.HOURLY_ACTIVITY,
    bursts.stream_contact_bursts: results_sql.CONTACT_BURSTS,
    matches.stream_answer_matches: ANSWERED_ATTEMPTS,
    pledges.stream_platform_pledges: results_sql.PLEDGED_VOTERS,
    landing.stream_contact_landing: results_sql.LANDED_CONTACTS,
}

JOBS = {
    funnel.VoterFunnelStream: (results_sql.LOGGED_FUNNEL, ["voter_contacts"]),
    hourly.HourlyActivityStream: (results_sql.HOURLY_ACTIVITY, ["voter_contacts"]),
    bursts.ContactBurstStream: (results_sql.CONTACT_BURSTS, ["voter_contacts"]),
    matches.AnswerMatchStream: (
        ANSWERED_ATTEMPTS,
        ["voter_contacts", "voter_responses"],
    ),
    pledges.PledgeStream: (results_sql.PLEDGED_VOTERS, ["message_surveys"]),
    landing.ContactLandingStream: (results_sql.LANDED_CONTACTS, ["crm_contacts"]),
}


def text(contacted_at, result=TEXTED, loaded=None):
    return 1, 1, "AZ", at(contacted_at), SMS, result, at(loaded or contacted_at)


def corrupt_parquet_files(files) -> None:
    """Overwrite Parquet files with zeros to verify that a job does not read them."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


@pytest.fixture
def arrivals(spark, tmp_path):
    """Provide a function that appends voter contacts, runs a job and returns its result."""
    source = write_tables(tmp_path / "in", audience=[(1, "AZ", "New", 1, None)])

    def append_and_run(job_type, *contacts):
        append_parquet_file(source, "voter_contacts", contacts)
        return job_type(
            Campaign(spark, source, AUTUMN_2020), str(tmp_path / "out")
        ).catch_up()

    return append_and_run


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize("run", ONE_SHOT_RUNS)
def test_one_shot_run_matches_reference_sql(spark, request, run, tables):
    source = request.getfixturevalue(tables)
    assert_matches_sql(run(spark, source), source, ONE_SHOT_RUNS[run])


@pytest.mark.parametrize("job_type", JOBS)
def test_handles_out_of_order_input_and_batch_replay(spark, tmp_path, job_type):
    class FailBeforeCommitJob(job_type):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise RuntimeError("power cut")

    sql, streamed_tables = JOBS[job_type]
    tables = tangled_tables(seed=2)
    pending_rows = {name: tables.pop(name) for name in streamed_tables}
    for rows in pending_rows.values():
        random.Random(0).shuffle(rows)
    source = write_tables(tmp_path / "in", **tables)
    output = str(tmp_path / "out")

    for part in range(3):
        for name, rows in pending_rows.items():
            append_parquet_file(source, name, rows[part::3])
        campaign = Campaign(spark, source, AUTUMN_2020)
        if part == 1:
            with pytest.raises(StreamingQueryException, match="power cut"):
                FailBeforeCommitJob(campaign, output).catch_up()
        assert (
            assert_matches_sql(job_type(campaign, output).catch_up(), source, sql) > 0
        )


def test_single_file_batches_with_compaction_match_reference_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StreamJob, "batches_between_rewrites", 1)
    contacts = tangled_tables(seed=3)["voter_contacts"]
    source = write_tables(tmp_path)
    for part in range(4):
        append_parquet_file(source, "voter_contacts", contacts[part::4])
    job = bursts.ContactBurstStream(Campaign(spark, source, AUTUMN_2020))
    assert_matches_sql(
        job.catch_up(files_per_batch=1), source, results_sql.CONTACT_BURSTS
    )


def test_running_job_processes_catalog_table_inserts(spark, tangled, tmp_path):
    tables = Campaign(spark, tangled, AUTUMN_2020)
    spark.sql("CREATE DATABASE live")
    for name in ("contact_types", "results"):
        tables[name].write.saveAsTable(f"live.{name}")
    initial_df, *later_dfs = split_by_load_date(
        tables["voter_contacts"], AUTUMN_2020_DELIVERY_STARTS
    ).values()
    initial_df.write.saveAsTable("live.voter_contacts")

    job = hourly.HourlyActivityStream(
        Campaign(spark, "catalog:live", AUTUMN_2020), str(tmp_path)
    )
    query = job.start(every="100 milliseconds")
    try:
        for contacts_df in later_dfs:
            contacts_df.write.insertInto("live.voter_contacts")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.catch_up(), tangled, results_sql.HOURLY_ACTIVITY)


def test_crash_between_flag_and_count_writes_loses_no_data(arrivals, monkeypatch):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "merge_batch", simulate_crash)
        arrivals(hourly.HourlyActivityStream, text("10-01 10:30"))
    counts_df = arrivals(hourly.HourlyActivityStream)
    assert_rows_equal(counts_df, [("AZ", "SMS Text", at("10-01 10:00"), 1, 0, 0)])


def test_funnel_counts_voter_once_across_batches(arrivals):
    job_type = funnel.VoterFunnelStream
    group = ("AZ", "New", 1)
    assert_rows_equal(arrivals(job_type), [(*group, 0, 0, 0, 0, 0, 0)])
    assert_rows_equal(
        arrivals(job_type, text("10-01 10:00")), [(*group, 1, 0, 1, 0, 0, 0)]
    )
    call = (2, 1, "AZ", at("09-11"), PHONE, CANVASSED, at("11-15"))
    assert_rows_equal(
        arrivals(job_type, text("10-02 10:00"), call), [(*group, 1, 1, 1, 0, 1, 1)]
    )


def test_on_time_record_removes_contact_from_late_count(arrivals):
    hour_key = ("AZ", "SMS Text", at("10-01 10:00"))
    late_row = text("10-01 10:30", CANVASSED, loaded="10-02 10:30:00.000001")
    assert_rows_equal(
        arrivals(hourly.HourlyActivityStream, late_row), [(*hour_key, 0, 0, 1)]
    )
    on_time_row = text("10-01 10:30", loaded="10-02 10:30")
    assert_rows_equal(
        arrivals(hourly.HourlyActivityStream, on_time_row), [(*hour_key, 1, 0, 0)]
    )


def test_late_attempt_merges_burst_and_isolated_attempt_across_midnight(arrivals):
    job_type = bursts.ContactBurstStream
    assert_rows_equal(
        arrivals(
            job_type, text("09-30 22:00"), text("09-30 22:30"), text("10-01 00:30")
        ),
        [(1, "AZ", at("09-30 22:00"), at("09-30 22:30"), 2, False)],
    )
    merged_burst = (1, "AZ", at("09-30 22:00"), at("10-01 00:30"), 4)
    assert_rows_equal(arrivals(job_type, text("09-30 23:30")), [(*merged_burst, False)])
    assert_rows_equal(
        arrivals(job_type, text("09-30 22:00", CANVASSED)), [(*merged_burst, True)]
    )


def test_funnel_includes_earlier_contacts_of_voter_added_to_audience(
    arrivals, tmp_path
):
    arrivals(funnel.VoterFunnelStream, text("10-01 10:00"))
    append_parquet_file(
        tmp_path / "in",
        "audience",
        [(1, "AZ", "New", 1, None), (1, "AZ", None, 1, None)],
    )
    counts = (1, 1, 0, 1, 0, 0, 0)
    assert_rows_equal(
        arrivals(funnel.VoterFunnelStream),
        [("AZ", "New", *counts), ("AZ", None, *counts)],
    )


def test_funnel_updates_state_only_for_voters_in_batch(spark, tmp_path):
    source = write_tables(tmp_path, **tangled_tables(seed=3))
    job = funnel.VoterFunnelStream(Campaign(spark, source, AUTUMN_2020))
    job.catch_up()
    append_parquet_file(
        source, "voter_contacts", [text("10-01 10:00"), text("10-02 10:00")]
    )
    query = job.start()
    query.awaitTermination()
    (progress,) = query.recentProgress
    (state_operator,) = progress.stateOperators
    assert (progress.numInputRows, state_operator.numRowsUpdated) == (2, 1)
    assert state_operator.numRowsTotal > 100


def test_burst_batches_skip_unaffected_days_and_clean_up_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StreamJob, "batches_between_rewrites", 1)
    source = write_tables(tmp_path / "in")
    output = tmp_path / "out"
    job = bursts.ContactBurstStream(Campaign(spark, source, AUTUMN_2020), str(output))
    append_parquet_file(
        source, "voter_contacts", [text("09-20 10:00"), text("09-20 10:30")]
    )
    job.catch_up(files_per_batch=1)
    september_files = {
        file: file.read_bytes() for file in output.glob("*/*/bucket=*/*.parquet")
    }
    corrupt_parquet_files(september_files)

    for minute in range(6):
        append_parquet_file(source, "voter_contacts", [text(f"10-20 10:0{minute}")])
    result_df = job.catch_up(files_per_batch=1)
    for file, content in september_files.items():
        file.write_bytes(content)
    assert sorted(row.attempts for row in result_df.collect()) == [2, 6]
    assert all(
        len(list(output.glob(f"{table}/0*"))) <= 4 for table in ("attempts", "bursts")
    )


def test_pledge_recipients_are_rebuilt_only_for_new_messages(spark, tmp_path):
    source = write_tables(tmp_path / "in")
    output = tmp_path / "out"
    day = date(2020, 10, 2)

    def append_message(person_id: int) -> None:
        attributes = [
            (f"m{person_id}", name, f"{person_id}000")
            for name in ("voterbase_id", "contact_id")
        ]
        append_parquet_file(
            source, "audience", [(person_id, "AZ", "New", 1, f"{person_id}000")]
        )
        append_parquet_file(
            source, "messages", [(f"m{person_id}", at("10-01"), "Outreach", "Ana")]
        )
        append_parquet_file(source, "message_attributes", attributes)

    def append_pledge_and_run(person_id: int):
        answer = (f"{person_id}000", "Ana", PLEDGE_QUESTION, "Yes", at("10-02"))
        append_parquet_file(source, "message_surveys", [answer])
        return pledges.stream_platform_pledges(spark, source, output=str(output))

    append_message(1)
    append_pledge_and_run(1)
    append_message(2)
    append_pledge_and_run(3)
    recipient_versions = set(output.glob("recipients/0*"))
    assert_rows_equal(
        append_pledge_and_run(2), [(1, "AZ", day, day), (2, "AZ", day, day)]
    )
    assert set(output.glob("recipients/0*")) == recipient_versions
