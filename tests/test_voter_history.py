"""Check that each backfilled day matches the voter report on the data available as of that day."""

from datetime import date

import pytest

from fieldtally.jobs.backfill import voter_progress_backfill
from fieldtally.plans.voter_report_sql import VOTER_FUNNEL, VOTER_PROGRESS_CORRECTED
from fieldtally.settings import AUTUMN_2020
from fieldtally.sources.schemas import SCHEMAS
from tests.compare import assert_rows_equal, to_tuples, run_sql
from tests.tables import (
    SMS,
    TEXTED,
    append_parquet_file,
    at,
    short_histories,
    tangled_tables,
    write_tables,
)

AVAILABLE_AT_COLUMNS = {
    "voter_contacts": "loaded_at",
    "voter_responses": "responded_at",
    "messages": "sent_at",
    "message_surveys": "updated_at",
}


def filter_tables_as_of(tables: dict, day: date) -> dict:
    filtered = dict(tables)
    for name, timestamp_col in AVAILABLE_AT_COLUMNS.items():
        index = SCHEMAS[name].names.index(timestamp_col)
        filtered[name] = [
            r for r in tables[name] if r[index] is None or r[index].date() <= day
        ]
    return filtered


@pytest.mark.parametrize(
    ("make_tables", "settings", "sql"),
    [
        (tangled_tables, AUTUMN_2020, VOTER_FUNNEL),
        (tangled_tables, AUTUMN_2020.without_quirks(), VOTER_PROGRESS_CORRECTED),
        (short_histories, AUTUMN_2020, VOTER_FUNNEL),
    ],
    ids=["tangled", "without quirks", "short histories"],
)
def test_backfill_matches_point_in_time_reports(
    spark, tmp_path, make_tables, settings, sql
):
    tables = make_tables(1)
    history = to_tuples(
        voter_progress_backfill(spark, write_tables(tmp_path, **tables), settings)
    )
    load_days = {row[-1].date() for row in tables["voter_contacts"]}
    days = sorted({row[0] for row in history})
    assert days == sorted(day for day in load_days if day >= settings.cutoff)
    for day in {*days[:: len(days) // 8 + 1], days[-1]}:
        snapshot = write_tables(tmp_path / str(day), **filter_tables_as_of(tables, day))
        assert_rows_equal(
            run_sql(snapshot, sql), [row[1:] for row in history if row[0] == day]
        )


def test_backfilling_one_day_leaves_other_days_unchanged(spark, tmp_path):
    def make_sms_contact(person_id, loaded_at):
        return person_id, person_id, "AZ", at("10-01"), SMS, TEXTED, at(loaded_at)

    audience = [(person_id, "AZ", "New", 1, None) for person_id in (1, 2, 3)]
    contacts = [make_sms_contact(1, "10-01"), make_sms_contact(2, "10-02")]
    source = write_tables(tmp_path, audience=audience, voter_contacts=contacts)
    output = str(tmp_path / "out")
    first_day = date(2020, 10, 1)
    second_day = date(2020, 10, 2)
    voter_progress_backfill(spark, source, output=output)
    append_parquet_file(source, "voter_contacts", [make_sms_contact(3, "10-01")])
    history_df = voter_progress_backfill(
        spark, source, output=output, days=[second_day]
    )
    texted_df = history_df.where("state = 'AZ'").select("report_date", "texted")
    assert_rows_equal(texted_df, [(first_day, 1), (second_day, 3)])


def test_empty_inputs_have_no_history(spark, empty):
    assert voter_progress_backfill(spark, empty).isEmpty()
