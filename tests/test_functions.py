"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fieldtally.functions import codes, text, times
from tests.compare import to_tuples
from tests.tables import at, make_dataframe

# This time does not exist in the test session's time zone, where DST skips from 02:00 to 03:00.
DST_GAP_TIME = datetime(2021, 3, 14, 2, 30)


def assert_maps(spark, column_fn, input_type: str, cases: dict) -> None:
    df = make_dataframe(spark, f"value {input_type}", [(value,) for value in cases])
    assert dict(to_tuples(df.select("value", column_fn(F.col("value"))))) == cases


def test_hour_and_week_truncation_ignore_session_time_zone(spark):
    assert_maps(
        spark,
        times.hour_start,
        "timestamp_ntz",
        {DST_GAP_TIME: datetime(2021, 3, 14, 2)},
    )
    mondays = {
        at("10-05"): date(2020, 10, 5),
        at("10-04 23:59"): date(2020, 9, 28),
        None: None,
    }
    assert_maps(spark, times.week_start, "timestamp_ntz", mondays)


def test_durations_are_wall_clock_hours(spark):
    def since_midnight(ts):
        return times.duration_hours(ts - times.day_start(ts))

    assert_maps(
        spark,
        since_midnight,
        "timestamp_ntz",
        {DST_GAP_TIME: 2.5, at("11-01 03:00"): 3.0},
    )


@pytest.mark.parametrize(
    ("instant", "stamp", "snapshot_day"),
    [
        ("2020-10-31T07:30Z", at("10-31 00:30"), date(2020, 10, 30)),
        ("2020-10-31T10:00+02:00", at("10-31 01:00"), date(2020, 10, 31)),
        ("2020-11-02T07:30Z", at("11-01 23:30"), date(2020, 11, 1)),
    ],
)
def test_named_time_zone_and_fixed_offset_differ_during_dst(
    spark, instant, stamp, snapshot_day
):
    run_at = datetime.fromisoformat(instant)
    columns = times.to_local_time(run_at, "America/Los_Angeles"), times.to_local_date(
        run_at, "-08:00"
    )
    assert to_tuples(spark.range(1).select(*columns)) == [(stamp, snapshot_day)]


def test_parse_day_accepts_both_date_formats(spark):
    day = date(2020, 9, 11)
    cases = {"2020-09-11": day, "11-Sep-2020": day, "31-Sep-2020": None, "soon": None}
    assert_maps(spark, times.parse_day, "string", cases)


def test_folder_name_requires_full_match_without_wildcards(spark):
    def matches_folder(path):
        return text.equals_ignoring_case(text.first_path_segment(path), "É_q.")

    matching = dict.fromkeys(["é_Q./a", "É_q."], True)
    non_matching = dict.fromkeys(
        ["Éxq./a", "É_qx/a", " É_q./a", "/É_q.", "É_q.\n", ""], False
    )
    assert_maps(
        spark, matches_folder, "string", {**matching, **non_matching, None: None}
    )


def test_whole_number_parses_integer_strings(spark):
    valid_cases = dict.fromkeys(["42", "42.0", " 042.00 "], 42)
    invalid_cases = dict.fromkeys(["42.5", "4e2", "", "9" * 30, None])
    assert_maps(spark, text.whole_number, "string", valid_cases | invalid_cases)


def test_unmapped_and_null_codes_use_the_default(spark):
    cases = {1: "a", 2: "other", 2**32 + 1: "other", None: "other"}
    assert_maps(
        spark, lambda code: codes.map_codes(code, {1: "a"}, "other"), "bigint", cases
    )
