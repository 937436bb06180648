"""Test the CRM report and its backfill against hand-calculated results."""

from collections import defaultdict
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from fieldtally.jobs.backfill import crm_progress_backfill
from fieldtally.jobs.reports import crm_progress
from fieldtally.operators.funnel import CHANNEL_FLAGS
from fieldtally.plans.crm_report import (
    crm_credit_movement,
    crm_person_flags,
    unplaced_targets,
)
from fieldtally.settings import AUTUMN_2020
from tests.compare import assert_rows_equal, to_tuples
from tests.tables import (
    CANVASSED,
    DIST,
    FL,
    GOTV,
    NOT_HOME,
    NV,
    OTHER,
    PHONE,
    SMS,
    STRONG,
    SUPPORT_QUESTION,
    TEXTED,
    WALK,
    at,
    write_tables,
)

T1, T2 = at("09-12 10:00"), at("09-13 10:00")

# 00:30 on 2 October in Los Angeles, when it is still 1 October at a fixed UTC-8 offset.
SETTINGS = AUTUMN_2020.at(datetime(2020, 10, 2, 7, 30, tzinfo=UTC))


class CrmPersonBuilder:
    """Builder that appends one CRM person's history to the test input tables."""

    def __init__(self, tables, person_id, subgroup=GOTV, days=(1,)):
        self.tables = tables
        self.person_id = person_id
        tables["target_exports"] += [
            (person_id, subgroup, date(2020, 10, day)) for day in days
        ]

    def contact(
        self, committee_id, contact_type, result_code, contacted_at, loaded=None
    ):
        contacts = self.tables["crm_contacts"]
        contacts.append(
            (
                len(contacts),
                self.person_id,
                committee_id,
                contacted_at,
                contact_type,
                result_code,
                loaded or contacted_at,
            )
        )
        return self

    def answer(self, answered_at):
        self.tables["crm_responses"].append(
            (self.person_id, answered_at, SUPPORT_QUESTION, STRONG)
        )
        return self


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory):
    tables = defaultdict(list)
    CrmPersonBuilder(tables, 101)
    CrmPersonBuilder(tables, 102).contact(NV, WALK, CANVASSED, datetime(2019, 5, 1))
    CrmPersonBuilder(tables, 103).contact(NV, SMS, CANVASSED, T1).answer(T1)
    CrmPersonBuilder(tables, 104).contact(NV, SMS, CANVASSED, T1).answer(T1).contact(
        FL, PHONE, NOT_HOME, T2
    )
    CrmPersonBuilder(tables, 105).contact(DIST, SMS, TEXTED, T1).contact(
        FL, PHONE, CANVASSED, T2
    ).answer(T2)
    CrmPersonBuilder(tables, 106).contact(FL, PHONE, CANVASSED, T2).answer(T2)
    CrmPersonBuilder(tables, 107).contact(NV, SMS, TEXTED, T1).contact(
        OTHER, PHONE, NOT_HOME, T2
    ).answer(T1)
    CrmPersonBuilder(tables, 108).contact(DIST, SMS, CANVASSED, T1)
    CrmPersonBuilder(tables, 109, days=[2]).contact(NV, SMS, CANVASSED, T1)
    CrmPersonBuilder(tables, 110, subgroup="Tier 1").contact(NV, SMS, CANVASSED, T1)
    return write_tables(tmp_path_factory.mktemp("targets"), **tables)


def test_computes_channel_flags_per_target(spark, worked_example):
    flag_rows = crm_person_flags(spark, worked_example, SETTINGS).collect()
    assert {
        (row.person_id, row.state): {flag for flag in CHANNEL_FLAGS if row[flag]}
        for row in flag_rows
    } == {
        (102, "NV"): set(),
        (103, "NV"): {"texted", "t_canvassed", "t_ids"},
        (104, "NV"): {"texted", "t_canvassed"},
        (104, "FL"): {"called", "t_ids"},
        (105, "FL"): {"called", "c_canvassed", "c_ids"},
        (106, "FL"): {"called", "c_canvassed"},
        (107, "NV"): {"texted"},
    }


def test_report_is_sorted_by_state_with_total_last(spark, worked_example):
    update_time = at("10-02 00:30")
    assert to_tuples(crm_progress(spark, worked_example, SETTINGS)) == [
        ("FL", "EA", 3, 3, 2, 0, 0, 3, 2, 2, 1, 1, update_time),
        ("NV", "EA", 4, 3, 2, 3, 2, 0, 0, 1, 1, 0, update_time),
        ("All States", "EA", 7, 6, 4, 3, 2, 3, 2, 3, 2, 1, update_time),
    ]


def test_report_is_empty_for_day_without_export(spark, worked_example):
    assert crm_progress(spark, worked_example).isEmpty()


def test_tracks_text_credit_movement_between_states(spark, worked_example):
    assert_rows_equal(
        crm_credit_movement(spark, worked_example, SETTINGS),
        [("NV", "NV", 1, 1), ("NV", "FL", 1, 1), ("NV", "OTHER", 1, 0)],
    )


def test_lists_unplaced_targets_with_reason(spark, worked_example):
    assert_rows_equal(
        unplaced_targets(spark, worked_example, SETTINGS),
        [(101, "never_contacted", 0, None), (108, "no_state_committee", 1, T1)],
    )


def test_supports_state_count_exceeding_integer_bit_width(spark, tmp_path):
    states = {index: f"S{index:02d}" for index in range(100)}
    tables = defaultdict(list)
    target = CrmPersonBuilder(tables, 1).contact(DIST, SMS, TEXTED, T1).answer(T1)
    for committee_id in (0, 31, 60, 61, 99):
        target.contact(committee_id, PHONE, NOT_HOME, T2)
    settings = replace(SETTINGS, state_committees=states)
    flags_df = crm_person_flags(spark, write_tables(tmp_path, **tables), settings)
    assert_rows_equal(
        flags_df.select("state", "t_ids"),
        [(states[n], True) for n in (0, 31, 60, 61, 99)],
    )


def test_backfill_uses_contacts_loaded_as_of_each_day(spark, tmp_path):
    tables = defaultdict(list)
    target = (
        CrmPersonBuilder(tables, 1, days=[1, 2, 3])
        .answer(T1)
        .contact(NV, SMS, TEXTED, T1)
    )
    target.contact(FL, PHONE, NOT_HOME, T1, loaded=at("10-02 23:00"))
    target.contact(NV, SMS, TEXTED, T2, loaded=at("10-03"))
    history_df = crm_progress_backfill(spark, write_tables(tmp_path, **tables))
    assert_rows_equal(
        history_df.where("state <> 'All States'").select(
            "export_date", "state", "t_ids", "c_ids"
        ),
        [
            (date(2020, 10, 1), "NV", 1, 0),
            (date(2020, 10, 2), "NV", 0, 0),
            (date(2020, 10, 2), "FL", 1, 0),
            (date(2020, 10, 3), "NV", 0, 0),
            (date(2020, 10, 3), "FL", 1, 1),
        ],
    )


def test_backfill_overwrites_only_requested_days(spark, tmp_path):
    output_dir = str(tmp_path / "history")
    initial_tables = defaultdict(list)
    updated_tables = defaultdict(list)
    CrmPersonBuilder(initial_tables, 1, days=[1, 2, 3]).contact(NV, SMS, TEXTED, T1)
    CrmPersonBuilder(updated_tables, 1, days=[1, 2]).contact(FL, SMS, TEXTED, T1)
    crm_progress_backfill(
        spark, write_tables(tmp_path / "before", **initial_tables), output=output_dir
    )

    history_df = crm_progress_backfill(
        spark,
        write_tables(tmp_path / "after", **updated_tables),
        output=output_dir,
        days=[date(2020, 10, 2), date(2020, 10, 3)],
    )
    assert_rows_equal(
        history_df.where("state <> 'All States'").select("export_date", "state"),
        [(date(2020, 10, 1), "NV"), (date(2020, 10, 2), "FL")],
    )


def test_backfill_matches_report_with_quirks_disabled(spark, worked_example):
    settings = SETTINGS.without_quirks()
    history_df = crm_progress_backfill(
        spark, worked_example, settings, days=[date(2020, 10, 1)]
    )
    report_df = crm_progress(spark, worked_example, settings).drop(
        "segment", "update_time"
    )
    assert_rows_equal(history_df.drop("export_date"), to_tuples(report_df))
    assert to_tuples(report_df.select("state", "t_ids", "c_ids"))[:2] == [
        ("FL", 0, 2),
        ("NV", 3, 0),
    ]
