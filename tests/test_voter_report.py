"""Check the voter report against manually calculated results."""

from collections import defaultdict
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from fieldtally.jobs.reports import voter_progress
from fieldtally.operators.funnel import CHANNEL_FLAGS
from fieldtally.plans.audience import eligible_audience
from fieldtally.plans.contacts import rank_touches
from fieldtally.plans.texting import classify_answers, platform_touches
from fieldtally.plans.voter_report import (
    voter_person_flags,
    voter_progress_corrected,
    voter_progress_reconfigured,
)
from fieldtally.settings import AUTUMN_2020
from tests.compare import assert_rows_equal, to_tuples
from tests.tables import (
    CANVASSED,
    LOW_TURNOUT,
    NOT_HOME,
    PHONE,
    PLEDGE_QUESTION,
    SMS,
    STRONG,
    SUPPORT_QUESTION,
    TEXTED,
    UNKNOWN_CODE,
    WALK,
    at,
    write_tables,
)

T1, T2 = at("09-12 10:00"), at("09-13 10:00")


class VoterBuilder:
    """Builder that appends one voter's history to a set of test tables."""

    def __init__(self, tables, person_id, state, segment="New", district=1):
        self.tables = tables
        self.key = (person_id, state)
        self.external_id = f"{state}{person_id}"
        tables["audience"].append((*self.key, segment, district, self.external_id))

    def contact(self, contact_type, result, timestamp):
        contacts = self.tables["voter_contacts"]
        contacts.append(
            (len(contacts), *self.key, timestamp, contact_type, result, timestamp)
        )
        return self

    def answer(self, timestamp, question=SUPPORT_QUESTION):
        self.tables["voter_responses"].append((*self.key, timestamp, question, STRONG))
        return self

    def message(self, source="outreach/a", sent=T1):
        message_id = f"m{len(self.tables['messages'])}"
        self.tables["messages"].append((message_id, sent, source, "Ana"))
        self.tables["message_attributes"] += [
            (message_id, "voterbase_id", self.external_id),
            (message_id, "contact_id", f"c{self.external_id}"),
        ]
        return self

    def reply(self, response="Yes", question=PLEDGE_QUESTION, day="09-15", name="Ana"):
        row = (f"c{self.external_id}", name, question, response, at(f"{day} 12:00"))
        self.tables["message_surveys"].append(row)
        return self


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory):
    tables = defaultdict(list)
    VoterBuilder(tables, 1, "AZ")
    VoterBuilder(tables, 2, "AZ").contact(SMS, CANVASSED, T1).contact(
        SMS, TEXTED, T2
    ).answer(T1)
    VoterBuilder(tables, 3, "AZ").contact(PHONE, CANVASSED, T2).answer(T2)
    VoterBuilder(tables, 4, "AZ").contact(SMS, TEXTED, T1).contact(
        PHONE, CANVASSED, T2
    ).answer(T2)
    texted_twice = (
        VoterBuilder(tables, 5, "AZ").contact(SMS, TEXTED, T1).contact(SMS, TEXTED, T2)
    )
    texted_twice.contact(PHONE, NOT_HOME, T2).answer(T2)
    VoterBuilder(tables, 6, "AZ").contact(SMS, TEXTED, T2).contact(
        PHONE, NOT_HOME, T2
    ).answer(T2)
    texted_before_cutoff = VoterBuilder(tables, 7, "AZ").contact(
        SMS, TEXTED, at("09-10 23:59:59")
    )
    texted_before_cutoff.contact(WALK, CANVASSED, T1).contact(
        UNKNOWN_CODE, CANVASSED, T1
    )
    VoterBuilder(tables, 2, "NC").contact(SMS, UNKNOWN_CODE, at("09-11")).answer(
        at("09-11 00:00:01")
    )
    VoterBuilder(tables, 8, "NC").message().reply().contact(PHONE, NOT_HOME, T2).answer(
        T2
    )
    VoterBuilder(tables, 9, "NC").message().reply(day="09-01")
    VoterBuilder(tables, 10, "NC").message().reply(day="09-01").answer(
        at("09-20"), question=1
    )
    VoterBuilder(tables, 11, "NC").message().reply(question=None)
    VoterBuilder(tables, 12, "NC").message().reply(name="Bo")
    VoterBuilder(tables, 13, "NC").message(source="OutreachX/a").message(
        sent=at("09-10")
    )
    VoterBuilder(tables, 14, "VA", LOW_TURNOUT, district=2).message().reply("No")
    VoterBuilder(tables, 15, "VA", LOW_TURNOUT, district=3).contact(SMS, CANVASSED, T1)
    VoterBuilder(tables, 16, "VA", district=3)
    VoterBuilder(tables, 17, "VA", segment=None, district=2)
    VoterBuilder(tables, 18, None)
    VoterBuilder(tables, 19, "AZ", segment=None)
    return write_tables(tmp_path_factory.mktemp("voters"), **tables)


def get_active_flags(flags_df):
    return {
        (row.person_id, row.state): {flag for flag in CHANNEL_FLAGS if row[flag]}
        for row in flags_df.collect()
    }


def test_computes_channel_flags_per_voter(spark, worked_example):
    assert get_active_flags(voter_person_flags(spark, worked_example)) == {
        (1, "AZ"): set(),
        (2, "AZ"): {"texted", "t_canvassed", "t_ids"},
        (3, "AZ"): {"called", "c_canvassed"},
        (4, "AZ"): {"texted", "called", "c_canvassed", "c_ids"},
        (5, "AZ"): {"texted", "called", "t_ids", "c_ids"},
        (6, "AZ"): {"texted", "called", "t_ids"},
        (7, "AZ"): set(),
        (2, "NC"): {"texted"},
        (8, "NC"): {"texted", "t_canvassed", "called", "t_ids", "c_ids"},
        (9, "NC"): {"texted", "t_canvassed"},
        (10, "NC"): {"texted", "t_canvassed", "t_ids"},
        (11, "NC"): {"texted"},
        (12, "NC"): {"texted"},
        (13, "NC"): set(),
        (14, "VA"): {"texted", "t_canvassed"},
        (16, "VA"): set(),
        (19, "AZ"): set(),
    }


def test_report_is_stored_in_display_order(spark, worked_example):
    settings = AUTUMN_2020.at(datetime(2020, 10, 2, 7, 30, tzinfo=UTC))
    report_df = voter_progress(spark, worked_example, settings)
    assert to_tuples(report_df.drop("lookup", "update_time")) == [
        ("AZ", "New", 7, 5, 3, 4, 1, 4, 2, 4, 3, 2),
        ("AZ", None, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("NC", "New", 7, 6, 3, 6, 3, 1, 0, 2, 2, 1),
        ("VA", "New", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("VA", LOW_TURNOUT, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0),
        ("All States", "New", 14, 11, 6, 9, 4, 5, 2, 6, 5, 3),
        ("All States", LOW_TURNOUT, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0),
        ("All States", None, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    update_time = at("10-02 00:30")
    assert to_tuples(report_df.select("lookup", "update_time"))[:2] == [
        ("AZNew", update_time),
        (None, update_time),
    ]


def test_disabling_quirks_changes_only_affected_attribution_flags(
    spark, worked_example
):
    default_flags = get_active_flags(voter_person_flags(spark, worked_example))
    corrected_flags = get_active_flags(
        voter_person_flags(spark, worked_example, AUTUMN_2020.without_quirks())
    )
    changes = {
        voter: flags ^ default_flags[voter] for voter, flags in corrected_flags.items()
    }
    assert {voter: flags for voter, flags in changes.items() if flags} == {
        (3, "AZ"): {"c_ids"},
        (6, "AZ"): {"c_ids"},
        (10, "NC"): {"t_ids"},
    }


def test_audience_without_carve_out_drops_only_null_states(spark, worked_example):
    eligible_df = eligible_audience(
        spark, worked_example, replace(AUTUMN_2020, carve_out=None)
    )
    assert {row.person_id for row in eligible_df.collect()} == set(range(1, 20)) - {18}


@pytest.mark.parametrize(
    ("query", "universe"),
    [(voter_progress_reconfigured, 1), (voter_progress_corrected, 2)],
)
def test_counts_id_shared_by_states_with_same_truncated_label(
    spark, tmp_path, query, universe
):
    tables = defaultdict(list)
    for state in ("N" * 100, "N" * 100 + "C"):
        VoterBuilder(tables, 1, state).contact(SMS, TEXTED, T1)
    report_df = query(spark, write_tables(tmp_path, **tables), AUTUMN_2020)
    assert_rows_equal(
        report_df.select("state", "universe", "attempted", "texted"),
        [(label, universe, 2, universe) for label in ("N" * 100, "All States")],
    )


def test_group_with_only_null_person_id_has_zero_counts(spark, tmp_path):
    source = write_tables(tmp_path, audience=[(None, "AZ", "New", 1, None)])
    assert_rows_equal(
        voter_progress(spark, source).drop("lookup", "update_time"),
        [(state, "New", *[0] * 10) for state in ("AZ", "All States")],
    )


def test_shared_message_answers_apply_to_all_recipients(spark, tmp_path):
    tables = defaultdict(list)
    VoterBuilder(tables, 1, "AZ").message().reply()
    tables["message_attributes"].append(
        ("m0", "voterbase_id", VoterBuilder(tables, 2, "NC").external_id)
    )
    assert_rows_equal(
        platform_touches(spark, write_tables(tmp_path, **tables)),
        [
            (*voter, *touch)
            for voter in ((1, "AZ"), (2, "NC"))
            for touch in ((None, None), ("Pledge", at("09-15")))
        ],
    )


def test_classifies_answers_by_question_and_response(spark, tmp_path):
    cases = [
        (PLEDGE_QUESTION, "Yes", "Pledge"),
        (PLEDGE_QUESTION, "yes", "Canvassed"),
        (PLEDGE_QUESTION, "", "Canvassed"),
        (PLEDGE_QUESTION, None, None),
        ("Another?", "Yes", "Canvassed"),
        ("Another?", None, None),
        (None, "Yes", None),
        (None, "No", "Canvassed"),
    ]
    answers = [
        ("c", "Ana", question, response, None) for question, response, _ in cases
    ]
    classified_df = classify_answers(
        spark, write_tables(tmp_path, message_surveys=answers)
    )
    assert_rows_equal(classified_df.select("question", "response", "result"), cases)


def test_rank_touches_breaks_timestamp_ties_by_result_with_nulls_last(spark, tmp_path):
    tables = defaultdict(list)
    VoterBuilder(tables, 1, "AZ").contact(SMS, None, T1).contact(SMS, TEXTED, T1)
    VoterBuilder(tables, 1, "NC").contact(SMS, CANVASSED, T1).contact(SMS, NOT_HOME, T2)
    ranked_df = rank_touches(spark, write_tables(tmp_path, **tables))
    assert_rows_equal(
        ranked_df.select("touch_rank", "result"),
        [(1, "Not Home"), (2, "Canvassed"), (3, "Texted"), (4, None)],
    )
