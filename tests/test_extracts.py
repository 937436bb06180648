"""Hand-computed cases for queries that are easy to break with a wrong filter or join."""

from fieldtally.plans.follow_up import turnout_chase_list
from fieldtally.plans.quality import state_spelling_losses
from fieldtally.plans.responses import audience_latest_answers, supporter_counts
from fieldtally.plans.texting import attributes_by_external_id
from fieldtally.plans.trial import trial_effect_readout
from tests.compare import assert_rows_equal
from tests.tables import (
    CANVASSED,
    OPPOSED,
    PHONE,
    PLEDGE_QUESTION,
    SMS,
    STRONG,
    SUPPORT_QUESTION,
    TEXTED,
    at,
    write_tables,
)

AUDIENCE = [(person_id, "AZ", "New", 1, f"X{person_id}") for person_id in range(1, 5)]


def test_attributes_are_left_joined_to_every_external_id_of_the_message(
    spark, tmp_path
):
    attributes = [("a", "voterbase_id", "X1"), ("a", "voterbase_id", "X2")]
    attributes += [
        ("a", "language", "es"),
        ("a", "language", "es"),
        ("b", "language", "en"),
    ]
    actual = attributes_by_external_id(
        spark, write_tables(tmp_path, message_attributes=attributes)
    )
    assert_rows_equal(
        actual.where("name = 'language'").drop("name"),
        [("a", "es", "X1"), ("a", "es", "X2"), ("b", "en", None)],
    )


def test_pre_cutoff_and_undated_answers_are_included(spark, tmp_path):
    answers = [
        (1, at("08-01"), STRONG),
        (1, at("10-01"), OPPOSED),
        (2, at("08-02"), OPPOSED),
    ]
    answers.append((3, None, STRONG))
    responses = [
        (person, "AZ", ts, SUPPORT_QUESTION, answer) for person, ts, answer in answers
    ]
    source = write_tables(tmp_path, audience=AUDIENCE, voter_responses=responses)
    assert_rows_equal(supporter_counts(spark, source), [("AZ", 3, 2)])
    assert_rows_equal(
        audience_latest_answers(spark, source).select(
            "person_id", "responded_at", "answer_id"
        ),
        [*answers[1:], (4, None, None)],
    )


def test_platform_answer_counts_as_reached_by_text(spark, tmp_path):
    ids = [("voterbase_id", "X"), ("contact_id", "C")]
    source = write_tables(
        tmp_path,
        audience=AUDIENCE,
        messages=[(f"m{n}", at("10-01"), "Outreach", "Ana") for n in (1, 2, 3)],
        message_attributes=[
            (f"m{n}", key, f"{prefix}{n}") for n in (1, 2, 3) for key, prefix in ids
        ],
        message_surveys=[
            (f"C{n}", "Ana", PLEDGE_QUESTION, "Yes", at("10-02")) for n in (1, 2)
        ],
        voter_contacts=[(1, 2, "AZ", at("10-03"), PHONE, CANVASSED, at("10-03"))],
        voter_responses=[(3, "AZ", at("10-04"), SUPPORT_QUESTION, STRONG)],
    )
    assert_rows_equal(
        turnout_chase_list(spark, source).select("person_id", "basis", "reached_by"),
        [(1, "pledge", "SMS Text"), (2, "pledge", "Phone"), (3, "answer", None)],
    )


def test_misspelled_states_are_detected_in_contacts_and_audience(spark, tmp_path):
    audience_states = {1: "AZ", 2: "az", 3: "az", 4: "AZ"}
    contact_keys = [(1, "AZ "), (2, "AZ"), (3, "az"), (4, "AZ"), (4, "az")]
    source = write_tables(
        tmp_path,
        audience=[(*key, "New", 1, None) for key in audience_states.items()],
        voter_contacts=[
            (1, *key, at("10-01"), SMS, TEXTED, at("10-01")) for key in contact_keys
        ],
    )
    assert_rows_equal(state_spelling_losses(spark, source), [("AZ", 3, 2)])


def test_trial_includes_nonrespondents_and_excludes_voters_in_multiple_arms(
    spark, tmp_path
):
    enrolled = [
        (1, "text", STRONG),
        (1, "text", OPPOSED),
        (2, "text", None),
        (3, "none", OPPOSED),
    ]
    enrolled += [(4, "none", STRONG), (4, "call", STRONG), (5, "CALL", STRONG)]
    trial = [
        (person_id, "AZ", None, arm, answer) for person_id, arm, answer in enrolled
    ]
    source = write_tables(
        tmp_path, channel_trial=[*trial, (1, "NV", None, "call", STRONG)]
    )
    assert_rows_equal(
        trial_effect_readout(spark, source)
        .where("grain = 'state'")
        .drop("grain", "segment"),
        [
            ("AZ", "text", 2, 1, 1, 0, 0.5, 0.125**0.5),
            ("NV", "call", 1, 1, 0, 0, None, None),
        ],
    )
