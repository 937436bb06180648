"""Helpers for building test input tables. All people, IDs, names and answers are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fieldtally.sources.schemas import SCHEMAS, as_schema

SMS = 1
PHONE = 2
WALK = 3
SECOND_PHONE = 4
UNNAMED_TYPE = 5
UNKNOWN_CODE = 99
CANVASSED = 1
NOT_HOME = 2
TEXTED = 3
OPTED_OUT = 4
NV = 56351
FL = 62658
IA = 56350
DIST = 85292
OTHER = 1
SUPPORT_QUESTION = 369282
STRONG = 1519015
LEANING = 1519016
OPPOSED = 1519019
PLEDGE_QUESTION = "Pledge to vote?"
LOW_TURNOUT = "Registered Low Turnout"
GOTV = "Tier 5: GOTV"

CODE_TABLES = {
    "contact_types": [
        (SMS, "SMS Text"),
        (PHONE, "Phone"),
        (WALK, "Walk"),
        (SECOND_PHONE, "Phone"),
        (UNNAMED_TYPE, None),
        (6, "sms text"),
    ],
    "results": [
        (CANVASSED, "Canvassed"),
        (NOT_HOME, "Not Home"),
        (TEXTED, "Texted"),
        (OPTED_OUT, "Opted Out"),
        (5, None),
        (6, "canvassed"),
    ],
}


def at(text: str) -> datetime:
    """Parse a string such as ``09-12 10:00`` as a datetime in 2020."""
    return datetime.fromisoformat(f"2020-{text}")


def make_arrow_table(schema, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(as_schema(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, schema, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), as_schema(schema))


def append_parquet_file(base_dir: Path | str, table_name: str, rows) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(base_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"{uuid4().hex}.parquet",
    )


def write_tables(base_dir: Path, **rows) -> str:
    """Write all input tables. Lookup tables default to ``CODE_TABLES``; others default to empty."""
    for table_name in SCHEMAS:
        append_parquet_file(
            base_dir, table_name, rows.get(table_name, CODE_TABLES.get(table_name, []))
        )
    return str(base_dir)


def tangled_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows from a few people and timestamps to force key collisions and ties.

    The data has nulls in every nullable column, duplicate rows and skewed keys: person 0 accounts
    for a third of each log, and message 0 has dozens of IDs.
    """
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.04 else rng.choice(values)

    def generate_with_duplicates(count, row_factory):
        generated_rows = [row_factory(index) for index in range(count)]
        return generated_rows + rng.sample(generated_rows, count // 10)

    def pick_person_id():
        return 0 if rng.random() < 1 / 3 else choice_or_null(*range(1, 45))

    def pick_state(person_id):
        if person_id == 0:
            return "FL"
        return choice_or_null(
            "VA", "VA", "PA", "PA", "va", "N" * 100 + "a", "N" * 100 + "b"
        )

    def pick_timestamp(entity_id):
        if entity_id == 0 and rng.random() < 0.8:
            return at("10-18") + timedelta(minutes=30 * rng.randrange(400))
        start = (entity_id or 0) % len(timestamps)
        return choice_or_null(*(timestamps * 2)[start : start + 4])

    def pick_load_time(contacted_at):
        delay = timedelta(hours=rng.choice([-30, 0, 1, 24, 25, 100, 300, 900]))
        return (contacted_at or at("10-01")) + delay

    def make_contact(index, pick_state_or_committee):
        person_id = pick_person_id()
        contacted_at = pick_timestamp(person_id)
        contact_type = choice_or_null(
            SMS, SMS, SMS, SMS, PHONE, PHONE, PHONE, WALK, *range(3, 7), UNKNOWN_CODE
        )
        result_code = choice_or_null(
            *[CANVASSED, NOT_HOME, TEXTED] * 5, *range(4, 7), UNKNOWN_CODE
        )
        contact_id = rng.choice([index, index, index // 2])
        return (
            contact_id,
            person_id,
            pick_state_or_committee(person_id),
            contacted_at,
            contact_type,
            result_code,
            pick_load_time(contacted_at),
        )

    def make_response(person_id):
        question_id = choice_or_null(*[SUPPORT_QUESTION] * 4, 402110)
        return (
            pick_timestamp(person_id),
            question_id,
            choice_or_null(STRONG, STRONG, LEANING, OPPOSED, 1700310),
        )

    def make_voter_response(_):
        person_id = pick_person_id()
        return person_id, pick_state(person_id), *make_response(person_id)

    def make_crm_response(_):
        person_id = pick_person_id()
        return person_id, *make_response(person_id)

    def make_audience_row(_):
        person_id = choice_or_null(*range(45))
        segment = choice_or_null(LOW_TURNOUT, "Newly Registered", "Jóvenes")
        return (
            person_id,
            pick_state(person_id),
            segment,
            choice_or_null(1, 2, 3, 5),
            pick_external_id(),
        )

    def pick_external_id():
        return choice_or_null(*(f"X{index}" for index in range(90)))

    def pick_contact_id():
        return choice_or_null(*["7"] * 8, "", "8.0", "X1", *map(str, range(40)))

    def pick_first_name():
        return choice_or_null("Ana", "Ana", "Ana", "Ana", "ANA ", "Anna", "Zoë", "")

    def make_message(index):
        source = choice_or_null(
            *["Outreach/a", "OUTREACH/b/c", "Partners/a"] * 3, "outreach", "/Outreach"
        )
        return (
            f"m{rng.choice([index, index // 2])}",
            pick_timestamp(index + 1),
            source,
            pick_first_name(),
        )

    def make_message_attribute(_):
        name = choice_or_null(
            *["voterbase_id", "contact_id"] * 5, "VoterBase_ID", "notes"
        )
        value = (
            pick_contact_id()
            if name == "contact_id"
            else choice_or_null(*[pick_external_id()] * 9, "UNKNOWN", "")
        )
        return f"m{0 if rng.random() < 0.08 else rng.randrange(130)}", name, value

    def make_survey_response(index):
        question = choice_or_null(
            PLEDGE_QUESTION, PLEDGE_QUESTION, "Do you have a plan for voting?"
        )
        answer = choice_or_null("Yes", "Yes", "Yes", "No", "yes", "", 'a, "b"\n\\c ')
        return (
            pick_contact_id(),
            pick_first_name(),
            question,
            answer,
            pick_timestamp(index + 1),
        )

    def make_target_export(_):
        export_dates = [date(2020, 10, day) for day in (5, 6, 19, 21, 30, 30, 30, 31)]
        return (
            choice_or_null(*range(50)),
            choice_or_null(GOTV, GOTV, GOTV, "Tier 1", "Tier 5: gotv"),
            choice_or_null(*export_dates),
        )

    def make_trial_enrolment(_):
        person_id = choice_or_null(*range(45))
        arm = choice_or_null("none", "text", "call", "TEXT")
        return (
            person_id,
            pick_state(person_id),
            choice_or_null(date(2020, 10, 5)),
            arm,
            choice_or_null(STRONG, LEANING, OPPOSED, None),
        )

    # Gaps between nearby timestamps test the 1-hour, 1-day, 3-day and 1-week boundaries.
    timestamps = [
        at("08-20 09:00"),
        at("09-10 23:59:59.999999"),
        at("09-11"),
        at("10-05"),
        at("10-05 01:00"),
        at("10-05 02:00:00.000001"),
        at("10-06"),
        at("10-08"),
        at("10-12"),
        at("10-12 00:00:00.000001"),
        at("10-20"),
        at("11-01 01:30"),
        at("11-03 23:00"),
        datetime(2021, 3, 14, 2, 30),
    ]
    committees = (NV, NV, FL, FL, IA, DIST, OTHER)
    return {
        "voter_contacts": generate_with_duplicates(
            900, lambda index: make_contact(index, pick_state)
        ),
        "voter_responses": generate_with_duplicates(400, make_voter_response),
        "audience": generate_with_duplicates(220, make_audience_row),
        "messages": [
            ("m0", at("10-06"), "Outreach/a", "Ana"),
            *generate_with_duplicates(120, make_message),
        ],
        "message_attributes": generate_with_duplicates(420, make_message_attribute),
        "message_surveys": generate_with_duplicates(150, make_survey_response),
        "crm_contacts": generate_with_duplicates(
            350,
            lambda index: make_contact(index, lambda _: choice_or_null(*committees)),
        ),
        "crm_responses": generate_with_duplicates(200, make_crm_response),
        "target_exports": generate_with_duplicates(500, make_target_export),
        "channel_trial": generate_with_duplicates(150, make_trial_enrolment),
    }


def short_histories(seed: int, people: int = 4000) -> dict[str, list[tuple]]:
    """Generate a few events per person at three timestamps, with load times across three months.

    Together, the histories cover the event combinations that determine credit attribution.
    """
    rng = random.Random(seed)
    timestamps = [at("09-12"), at("09-12 10:00"), at("10-02")]
    load_times = [at("09-30"), at("10-01"), at("10-02"), at("11-01")]
    tables = {table_name: [] for table_name in SCHEMAS.keys() - CODE_TABLES.keys()}

    def make_random_range():
        return range(rng.randrange(5))

    def make_contact(person_id, state_or_committee):
        contact_type = rng.choice([SMS, PHONE])
        result_code = rng.choice([CANVASSED, NOT_HOME])
        contacted_at = rng.choice(timestamps)
        loaded_at = rng.choice(load_times)
        return (
            person_id,
            person_id,
            state_or_committee,
            contacted_at,
            contact_type,
            result_code,
            loaded_at,
        )

    def make_response():
        return rng.choice(timestamps), SUPPORT_QUESTION, rng.choice([STRONG, OPPOSED])

    for person_id in range(people):
        external_id = str(person_id)
        tables["audience"].append(
            (person_id, "AZ", f"segment {person_id % 500}", 1, external_id)
        )
        tables["voter_contacts"] += [
            make_contact(person_id, "AZ") for _ in make_random_range()
        ]
        tables["voter_responses"] += [
            (person_id, "AZ", *make_response()) for _ in make_random_range()
        ]
        tables["crm_contacts"] += [
            make_contact(person_id, rng.choice([NV, FL, DIST]))
            for _ in make_random_range()
        ]
        tables["crm_responses"] += [
            (person_id, *make_response()) for _ in make_random_range()
        ]
        tables["target_exports"] += [
            (person_id, GOTV, t.date()) for t in (*load_times, at("10-30"))
        ]
        if rng.random() < 0.25:
            answer = rng.choice(["Yes", "No"])
            answered_at = rng.choice([None, at("09-01"), *timestamps])
            tables["messages"].append((external_id, at("10-01"), "Outreach/a", "Ana"))
            tables["message_attributes"].append(
                (external_id, "voterbase_id", external_id)
            )
            tables["message_attributes"].append(
                (external_id, "contact_id", external_id)
            )
            tables["message_surveys"].append(
                (external_id, "Ana", PLEDGE_QUESTION, answer, answered_at)
            )
    return tables
