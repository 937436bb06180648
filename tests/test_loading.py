"""Tests that export ingestion preserves values and loads or quarantines each row exactly once."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fieldtally import Campaign
from fieldtally.jobs.loading import ContactFileLoader, SurveyFileLoader, TargetListStore
from fieldtally.settings import AUTUMN_2020
from fieldtally.sources.delimited import write_csv
from fieldtally.sources.schemas import SCHEMAS
from tests.compare import assert_rows_equal
from tests.tables import SMS, TEXTED, UNKNOWN_CODE, UNNAMED_TYPE, at, make_dataframe

CONTACT_HEADER = ",".join(SCHEMAS["voter_contacts"].names)
MADE = at("10-01 10:00:00.000001")
LOADED = at("10-01 11:00")

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "yes"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nline",
    "lone\rreturn",
    "\n",
    "looks like a record:\n7,Ana,Why?,No,\n\nbut is not",
    "\ttab",
    "#hash",
    "null",
    "\\N",
    "nul\0byte",
    "é 😀",
    "long " * 20_000,
]


@pytest.fixture
def campaign(spark, empty):
    return Campaign(spark, empty, AUTUMN_2020)


@pytest.fixture
def files(tmp_path):
    return tmp_path / "files"


def test_contacts_get_first_matching_status(spark, campaign, files):
    expected = [
        (1, 1, "AZ", MADE, SMS, TEXTED, LOADED, "ok"),
        (1, 1, "AZ", MADE, SMS, TEXTED, LOADED, "ok"),
        (2, 1, "AZ", LOADED, UNNAMED_TYPE, None, LOADED, "ok"),
        (3, None, None, None, None, None, LOADED, "no_person"),
        (4, 1, "AZ", None, None, None, LOADED, "no_time"),
        (5, 1, "AZ", datetime(1970, 1, 1), None, None, LOADED, "bad_time"),
        (6, 1, "AZ", datetime(2021, 3, 14, 2, 30), SMS, TEXTED, LOADED, "bad_time"),
        (7, 1, "AZ", MADE, None, UNKNOWN_CODE, LOADED, "unknown_type"),
        (8, 1, "AZ", MADE, UNKNOWN_CODE, TEXTED, LOADED, "unknown_type"),
        (9, 1, "AZ", MADE, SMS, UNKNOWN_CODE, LOADED, "unknown_result"),
        *(
            (10, 1, state, None, SMS, TEXTED, LOADED, "bad_state")
            for state in ["az", "AZ ", "AZ\n", "ÄZ", *EDGE_CASE_STRINGS]
        ),
    ]
    write_csv(
        make_dataframe(
            spark, SCHEMAS["voter_contacts"], [row[:-1] for row in expected]
        ),
        str(files),
    )
    loader = ContactFileLoader(campaign, str(files))
    assert_rows_equal(loader.catch_up(), expected)
    assert_rows_equal(loader.contacts.read(), [row[:-1] for row in expected[:3]])


def test_malformed_lines_are_quarantined_and_only_new_files_are_loaded(
    campaign, files, tmp_path
):
    def load():
        loader = ContactFileLoader(campaign, str(files), str(tmp_path / "out"))
        loader.catch_up()
        return loader

    valid_line = f"1,1,AZ,{MADE},1,3,{LOADED}"
    # Synthetic malformed lines: a non-numeric ID, too few fields and too many fields.
    malformed_lines = [f"2,two,AZ,{MADE},1,3,{LOADED}", "3,1,AZ", f"{valid_line},extra"]
    files.mkdir()
    (files / "monday.csv").write_text(
        "\n".join([CONTACT_HEADER, *malformed_lines, valid_line, ""])
    )
    load()
    assert load().contacts.read().count() == 1

    (files / "tuesday.csv").write_bytes(
        f"{CONTACT_HEADER}\r\n{valid_line}\r\n".encode()
    )
    # A file restored from an archive keeps its old modification time.
    os.utime(files / "tuesday.csv", (MADE.timestamp(), MADE.timestamp()))
    loader = load()
    assert loader.contacts.read().count() == 2
    quarantined = loader.quarantine.read().collect()
    assert sorted(row.unreadable_line.strip() for row in quarantined) == sorted(
        malformed_lines
    )
    assert {row.status for row in quarantined} == {"unreadable"}
    assert all(row.source_file.endswith("monday.csv") for row in quarantined)


def test_unclosed_quote_affects_only_one_line_of_a_split_file(
    campaign, files, configure
):
    class TaskCountingLoader(ContactFileLoader):
        def process(self, batch, batch_id):
            self.tasks = batch.select(F.spark_partition_id()).distinct().count()
            super().process(batch, batch_id)

    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    lines = [f"{contact_id},1,AZ,{MADE},1,3,{LOADED}" for contact_id in range(50_000)]
    # Inject an unclosed quote and, later in the file, a well-formed multiline record.
    malformed_line = f'1,1,"AZ,{MADE},1,3,{LOADED}'
    lines.insert(10, malformed_line)
    lines.insert(40_000, f'2,1,"A\nZ",{MADE},1,3,{LOADED}')
    files.mkdir()
    (files / "a.csv").write_text("\n".join([CONTACT_HEADER, *lines]))
    loader = TaskCountingLoader(campaign, str(files))
    loader.catch_up()
    assert loader.contacts.read().count() == 50_000
    quarantined = loader.quarantine.read().select("status", "unreadable_line")
    assert_rows_equal(
        quarantined, [("unreadable", malformed_line), ("bad_state", None)]
    )
    assert loader.tasks >= 8


def test_answers_around_unclosed_quote_are_preserved_across_splits(
    campaign, files, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    responses = [f"line\n{i}\n" * 5 for i in range(60)]
    lines = [f'7,Ana,Why?,"{response}",' for response in responses]
    # Inject a line with an unclosed quote.
    lines.insert(3, '7,Ana,Why?,"Never closed,')
    files.mkdir()
    header = ",".join(SCHEMAS["message_surveys"].names)
    (files / "a.csv").write_text("\n".join([header, *lines, ""]))
    loader = SurveyFileLoader(campaign, str(files))
    assert_rows_equal(
        loader.catch_up(), [("7", "Ana", "Why?", text, None, 1) for text in responses]
    )
    assert_rows_equal(loader.quarantine.read().select("unreadable_line"), [(lines[3],)])


def test_file_with_mismatched_header_is_rejected(campaign, files):
    files.mkdir()
    swapped_header = CONTACT_HEADER.replace(
        "contact_id,person_id", "person_id,contact_id"
    )
    (files / "a.csv").write_text(f"{swapped_header}\n1,1,AZ,{MADE},1,3,{LOADED}\n")
    with pytest.raises(StreamingQueryException, match="header does not conform"):
        ContactFileLoader(campaign, str(files)).catch_up()


def test_answers_round_trip_and_duplicate_counts_sum_across_files(
    spark, campaign, files, tmp_path
):
    def load():
        loader = SurveyFileLoader(campaign, str(files), str(tmp_path / "out"))
        loader.catch_up()
        return loader

    answers = [(text or "7", text, text, text, MADE) for text in EDGE_CASE_STRINGS]
    undated = ("7", "Ana", "Why?", "No", None)
    missing_id_rows = [(None, None, None, None, None), ("", "Ana", "Why?", "No", MADE)]
    rows = [*answers, undated, undated, *missing_id_rows]
    write_csv(
        make_dataframe(spark, SCHEMAS["message_surveys"], rows).coalesce(1), str(files)
    )
    load()
    assert_rows_equal(
        load().result(), [*((*answer, 1) for answer in answers), (*undated, 2)]
    )

    header = ",".join(SCHEMAS["message_surveys"].names)
    (files / "later.csv").write_text(f"{header}\n7,Ana,Why?,No,\n")
    loader = load()
    assert_rows_equal(
        loader.result(), [*((*answer, 1) for answer in answers), (*undated, 3)]
    )
    assert [row.reason for row in loader.quarantine.read().collect()] == [
        "no_contact"
    ] * 2


def test_redelivery_overwrites_only_its_own_export_date(spark, tmp_path):
    monday = date(2020, 10, 19)
    tuesday = date(2020, 10, 20)
    store = TargetListStore(spark, str(tmp_path))
    initial = [(1, "A", monday), (1, "A", monday), (1, None, monday), (2, "A", monday)]
    initial += [(1, "A", tuesday), (None, "A", monday), (3, "A", None)]
    for delivery, rows in [
        ("first", initial),
        ("first", initial),
        ("fix", [(5, "B", tuesday)]),
    ]:
        store.load(delivery, make_dataframe(spark, SCHEMAS["target_exports"], rows))
    assert_rows_equal(
        store.sizes(), [(monday, "A", 2, 2), (monday, None, 1, 2), (tuesday, "B", 1, 1)]
    )
    assert_rows_equal(
        store.quarantined(),
        [(None, "A", monday, "no_person", "first"), (3, "A", None, "no_date", "first")],
    )


def test_path_traversal_in_delivery_name_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name"):
        TargetListStore(spark, str(tmp_path)).load("a/../..", spark.range(0))
