"""Tests for reports whose inputs span multiple databases and use different names and types."""

from datetime import date
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fieldtally import Campaign, InputError, Settings, cli
from fieldtally.jobs.reports import (
    REPORTS,
    refresh_from_settings_file,
    refresh_reports,
    voter_report,
)
from fieldtally.settings import AUTUMN_2020, StoredAs
from fieldtally.sources.schemas import SCHEMAS, conform_to_schema
from tests import test_crm_report, test_voter_report
from tests.compare import assert_rows_equal, to_tuples
from tests.tables import (
    SMS,
    STRONG,
    SUPPORT_QUESTION,
    TEXTED,
    at,
    make_dataframe,
    write_tables,
)

voter_example = test_voter_report.worked_example
crm_example = test_crm_report.worked_example
RUN_AT = test_crm_report.SETTINGS.run_at


def write_renamed_tables(spark, source: str, table_names, settings_dir) -> str:
    """Copy tables into two new databases, with IDs as strings, and return a settings file path."""
    databases = [f"db_{uuid4().hex}" for _ in range(2)]
    for database in databases:
        spark.sql(f"CREATE DATABASE {database}")
    type_overrides = {"bigint": "string", "date": "timestamp_ntz"}
    lines = []
    for i, name in enumerate(table_names):
        df, database = spark.read.parquet(f"{source}/{name}.parquet"), databases[i % 2]
        columns = [
            F.col(c).cast(type_overrides.get(t, t)).alias(f"x_{c}")
            for c, t in df.dtypes
        ]
        df.select(columns).write.saveAsTable(f"{database}.t{i}")
        lines += [
            f"[inputs.{name}]",
            f'location = "catalog:{database}"',
            f'table = "t{i}"',
        ]
        lines += [f'columns.{column} = "x_{column}"' for column in df.columns]
    (settings_dir / "settings.toml").write_text("\n".join(lines))
    return str(settings_dir / "settings.toml")


def test_voter_report_from_mapped_inputs(spark, voter_example, tmp_path):
    settings_file = write_renamed_tables(
        spark, voter_example, REPORTS["voter"].inputs, tmp_path
    )
    options = [
        "--settings",
        settings_file,
        "--output",
        str(tmp_path),
        "--run-at",
        str(RUN_AT),
    ]
    assert cli.main(["refresh", "--report", "voter", *options]) == 0
    expected = refresh_reports(spark, voter_example, None, RUN_AT, reports=["voter"])[
        "voter"
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/voter_progress.parquet"), to_tuples(expected)
    )


def test_crm_report_from_mapped_inputs(spark, crm_example, tmp_path):
    settings_file = write_renamed_tables(spark, crm_example, SCHEMAS, tmp_path)
    actual = refresh_from_settings_file(spark, settings_file, str(tmp_path), RUN_AT)[
        "crm"
    ]
    expected = refresh_reports(spark, crm_example, None, RUN_AT, reports=["crm"])["crm"]
    assert to_tuples(actual) == to_tuples(expected) != []


def test_date_typed_contacts_and_answers_match_by_day(spark, tmp_path):
    source = write_tables(
        tmp_path,
        audience=[(1, "AZ", "New", 1, None)],
        voter_contacts=[(1, 1, "AZ", at("10-01 09:00"), SMS, TEXTED, at("10-02"))],
        voter_responses=[(1, "AZ", at("10-01 18:00"), SUPPORT_QUESTION, STRONG)],
    )
    tables = {name: Campaign(spark, source, AUTUMN_2020)[name] for name in SCHEMAS}
    for name, ts_col in {
        "voter_contacts": "contacted_at",
        "voter_responses": "responded_at",
    }.items():
        tables[name] = tables[name].withColumn(ts_col, F.to_date(ts_col))
    assert_rows_equal(
        voter_report(Campaign(spark, tables, AUTUMN_2020)).select("t_ids"), [(1,), (1,)]
    )


def test_string_ids_cast_losslessly_and_non_numeric_ids_are_rejected(spark):
    def conform_exports(*ids):
        rows = [(raw_id, "A", at("10-01 12:00")) for raw_id in ids]
        df = make_dataframe(
            spark, "person_id string, subgroup string, export_date timestamp_ntz", rows
        )
        return conform_to_schema(df, "target_exports").drop("subgroup").collect()

    day = date(2020, 10, 1)
    assert conform_exports("9007199254740993", "") == [
        (9007199254740993, day),
        (None, day),
    ]
    with pytest.raises(
        SparkRuntimeException, match="person_id holds something other than an id"
    ):
        conform_exports("12x")


@pytest.mark.parametrize(
    ("stored", "complaint"),
    [
        (StoredAs(table="voters"), "audience cannot be read at .*voters"),
        (StoredAs(columns={"state": "region"}), "audience: column region is missing"),
    ],
)
def test_missing_mapped_table_or_column_raises(spark, empty, stored, complaint):
    with pytest.raises(InputError, match=complaint):
        Campaign(spark, empty, Settings(inputs={"audience": stored})).require(
            "audience"
        )
