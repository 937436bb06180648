"""Check the physical plans of the reports for expected and disallowed operations."""

import re

import pytest
from pyspark.sql import functions as F

from fieldtally import Campaign
from fieldtally.functions.times import timestamp_ntz_literal
from fieldtally.jobs.reports import crm_report, voter_report
from fieldtally.plans.attribution import last_touch_attribution
from fieldtally.plans.contacts import rank_touches, voter_channel_touches
from fieldtally.plans.texting import platform_touches
from fieldtally.settings import AUTUMN_2020
from fieldtally.sources.schemas import SCHEMAS
from tests.compare import assert_rows_equal, count_table_scans
from tests.tables import PLEDGE_QUESTION, at, make_dataframe


@pytest.fixture
def plan_of(configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def apply_input_column_names(**tables) -> dict:
    return {name: df.toDF(*SCHEMAS[name].names) for name, df in tables.items()}


def find_file_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


def test_voter_report_scans_contacts_once_with_pruning_and_pushdown(
    spark, sample, plan_of
):
    (scan,) = find_file_scans(
        plan_of(voter_report(Campaign(spark, sample, AUTUMN_2020))), "voter_contacts"
    )
    assert "GreaterThanOrEqual(contacted_at,2020-09-11T00:00)" in scan
    assert "loaded_at" not in scan


def test_crm_report_scans_contacts_once_and_pushes_down_export_date(
    spark, sample, plan_of
):
    plan = plan_of(crm_report(Campaign(spark, sample, AUTUMN_2020)))
    assert len(find_file_scans(plan, "crm_contacts")) == 1
    (scan,) = find_file_scans(plan, "target_exports")
    assert "EqualTo(export_date,2020-10-30)" in scan


@pytest.mark.parametrize("report", [voter_report, crm_report])
def test_reports_broadcast_only_lookups_and_avoid_costly_operators(
    spark, sample, plan_of, report
):
    plan = plan_of(report(Campaign(spark, sample, AUTUMN_2020)))
    assert plan.count("BroadcastExchange") == 2
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Window|SinglePartition", plan
    )


def test_voter_channel_touches_avoids_shuffle(spark, sample, plan_of):
    assert "hashpartitioning" not in plan_of(voter_channel_touches(spark, sample))


@pytest.mark.parametrize("query", [rank_touches, last_touch_attribution])
def test_timeline_queries_scan_contacts_once(spark, sample, as_if_large, query):
    assert count_table_scans(query(spark, sample), "voter_contacts") == 1


def test_message_with_many_ids_avoids_join_explosion(spark):
    """A cross join of 100,000 external IDs and 100,000 contact IDs would never finish."""
    people_df = spark.range(100_000)
    id_string = F.col("id").cast("string")
    attribute_name = F.explode(F.lit(["voterbase_id", "contact_id"]))
    message_rows = [("m", at("10-01"), "Outreach", "Ana")]
    survey_rows = [("7", "Ana", PLEDGE_QUESTION, "Yes", at("10-01"))]
    tables = apply_input_column_names(
        audience=people_df.select("id", F.lit("AZ"), F.lit("New"), F.lit(1), id_string),
        message_attributes=people_df.select(F.lit("m"), attribute_name, id_string),
        messages=make_dataframe(spark, SCHEMAS["messages"], message_rows),
        message_surveys=make_dataframe(spark, SCHEMAS["message_surveys"], survey_rows),
    )
    counts_df = platform_touches(spark, tables).groupBy("result").count()
    assert_rows_equal(counts_df, [(None, 100_000), ("Pledge", 100_000)])


def test_adaptive_execution_splits_skewed_contact_id_join(spark, configure, plan_of):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    people_df = spark.range(30_000)
    id_string = F.col("id").cast("string")
    contact_id = F.when(F.col("id") % 3 == 0, "test").otherwise(id_string)
    ids = F.explode(
        F.create_map(F.lit("voterbase_id"), id_string, F.lit("contact_id"), contact_id)
    )
    timestamp = timestamp_ntz_literal(at("10-01"))
    name = F.lit("Ana")
    touches_df = platform_touches(
        spark,
        apply_input_column_names(
            audience=people_df.select(
                "id", F.lit("AZ"), F.lit("New"), F.lit(1), id_string
            ),
            message_attributes=people_df.select(id_string, ids),
            messages=people_df.select(id_string, timestamp, F.lit("Outreach"), name),
            message_surveys=people_df.select(
                contact_id, name, F.lit("Why?"), F.lit("No"), timestamp
            ),
        ),
    )
    assert touches_df.toArrow().num_rows == 60_000
    assert re.search(r"Join\(skew=true\) \[contact_id", plan_of(touches_df))
