"""Test that approximate aggregates match exact results within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldtally.campaign_sql import ATTEMPTS
from fieldtally.functions.times import timestamp_ntz_literal
from fieldtally.jobs.summaries import SUMMARY_TABLE, approx_reach_from_daily_summaries
from fieldtally.plans import estimates
from fieldtally.plans.contacts_sql import CONTACT_FUNNEL
from fieldtally.sources.schemas import SCHEMAS
from tests.compare import to_tuples, run_sql
from tests.tables import CANVASSED, CODE_TABLES, SMS, at, make_dataframe


@pytest.fixture(params=["sample", "tangled", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowd(spark):
    """Build 300,000 voters (too many for exact sketch counts), each texted on two days of one week."""
    contacted_at = timestamp_ntz_literal(at("10-05")) + F.make_dt_interval(
        (F.col("id") % 2).cast("int")
    )
    columns = [
        "id",
        F.expr("id div 2"),
        F.lit("AZ"),
        contacted_at,
        F.lit(SMS),
        F.lit(CANVASSED),
        contacted_at,
    ]
    contacts_df = (
        spark.range(600_000).select(*columns).toDF(*SCHEMAS["voter_contacts"].names)
    )
    lookup_tables = {
        name: make_dataframe(spark, SCHEMAS[name], rows)
        for name, rows in CODE_TABLES.items()
    }
    return {"voter_contacts": contacts_df, **lookup_tables}


def assert_close(estimated_df, exact_rows, num_key_columns):
    assert {
        row[:num_key_columns]: row[num_key_columns:] for row in to_tuples(estimated_df)
    } == {
        row[:num_key_columns]: tuple(
            n and pytest.approx(n, rel=0.05, abs=2) for n in row[num_key_columns:]
        )
        for row in exact_rows
    }


def test_contact_funnel(spark, source):
    exact_sql = f"""
        SELECT state, sum(COLUMNS(* EXCLUDE (state)))::BIGINT FROM ({CONTACT_FUNNEL})
        GROUP BY ROLLUP (state) HAVING count(*) > 0
    """
    assert_close(
        estimates.approx_contact_funnel(spark, source),
        to_tuples(run_sql(source, exact_sql)),
        1,
    )


def test_contact_funnel_at_high_cardinality(spark, crowd):
    exact_rows = [(state, *[300_000] * 4, 0, 0) for state in ("AZ", None)]
    assert_close(estimates.approx_contact_funnel(spark, crowd), exact_rows, 1)


def test_weekly_reach(spark, source):
    exact_sql = f"""
        WITH attempts AS (SELECT *, date_trunc('week', touched_at)::DATE AS week FROM ({ATTEMPTS}))
        SELECT state, week, count(DISTINCT person_id), (
            SELECT count(DISTINCT person_id) FROM attempts WHERE state = a.state AND week <= a.week
        )
        FROM attempts a GROUP BY state, week
    """
    estimated_df = approx_reach_from_daily_summaries(spark, source)
    assert_close(estimated_df, to_tuples(run_sql(source, exact_sql)), 2)


def test_sketch_size_is_bounded_at_high_cardinality(spark, crowd, tmp_path):
    estimated_df = approx_reach_from_daily_summaries(spark, crowd, output=str(tmp_path))
    assert_close(estimated_df, [("AZ", at("10-05").date(), 300_000, 300_000)], 2)
    summaries = spark.read.parquet(str(tmp_path / f"{SUMMARY_TABLE}.parquet")).collect()
    assert [len(summary.people) < 17_000 for summary in summaries] == [True, True]


def test_gap_quantiles(spark, source, as_if_large):
    exact_sql = f"""
        SELECT state, channel, list(hours ORDER BY hours) FROM (
            SELECT *, (epoch_us(touched_at) - lag(epoch_us(touched_at)) OVER run) / 3600e6 AS hours
            FROM ({ATTEMPTS})
            WINDOW run AS (PARTITION BY person_id, state, channel ORDER BY touched_at)
        ) WHERE hours IS NOT NULL GROUP BY ALL
    """
    gaps_by_group = {row[:2]: row[2] for row in to_tuples(run_sql(source, exact_sql))}
    quantile_rows = estimates.approx_recontact_gap_quantiles(spark, source).collect()
    assert {(row.state, row.channel): row.gaps for row in quantile_rows} == {
        group: len(gaps) for group, gaps in gaps_by_group.items()
    }
    for row in quantile_rows:
        gaps = gaps_by_group[row.state, row.channel]
        for column, quantile in estimates.GAP_QUANTILES.items():
            lower_bound = gaps[max(math.floor((quantile - 0.005) * len(gaps)), 1) - 1]
            upper_bound = gaps[
                min(math.ceil((quantile + 0.005) * len(gaps)), len(gaps)) - 1
            ]
            assert lower_bound <= row[column] <= upper_bound


def test_heavy_hitters(spark, source):
    heavy_hitters = estimates.approx_heavy_records(spark, source).collect()
    for feed, key_expr in {
        "voter_contacts": "person_id || ':' || state",
        "voter_responses": "person_id || ':' || state",
        "crm_contacts": "person_id::VARCHAR",
        "crm_responses": "person_id::VARCHAR",
        "message_attributes": "if(name = 'voterbase_id', value, NULL)",
    }.items():
        keys = (
            run_sql(source, f"SELECT {key_expr} FROM {feed}")[0].drop_null().to_pylist()
        )
        exact_counts, total = Counter(keys), len(keys)
        estimates_by_key = {
            row.record: row for row in heavy_hitters if row.feed == feed
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * total
        } <= estimates_by_key.keys()
        for key, row in estimates_by_key.items():
            assert row.feed_rows == total
            assert exact_counts[key] >= 0.005 * total
            assert abs(row.estimated_rows - exact_counts[key]) <= 0.005 * total
