"""Check that every query with an exact result matches its naive reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from fieldtally import campaign_sql
from fieldtally.jobs import (
    backfill,
    corrections,
    incremental,
    lists,
    reports,
    reports_sql,
)
from fieldtally.jobs.backfill_sql import CRM_HISTORY
from fieldtally.jobs.corrections_sql import CURRENT_CONTACTS
from fieldtally.plans.voter_report_sql import VOTER_FUNNEL
from fieldtally.queries import QUERIES
from tests.compare import assert_matches_sql
from tests.tables import short_histories, write_tables

SHARED_SQL = {
    "eligible_audience": campaign_sql.ELIGIBLE_ROWS,
    "identity_crosswalk": campaign_sql.CROSSWALK,
    "named_voter_contacts": campaign_sql.NAMED_VOTER_CONTACTS,
    "voter_channel_touches": campaign_sql.VOTER_TOUCHES,
}

# These queries are tested separately, as are the models.
QUERIES_WITHOUT_SQL = {
    "approx_contact_funnel",
    "approx_heavy_records",
    "approx_recontact_gap_quantiles",
    "holdout_assignment",
    "near_name_matches",
}


def get_query_sql(query) -> str:
    """Return a query's reference SQL from SHARED_SQL or its sibling `_sql` module."""
    name = query.__name__
    sql_module = import_module(f"{query.__module__}_sql")
    return SHARED_SQL.get(name) or getattr(sql_module, name.upper())


SQL_BY_QUERY = {
    reports.voter_progress: reports_sql.VOTER_PROGRESS,
    reports.crm_progress: reports_sql.CRM_PROGRESS,
    reports.refresh_progress_reports: reports_sql.REFRESH_PROGRESS_REPORTS,
    incremental.voter_progress_incremental: VOTER_FUNNEL,
    backfill.crm_progress_backfill: CRM_HISTORY,
    corrections.merge_contact_corrections: CURRENT_CONTACTS,
    lists.freeze_audience: campaign_sql.ELIGIBLE_MEMBERS,
    lists.publish_targets: campaign_sql.TARGETS,
} | {
    query: get_query_sql(query)
    for name, query in QUERIES.items()
    if query.__module__.startswith("fieldtally.plans")
    and name not in QUERIES_WITHOUT_SQL
}


@pytest.fixture(scope="module", params=["sample", "tangled", "empty"])
def run(spark, request, large_data_settings):
    """Run the selected queries on one dataset, using a thread pool to keep all cores busy."""
    source = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "tangled":
        for key, value in large_data_settings.items():
            session.conf.set(key, value)
    selected_queries = dict.fromkeys(
        test.callspec.params["query"]
        for test in request.session.items
        if test.function is test_query_matches_its_sql
    )

    def execute_query(query):
        result_df = query(session, source)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
        return result_df.toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield request.param, source, {
        query: pool.submit(execute_query, query) for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_its_sql(run, query):
    dataset_name, source, futures = run
    row_count = assert_matches_sql(futures[query].result(), source, SQL_BY_QUERY[query])
    assert row_count > 0 or dataset_name == "empty"


@pytest.mark.parametrize(
    "query",
    [
        QUERIES["attribute_voter_ids"],
        QUERIES["uncredited_supporters"],
        QUERIES["voter_progress_corrected"],
        incremental.voter_progress_incremental,
        QUERIES["attribute_crm_ids"],
        QUERIES["crm_credit_movement"],
        backfill.crm_progress_backfill,
    ],
)
def test_attribution_matches_sql_on_short_histories(spark, tmp_path, query):
    source = write_tables(tmp_path, **short_histories(seed=1))
    assert assert_matches_sql(query(spark, source), source, SQL_BY_QUERY[query]) > 0
