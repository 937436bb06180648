"""Property-based tests for report invariants."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.jobs.reports import refresh_progress_reports
from fieldtally.jobs.reports_sql import REFRESH_PROGRESS_REPORTS
from fieldtally.operators.funnel import MEASURES, STAGES
from tests.compare import assert_matches_sql
from tests.tables import tangled_tables, write_tables


@settings(max_examples=3, deadline=None, derandomize=True)
@given(seed=st.integers(min_value=10))
def test_reports_are_consistent_and_ignore_duplicates_and_row_order(
    spark, tmp_path_factory, seed
):
    tables = tangled_tables(seed)
    rng = random.Random(seed)
    duplicated = {
        name: rng.sample(rows * 2, len(rows) * 2) for name, rows in tables.items()
    }
    reports_df = refresh_progress_reports(
        spark, write_tables(tmp_path_factory.mktemp("a"), **duplicated)
    )
    original_source = write_tables(tmp_path_factory.mktemp("b"), **tables)
    assert_matches_sql(reports_df, original_source, REFRESH_PROGRESS_REPORTS)

    rows = reports_df.collect()
    # Totals and truncated labels span several states, so a shared ID counts as attempted twice.
    for row in (row for row in rows if len(row.state) == 2):
        assert max(row.canvassed, row.ids) <= row.attempted <= row.universe
        for stage, (text_col, call_col) in STAGES.items():
            assert (
                max(row[text_col], row[call_col])
                <= row[stage]
                <= row[text_col] + row[call_col]
            )
        assert row.ids <= row.texted or row.report == "crm"

    *state_rows, total_row = sorted(row for row in rows if row.report == "crm")
    for measure in MEASURES:
        assert total_row[measure] == sum(row[measure] for row in state_rows)
