"""Tests that holdout assignment is exactly sized, unbiased and deterministic."""

import random
from collections import Counter

import pytest

from fieldtally.campaign_sql import ELIGIBLE_MEMBERS
from fieldtally.plans.audience import holdout_assignment
from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples
from tests.tables import append_parquet_file, write_tables

VOTERS = [(person_id, "AZ", "New", 1, None) for person_id in range(4000)]


def get_control_ids(assignments) -> set[int]:
    return {row.person_id for row in assignments.where("arm = 'control'").collect()}


@pytest.mark.parametrize("tables", ["sample", "tangled"])
def test_holds_out_ten_percent_of_each_stratum(spark, request, as_if_large, tables):
    source = request.getfixturevalue(tables)
    assignments = holdout_assignment(spark, source)
    voters_sql = (
        f"SELECT person_id, state, min(segment) AS segment FROM ({ELIGIBLE_MEMBERS})"
    )
    assert_matches_sql(assignments.drop("arm"), source, f"{voters_sql} GROUP BY ALL")
    rows = assignments.collect()
    sizes = Counter((row.state, row.segment) for row in rows)
    control_sizes = Counter(
        (row.state, row.segment) for row in rows if row.arm == "control"
    )
    assert control_sizes == Counter(
        {stratum: size // 10 for stratum, size in sizes.items()}
    )
    assert {row.arm for row in rows} == {"control", "treatment"}


def test_assignment_ignores_row_order_duplicates_and_file_layout(spark, tmp_path):
    reordered_source = write_tables(tmp_path / "scrambled", audience=VOTERS[::-1])
    append_parquet_file(
        reordered_source, "audience", random.Random(0).sample(VOTERS, 500)
    )
    expected = holdout_assignment(
        spark, write_tables(tmp_path / "plain", audience=VOTERS)
    )
    assert_rows_equal(holdout_assignment(spark, reordered_source), to_tuples(expected))


def test_samples_are_independent_across_seeds_and_unbiased_by_id(spark, tmp_path):
    source = write_tables(tmp_path, audience=VOTERS)
    first, second = (
        get_control_ids(holdout_assignment(spark, source, seed=seed)) for seed in (1, 2)
    )
    assert 20 < len(first & second) < 60
    assert 160 < sum(person_id < len(VOTERS) / 2 for person_id in first) < 240


def test_empty_audience_returns_no_rows(spark, empty):
    assert holdout_assignment(spark, empty).isEmpty()
