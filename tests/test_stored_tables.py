"""Tests for crash recovery, idempotent replays and minimal rewrites in stored tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldtally.sources.batch_table import BatchTable
from fieldtally.sources.daily_table import DailyTable
from fieldtally.sources.paths import SharedPath
from fieldtally.sources.upsert_table import UpsertTable
from fieldtally.sources.workspace import cached
from tests.compare import assert_rows_equal
from tests.tables import at, make_dataframe

SUMS_SCHEMA = "key bigint, amount bigint"


def make_sums_table(spark, path, **layout) -> UpsertTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return UpsertTable(spark, str(path), SUMS_SCHEMA, sum_by_key, **layout)


@pytest.fixture(params=["whole", "bucketed", "deferred", "both"])
def layout(request):
    bucketed = {"bucket": "key % 10"}
    deferred = {"max_pending": 2}
    layouts = {
        "whole": {},
        "bucketed": bucketed,
        "deferred": deferred,
        "both": bucketed | deferred,
    }
    return layouts[request.param]


def test_merge_is_idempotent_per_delivery(spark, tmp_path, layout):
    assert_rows_equal(make_sums_table(spark, tmp_path, **layout).read(), [])
    deliveries = {
        "a": [(key, 1) for key in range(12)],
        "b": [],
        "c": [(1, 10)],
        "d": [(1, 100)],
    }
    for name in "abacdc":
        make_sums_table(spark, tmp_path, **layout).merge(
            name, make_dataframe(spark, SUMS_SCHEMA, deliveries[name])
        )
    table = make_sums_table(spark, tmp_path, **layout)
    assert table.deliveries() == list("abcd")
    assert_rows_equal(
        table.read(), [(key, 111 if key == 1 else 1) for key in range(12)]
    )


def test_interrupt_before_commit_leaves_table_unchanged(
    spark, tmp_path, layout, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    df = make_dataframe(spark, SUMS_SCHEMA, [(1, 1)])
    make_sums_table(spark, tmp_path, **layout).merge("a", df)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "create_text", raise_interrupt)
        make_sums_table(spark, tmp_path, **layout).merge("b", df)

    table = make_sums_table(spark, tmp_path, **layout)
    assert_rows_equal(table.read(), [(1, 1)])
    assert len(table.unused_folders()) == 1
    table.merge("b", df)
    assert_rows_equal(table.read(), [(1, 2)])


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = make_sums_table(spark, tmp_path, bucket="key % 10")
    table.merge("a", make_dataframe(spark, SUMS_SCHEMA, [(1, 1), (2, 1)]))
    files_before = set(table.read().inputFiles())
    table.merge("b", make_dataframe(spark, SUMS_SCHEMA, [(12, 1)]))
    unchanged_files = files_before & set(table.read().inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == ["bucket=1"]


def test_rejects_changed_bucket_expression(spark, tmp_path):
    df = make_dataframe(spark, SUMS_SCHEMA, [(7, 1)])
    make_sums_table(spark, tmp_path, bucket="key % 10").merge("a", df)
    with pytest.raises(ValueError, match="is bucketed by key % 10"):
        make_sums_table(spark, tmp_path, bucket="key % 3").merge("b", df)


def test_cleanup_removes_only_old_versions_from_current_run(spark, tmp_path):
    df = make_dataframe(spark, SUMS_SCHEMA, [(1, 1)])
    make_sums_table(spark, tmp_path).merge("earlier run", df)
    table = make_sums_table(spark, tmp_path)
    for name in "abcd":
        table.merge(name, df)
    versions = sorted(int(path.name[:8]) for path in tmp_path.glob("0*"))
    assert versions == [1, 4, 5]
    assert_rows_equal(table.read(), [(1, 5)])


def test_commit_file_is_never_overwritten(spark, tmp_path):
    commit_path = SharedPath(spark, str(tmp_path)) / "commit.json"
    commit_path.create_text("première")
    with pytest.raises(FileExistsError):
        commit_path.create_text("second")
    assert commit_path.read_text() == "première"


def test_replayed_batch_overwrites_its_output_and_reads_only_earlier_batches(
    spark, tmp_path
):
    schema = "name string, at timestamp_ntz"
    table = BatchTable(spark, str(tmp_path), schema, dated_by="at")
    first_batch = [
        ("a", at("09-30 23:00")),
        (None, at("10-01")),
        ("b", None),
        ("c", at("10-01")),
    ]
    table.write(0, make_dataframe(spark, schema, first_batch))
    table.write(
        1,
        make_dataframe(spark, schema, [("half-written", at("08-01")), first_batch[0]]),
    )
    with cached(make_dataframe(spark, schema, first_batch[:3])) as replay_df:
        assert_rows_equal(
            table.earlier_like(1, replay_df, ["name", "at"]), first_batch[:3]
        )
    table.write(1, make_dataframe(spark, schema, []))
    assert_rows_equal(table.read_batch(1), [])
    assert_rows_equal(table.read(), first_batch)


def test_daily_partitions_are_overwritten_and_cleared_independently(spark, tmp_path):
    schema = "day date, name string"
    monday, tuesday, wednesday = (date(2020, 10, day) for day in (5, 6, 7))
    table = DailyTable(spark, str(tmp_path), schema, "day")
    table.replace_days(
        make_dataframe(spark, schema, [(monday, "a"), (tuesday, "b"), (wednesday, "c")])
    )
    table.replace_days(make_dataframe(spark, schema, [(tuesday, "d")]))
    table.empty_days([wednesday])
    assert_rows_equal(table.read(), [(monday, "a"), (tuesday, "d")])
