"""Tests for the operators that distribute skewed keys across tasks."""

from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtally.operators import ordering
from fieldtally.operators.ordering import preceding_max, preceding_sum, group_sum
from fieldtally.operators.skew import (
    IS_CROWDED,
    broadcast_if_small,
    find_skewed_keys,
    lookup_join,
    many_to_many_left_join,
    salted_join,
    with_group_aggregates,
)
from fieldtally.plans.texting import extract_attributes
from fieldtally.sources.schemas import SCHEMAS
from fieldtally.sources.workspace import materialize
from tests.compare import assert_rows_equal, max_partition_fraction, to_tuples
from tests.tables import make_dataframe

MILLION = 1_000_000


def make_skewed_dataframe(spark, rows=MILLION):
    """Build a DataFrame where a third of the rows have key 0 and all other keys are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(rows, numPartitions=8).withColumn("key", key)


def get_hot_keys(rows) -> list[tuple]:
    flagged_df = find_skewed_keys(rows, ["key"]).mark(rows)
    return to_tuples(flagged_df.where(IS_CROWDED).select("key").distinct())


def test_detects_only_skewed_keys(spark):
    df = make_skewed_dataframe(spark)
    assert get_hot_keys(df) == [(0,)]
    assert find_skewed_keys(df, ["id"]) is None


def test_detects_skewed_null_key(spark):
    df = make_skewed_dataframe(spark).withColumn("key", F.nullif("key", F.lit(0)))
    assert get_hot_keys(df) == [(None,)]


def test_detects_skew_in_highly_compressed_input(spark, tmp_path):
    spark.range(MILLION).select(F.lit(7).alias("key")).write.parquet(
        str(tmp_path / "rows")
    )
    assert get_hot_keys(spark.read.parquet(str(tmp_path / "rows"))) == [(7,)]


def test_detects_any_number_of_skewed_keys(spark, as_if_large):
    assert (
        len(get_hot_keys(spark.range(300_000).withColumn("key", F.col("id") % 30_000)))
        == 30_000
    )


def test_adds_group_aggregates_to_every_row_without_partition_skew(spark, as_if_large):
    df = spark.range(6000).withColumn("key", F.col("id") < 10)
    result_df = with_group_aggregates(
        df, ["key"], ["id"], low=(F.min, "id"), n=(F.sum, F.lit(1))
    )
    expected = [(True, 0, 10, 10), (False, 10, 5990, 5990)]
    assert_rows_equal(result_df.groupBy("key", "low", "n").count(), expected)
    assert max_partition_fraction(result_df) < 0.8


def test_many_to_many_join_matches_plain_join_of_distinct_rows(spark, as_if_large):
    def make_join_input(value_col, key_counts):
        rows = [(key, n) for key, count in key_counts.items() for n in range(count)]
        return make_dataframe(spark, f"key bigint, {value_col} bigint", rows * 2)

    left_df = make_join_input("a", {1: 20, 2: 20, 3: 1, 4: 1, 5: 1, None: 20})
    right_df = make_join_input("b", {1: 20, 3: 20, 4: 1, 6: 20, None: 20})
    expected_df = left_df.distinct().join(right_df.distinct(), "key", "left")
    assert_rows_equal(
        many_to_many_left_join(left_df, right_df, ["key"]), to_tuples(expected_df)
    )


def test_id_pairs_for_one_message_are_distributed_across_partitions(spark):
    attribute_name = F.explode(F.lit(["voterbase_id", "contact_id"]))
    attributes_df = spark.range(3000, numPartitions=1).select(
        F.lit("m"), attribute_name, F.hex("id")
    )
    tables = {
        "messages": make_dataframe(
            spark, SCHEMAS["messages"], [("m", None, None, None)]
        ),
        "message_attributes": attributes_df.toDF(*SCHEMAS["message_attributes"].names),
    }
    pairs_df = extract_attributes(spark, tables)
    assert pairs_df.count() == 3000 * 3000
    assert max_partition_fraction(pairs_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = make_skewed_dataframe(spark, 600)
    lookup_df = make_dataframe(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    joined_df = salted_join(df, lookup_df, ["key"], how, find_skewed_keys(df, ["key"]))
    assert_rows_equal(joined_df, to_tuples(df.join(lookup_df, "key", how)))


def test_salted_join_distributes_skewed_key_across_partitions(spark, as_if_large):
    df = make_skewed_dataframe(spark, 6000).coalesce(1)
    lookup_df = spark.range(1).toDF("key")
    joined_df = salted_join(
        df, lookup_df, ["key"], "inner", find_skewed_keys(df, ["key"])
    )
    assert max_partition_fraction(joined_df) < 0.6


def test_lookup_join_uses_salting_when_too_large_to_broadcast(spark, nothing_is_small):
    df = make_skewed_dataframe(spark, 6000).withColumn(
        "unhashable", F.create_map("id", "id")
    )
    joined_df = lookup_join(
        df, spark.range(2).toDF("key"), ["key"], "inner", spread_by=["id"]
    )
    assert_rows_equal(
        joined_df.select("id"), [(1,), *((n,) for n in range(0, 6000, 3))]
    )
    assert max_partition_fraction(joined_df) < 0.6


@pytest.mark.parametrize(
    ("size", "marked"), [(10, True), (500_000, True), (500_001, False)]
)
def test_broadcasts_only_within_size_threshold(spark, size, marked):
    df = spark.range(size)
    assert (broadcast_if_small(df) is not df) == marked


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "a", None, None, "b", "c"]),
            st.integers(0, 30),
            st.none() | st.integers(-5, 5),
        ),
        min_size=40,
    )
)
def test_aggregate_timeline_matches_python_reference(spark, as_if_large, events):
    timelines = defaultdict(lambda: defaultdict(list))
    for group, step, value in events:
        timelines[group][step] += [] if value is None else [value]
    expected = []
    for group, steps in timelines.items():
        max_by_step = {
            step: max(values, default=None) for step, values in steps.items()
        }
        group_total = sum(value or 0 for value in max_by_step.values())
        for step, value in max_by_step.items():
            prior_values = [
                v for other, v in max_by_step.items() if other < step and v is not None
            ]
            prior_max = max(prior_values, default=None)
            expected.append(
                (group, step, value, sum(prior_values), prior_max, group_total)
            )

    value = F.col("value")
    result_df = ordering.aggregate_timeline(
        make_dataframe(spark, "grp string, step bigint, value bigint", events),
        ["grp"],
        ["step"],
        running={
            "sum": preceding_sum(value),
            "max": preceding_max(value),
            "all": group_sum(value),
        },
        fold=[F.max(value).alias("value")],
        period=F.floor(F.col("step") / 4),
    )
    assert_rows_equal(result_df, expected)


def test_number_rows_distributes_large_group_across_partitions(spark, as_if_large):
    df = spark.range(8000).withColumn("key", F.lit(None).cast("string"))
    numbered_df = ordering.number_rows(
        df, ["key"], ["id"], "number", F.floor(F.col("id") / 100)
    )
    assert_rows_equal(numbered_df, [(n, None, n + 1) for n in range(8000)])
    assert max_partition_fraction(numbered_df) < 0.5


def numbered_by_looking_back(rows):
    aggregates = {"before": preceding_sum(F.lit(1))}
    timeline_df = ordering.aggregate_timeline(
        rows, ["key"], ["id"], aggregates, period=F.floor(F.col("id") / 100)
    )
    return timeline_df.select("id", "key", F.col("before") + 1)


def numbered_in_slices(rows):
    return ordering.number_rows(
        rows, ["key"], ["id"], "number", F.floor(F.col("id") / 100)
    )


@pytest.mark.parametrize("number", [numbered_by_looking_back, numbered_in_slices])
def test_partition_size_stays_bounded_as_input_grows(
    spark, configure, tmp_path, number
):
    configure(
        {"spark.fieldtally.taskInputBytes": 8000, "spark.sql.shuffle.partitions": 2}
    )

    def get_max_partition_size(num_rows):
        log_path = str(tmp_path / f"log_{num_rows}")
        spark.range(num_rows, numPartitions=1).withColumn(
            "key", F.col("id") % 50
        ).write.parquet(log_path)
        numbered_df = number(spark.read.parquet(log_path)).withColumn(
            "task", F.spark_partition_id()
        )
        result = numbered_df.toArrow()
        assert_rows_equal(
            result.drop_columns("task"),
            [(n, n % 50, n // 50 + 1) for n in range(num_rows)],
        )
        return max(Counter(result["task"].to_pylist()).values())

    assert get_max_partition_size(40_000) < 1.5 * get_max_partition_size(8000)


def test_join_size_estimate_does_not_inflate_partition_count(spark, configure):
    configure(
        {"spark.fieldtally.taskInputBytes": 8000, "spark.sql.shuffle.partitions": 2}
    )
    joined_df = materialize(
        make_skewed_dataframe(spark, 200).join(spark.range(200), "id")
    )
    assert numbered_in_slices(joined_df).rdd.getNumPartitions() == 2


def test_duplicate_rows_are_numbered_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        F.lit("a").alias("key"), F.lit(1).alias("v")
    )
    numbered_df = ordering.number_rows_across_partitions(
        duplicates_df, ["key"], ["v"], "number"
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 8001))
    assert max_partition_fraction(numbered_df) < 0.5


def test_row_numbers_are_stable_after_executor_loss(spark, as_if_large):
    numbered_df = ordering.number_rows_across_partitions(
        make_skewed_dataframe(spark, 3000), ["key"], ["id"], "number"
    )
    expected = to_tuples(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_rows_equal(numbered_df, expected)


def test_expand_range_distributes_large_range_across_partitions(spark):
    ranges_df = make_dataframe(
        spark, "name string, lo bigint, hi bigint", [("a", 3, MILLION), ("b", 7, 7)]
    )
    expanded_df = ordering.expand_range(ranges_df, F.col("lo"), F.col("hi"), "n")
    summary_df = expanded_df.groupBy("name").agg(
        F.min("n"), F.max("n"), F.count("n"), F.sum("n")
    )
    assert_rows_equal(
        summary_df,
        [("a", 3, MILLION, MILLION - 2, sum(range(3, MILLION + 1))), ("b", 7, 7, 1, 7)],
    )
    assert max_partition_fraction(expanded_df) < 0.5
