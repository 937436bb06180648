"""Running aggregates and row numbers over ordered groups of any size.

A window function sorts each group in a single task. That works for a typical person, but not for a
skewed key such as a catch-all record or a whole state. Each group is therefore split into slices of
consecutive rows: timelines by hour, other orderings by range partitioning. The window is evaluated
per slice and combined with the totals of preceding slices, giving exact results for the full group.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldtally.functions.times import hour_start
from fieldtally.operators.skew import get_shuffle_partitions, estimate_num_partitions
from fieldtally.sources.workspace import materialize

_SLICE = "_slice"
_PERIOD = "_period"
_SLICE_HASH = "_owner"
_CARRY_OVER = "_carried"
_ORIGIN = "_origin"
_IS_SLICE_START = "_opens_slice"
_BLOCK = "_block"
_NUMBERS_PER_BLOCK = 100_000


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over a group's preceding rows, or over the whole group."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    when_empty: int | None = None
    whole_group: bool = False


def preceding_sum(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(value.cast("bigint"), F.sum, operator.add, when_empty=0)


def preceding_count(condition: Column) -> RunningAggregate:
    """Count the preceding rows that satisfy ``condition``."""
    return preceding_sum(condition)


def preceding_max(value: Column) -> RunningAggregate:
    """Take the maximum non-null value over the preceding rows; null if there is none."""
    return RunningAggregate(value, F.max, F.greatest)


def group_sum(value: Column) -> RunningAggregate:
    """Sum ``value`` over all rows in the current row's group."""
    return RunningAggregate(
        value.cast("bigint"), F.sum, operator.add, when_empty=0, whole_group=True
    )


def aggregate_timeline(
    events: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, RunningAggregate],
    fold: Sequence[Column] = (),
    period: Column | None = None,
) -> DataFrame:
    """Return one row per distinct step in each group's timeline, with running aggregates.

    Events with the same ``group_by`` and ``order_by`` values form one step, whose other columns are
    the aggregates in ``fold``. Timelines are sliced by ``period``, which must be non-decreasing in
    ``order_by`` and defaults to the hour of its first column. Events are read and shuffled once.
    """
    sliced = _repartition_by_slice(
        events, group_by, hour_start(order_by[0]) if period is None else period
    )
    slice_key = [_SLICE, _PERIOD, *group_by]
    if fold:
        steps = sliced.groupBy(*slice_key, *order_by).agg(*fold)
    else:
        steps = sliced.select(*slice_key, *order_by).distinct()
    values = steps.withColumns(_value_columns(running))
    partials = values.withColumns(
        _window_columns(Window.partitionBy(*slice_key).orderBy(*order_by), running)
    )
    return _merge_slice_totals(
        partials,
        values.groupBy(*slice_key).agg(*_total_columns(running)),
        group_by,
        running,
    )


def number_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    period: Column,
) -> DataFrame:
    """Add 1-based row numbers per group, slicing by a ``period`` non-decreasing in ``order_by``."""
    slice_key = [_SLICE, _PERIOD, *group_by]
    slice_row_number = F.row_number().over(
        Window.partitionBy(*slice_key).orderBy(*order_by)
    )
    numbered = _repartition_by_slice(rows, group_by, period).withColumn(
        output_col, slice_row_number
    )
    slice_sizes = numbered.groupBy(*slice_key).agg(F.max(output_col).alias(output_col))
    return _merge_slice_totals(
        numbered, slice_sizes, group_by, {output_col: preceding_sum(F.col(output_col))}
    )


def number_rows_across_partitions(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group, for data with a few large groups."""
    counted = with_running_aggregates(
        rows, group_by, order_by, {output_col: preceding_sum(F.lit(1))}
    )
    return counted.withColumn(output_col, F.col(output_col) + 1)


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates over groups that are too large for one task.

    Spark resamples range boundaries each time it plans the shuffle, so the slices are materialized
    before being read twice. Ties in ``order_by`` are broken by source partition id, so even a large
    number of identical rows is distributed across many slices.
    """
    slices = materialize(
        rows.withColumns({**_value_columns(running), _ORIGIN: F.spark_partition_id()})
        .repartitionByRange(*group_by, *order_by, _ORIGIN)
        .withColumn(_SLICE, F.spark_partition_id())
        .drop(_ORIGIN)
    )
    seed_rows = (
        slices.groupBy(*group_by, _SLICE)
        .agg(*_total_columns(running))
        .withColumns(
            _window_columns(Window.partitionBy(*group_by).orderBy(_SLICE), running)
        )
    )
    # Seed rows already hold the whole-group totals, so adding the slice's rows would double count.
    group_total_cols = [name for name, spec in running.items() if spec.whole_group]
    slice_window = Window.partitionBy(_SLICE, *group_by).orderBy(
        F.desc(_IS_SLICE_START), *order_by
    )
    return (
        slices.drop(*group_total_cols)
        .withColumn(_IS_SLICE_START, F.lit(False))
        .unionByName(
            seed_rows.withColumn(_IS_SLICE_START, F.lit(True)), allowMissingColumns=True
        )
        .repartitionById(get_shuffle_partitions(rows), _SLICE)
        .withColumns(_window_columns(slice_window, running))
        .where(~F.col(_IS_SLICE_START))
        .select(*rows.columns, *running)
    )


def expand_range(
    rows: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive.

    A range can hold billions of values, so it is split into blocks and shuffled before exploding.
    """
    block_start = F.col(_BLOCK)
    block_end = F.least(end, block_start + (_NUMBERS_PER_BLOCK - 1))
    return (
        rows.withColumn(
            _BLOCK, F.explode(F.sequence(start, end, F.lit(_NUMBERS_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(rows), _BLOCK)
        .withColumn(output_col, F.explode(F.sequence(block_start, block_end)))
        .drop(_BLOCK)
    )


def _repartition_by_slice(
    rows: DataFrame, group_by: Sequence[str], period: Column
) -> DataFrame:
    """Repartition by a hash of the group and period, which is cheap to sort and never null.

    The partition count is set explicitly because AQE coalesces partitions by compressed size, while
    each task holds its rows in several hash tables and sorts at once, using many times that size.
    """
    hashed = rows.withColumn(_PERIOD, period).withColumn(
        _SLICE, F.xxhash64(_PERIOD, *group_by)
    )
    return hashed.repartition(estimate_num_partitions(rows), _SLICE)


def _merge_slice_totals(
    partials: DataFrame,
    slice_totals: DataFrame,
    group_by: Sequence[str],
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Combine per-slice partial aggregates with ``slice_totals`` to get group-level results."""
    slice_key = F.struct(_PERIOD, *group_by)
    group_window = Window.partitionBy(*group_by).orderBy(_PERIOD)
    carry_over = slice_totals.withColumns(
        _window_columns(group_window, running)
    ).select(
        F.struct(_SLICE, slice_key.alias(_SLICE_HASH), *running).alias(_CARRY_OVER)
    )

    def merge_aggregate(name: str, spec: RunningAggregate) -> Column:
        carry_over_value = F.col(_CARRY_OVER)[name]
        return (
            carry_over_value
            if spec.whole_group
            else spec.combine(carry_over_value, F.col(name))
        )

    # Compare slice keys with a range predicate; as equi-join keys they would force another shuffle.
    carry_over_key = F.col(_CARRY_OVER)[_SLICE_HASH]
    same_slice = (F.col(_SLICE) == F.col(_CARRY_OVER)[_SLICE]) & slice_key.between(
        carry_over_key, carry_over_key
    )
    return (
        partials.join(carry_over.hint("merge"), same_slice, "left")
        .withColumns(
            {name: merge_aggregate(name, spec) for name, spec in running.items()}
        )
        .drop(_SLICE, _PERIOD, _CARRY_OVER)
    )


def _total_columns(running: Mapping[str, RunningAggregate]) -> list[Column]:
    return [spec.aggregate(name).alias(name) for name, spec in running.items()]


def _value_columns(running: Mapping[str, RunningAggregate]) -> dict[str, Column]:
    return {name: spec.value for name, spec in running.items()}


def _window_columns(
    window: WindowSpec, running: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        name: F.coalesce(
            spec.aggregate(name).over(
                full_frame if spec.whole_group else preceding_frame
            ),
            F.lit(spec.when_empty),
        )
        for name, spec in running.items()
    }
