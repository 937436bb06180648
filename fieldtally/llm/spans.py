"""Column expressions on arrays of spans: structs with a 0-based ``start`` and an exclusive ``end``.

All run in near-linear time in the number of spans, which can be large for a long text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: long, end: long>>"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used inside an array function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted separately, a gap is any start that exceeds the previous end.
        run_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        run_ends = F.filter(
            ends, lambda end, i: F.ifnull(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(run_starts, run_ends, span)

    sorted_bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge_sorted(bounds[0], bounds[1]))


def covered_length(merged_spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        merged_spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def split_around_spans(data: Column, merged_spans: Column) -> Column:
    """Return the segments of binary data before, between and after merged byte spans."""

    def extract_segments(content: Column, spans: Column) -> Column:
        return F.zip_with(
            F.concat(F.array(F.lit(0)), spans["end"]),
            F.concat(spans["start"], F.array(F.length(content))),
            lambda start, end: F.substring(content, start + 1, end - start),
        )

    inputs = F.struct(data.alias("data"), merged_spans.alias("runs"))
    return let(inputs, lambda args: extract_segments(args["data"], args["runs"]))


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array of longs with a Hillis-Steele scan."""
    strides = F.transform(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))),
        lambda n: F.pow(2.0, n).cast("int"),
    )
    return F.aggregate(
        strides,
        values,
        lambda sums, stride: F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        ),
    )
