"""Daily and cumulative milestone coverage for a voter population."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.measures import sum_if
from fieldtally.functions.times import date_range
from fieldtally.sources.schemas import VOTER_KEY


def coverage_by_day(
    voters: DataFrame,
    touches: DataFrame,
    milestones: Mapping[str, Column],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count voters reaching each milestone by state and day, including days with no activity.

    ``voters`` must be deduplicated. A voter reaches a milestone on their first touch that meets its
    condition. ``universe`` is the state's voter count, ``new_<milestone>`` is the daily count and
    ``<milestone>`` is the cumulative count.
    """
    milestone_dates = touches.groupBy(*VOTER_KEY).agg(
        *(
            F.min(F.when(condition, F.to_date("touched_at"))).alias(name)
            for name, condition in milestones.items()
        )
    )
    names = list(milestones)
    passed_on, day = F.col("passed_on"), F.col("day")

    def count_voters(name: str, condition: Column) -> Column:
        return sum_if((F.col("milestone") == name) & condition, "count")

    return (
        voters.join(milestone_dates, VOTER_KEY, "left")
        .unpivot("state", names, "milestone", "passed_on")
        .groupBy("state", "milestone", "passed_on")
        .count()
        .withColumn("day", F.explode(date_range(start_date, end_date)))
        .groupBy("state", "day")
        .agg(
            count_voters(names[0], F.lit(True)).alias("universe"),
            *(
                count_voters(name, passed_on == day).alias(f"new_{name}")
                for name in names
            ),
            *(count_voters(name, passed_on <= day).alias(name) for name in names),
        )
    )
