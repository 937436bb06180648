"""Derive churn and membership spells from daily snapshots of the target list.

Windows run over one person's deduplicated memberships, so a partition has at most one row per
subgroup and export date, however many duplicates the export contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.measures import sum_if
from fieldtally.operators.skew import broadcast_if_small
from fieldtally.sources.workspace import materialize

_MEMBERSHIP_KEY = ["person_id", "subgroup"]


def numbered_memberships(target_exports: DataFrame) -> DataFrame:
    """Drop export rows with nulls, deduplicate, and number the exports in date order.

    Adds ``export_no`` and the adjacent exports' ``previous_date`` and ``next_date``, if any.
    """
    valid_rows = target_exports.dropna()
    export_dates = materialize(
        valid_rows.select("export_date")
        .distinct()
        .agg(F.array_sort(F.collect_list("export_date")).alias("days"))
        .select("days", F.posexplode("days").alias("export_no", "export_date"))
        .select(
            "export_date",
            "export_no",
            F.get("days", F.col("export_no") - 1).alias("previous_date"),
            F.get("days", F.col("export_no") + 1).alias("next_date"),
        )
    )
    return valid_rows.distinct().join(broadcast_if_small(export_dates), "export_date")


def find_membership_spells(memberships: DataFrame) -> DataFrame:
    """Return one row per run of consecutive exports in which a person belongs to a subgroup."""
    # Gaps and islands: export_no minus the row number is constant within a consecutive run.
    row_number = F.row_number().over(
        Window.partitionBy(*_MEMBERSHIP_KEY).orderBy("export_no")
    )
    return (
        memberships.withColumn("exports_missed", F.col("export_no") - row_number)
        .groupBy(*_MEMBERSHIP_KEY, "exports_missed")
        .agg(
            F.min("export_date").alias("first_date"),
            F.max("export_date").alias("last_date"),
            F.count("*").alias("exports"),
            F.bool_or(F.col("next_date").isNull()).alias("is_current"),
        )
        .drop("exports_missed")
    )


def compute_churn(memberships: DataFrame) -> DataFrame:
    """Count members who stayed, joined, dropped out or moved in, per export date and subgroup.

    The first export is excluded because it has no previous export to compare with.
    """
    export_no = F.col("export_no")
    prev_export_window = (
        Window.partitionBy("person_id").orderBy("export_no").rangeBetween(-1, -1)
    )
    membership_window = Window.partitionBy(*_MEMBERSHIP_KEY).orderBy("export_no")
    was_member = F.col("was_here")
    remains_member = F.col("stays_on")
    daily_counts = (
        memberships.withColumn("was_listed", F.count("*").over(prev_export_window) > 0)
        .withColumns(
            {
                "was_here": F.lag(export_no)
                .over(membership_window)
                .eqNullSafe(export_no - 1),
                "stays_on": F.lead(export_no)
                .over(membership_window)
                .eqNullSafe(export_no + 1),
            }
        )
        .groupBy("subgroup", "previous_date", "export_date", "next_date")
        .agg(
            F.count_if(was_member).alias("stayed"),
            F.count_if(~was_member).alias("joined"),
            F.count_if(~was_member & F.col("was_listed")).alias("moved_in"),
            F.count_if(~remains_member).alias("leaving"),
        )
    )
    # Duplicate each day's counts to compare with both the previous export and the next one.
    is_forward = F.col("ahead")
    return (
        daily_counts.withColumn("ahead", F.explode(F.lit([False, True])))
        .groupBy(
            F.when(is_forward, F.col("next_date"))
            .otherwise(F.col("export_date"))
            .alias("export_date"),
            "subgroup",
            F.when(is_forward, F.col("export_date"))
            .otherwise(F.col("previous_date"))
            .alias("previous_date"),
        )
        .agg(
            sum_if(~is_forward, "stayed").alias("stayed"),
            sum_if(~is_forward, "joined").alias("joined"),
            sum_if(is_forward, "leaving").alias("dropped"),
            sum_if(~is_forward, "moved_in").alias("moved_in"),
        )
        .dropna(subset=["previous_date", "export_date"])
    )
