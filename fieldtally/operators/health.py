"""Duplicate and referential integrity checks for tables that share a join key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.measures import total, sum_if


def check_referential_integrity(
    tables: Mapping[str, DataFrame],
    join_keys: Sequence[str],
    references: Mapping[str, str],
) -> DataFrame:
    """Count the total, duplicate, null-key and unmatched rows of each table in ``references``.

    ``references`` maps each table to the table that its join keys should match.

    All tables are unioned and aggregated by ``join_keys`` instead of joined pairwise, so each is
    scanned once and hot keys are partially aggregated before the shuffle.
    """

    def count_copies(name: str, df: DataFrame) -> DataFrame:
        distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        return distinct_rows.select(
            *join_keys, F.lit(name).alias("table_name"), "copies"
        )

    def build_summary(name: str, referenced_table: str) -> Column:
        has_key = reduce(
            lambda a, b: a & b, (F.col(column).isNotNull() for column in join_keys)
        )
        return F.struct(
            F.lit(name).alias("table_name"),
            total(name).alias("row_count"),
            (total(name) - total(f"{name}_distinct")).alias("repeated_rows"),
            sum_if(~has_key, name).alias("missing_link"),
            sum_if(has_key & (F.col(referenced_table) == 0), name).alias("unmatched"),
        )

    table_names = sorted({*references, *references.values()})
    table_name = F.col("table_name")
    return (
        reduce(
            DataFrame.union, (count_copies(name, tables[name]) for name in table_names)
        )
        .groupBy(*join_keys)
        .agg(
            *(sum_if(table_name == name, "copies").alias(name) for name in table_names),
            *(
                F.count_if(table_name == name).alias(f"{name}_distinct")
                for name in references
            ),
        )
        .agg(
            F.array(*(build_summary(*pair) for pair in references.items())).alias(
                "summaries"
            )
        )
        .select(F.inline("summaries"))
    )
