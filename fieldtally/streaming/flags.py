"""Per-key flag state for maintaining exact distinct counts incrementally."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.measures import any_true, total
from fieldtally.sources.schemas import as_schema
from fieldtally.sources.upsert_table import UpsertTable, day_bucket
from fieldtally.sources.workspace import materialize


class FlagTable:
    """Per-key flags that stay true once set, partitioned by the date of key column ``dated_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        flags: Sequence[str],
        dated_by: str,
        max_pending: int,
    ) -> None:
        self._keys = as_schema(key_schema).names
        self._flags = list(flags)
        self.rows = UpsertTable(
            spark,
            path,
            ", ".join([key_schema, *(f"{flag} boolean" for flag in flags)]),
            lambda df: self._per_key(df, flags),
            day_bucket(dated_by),
            max_pending,
        )

    @contextmanager
    def raising(self, batch_id: int, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield one row per key whose flags changed in the batch, then commit the changes.

        Each row holds every flag's current value, and its previous value as ``was_<flag>``. A
        replayed batch yields the same rows until it is committed, and no rows after that.
        """
        previous_flags = [f"was_{flag}" for flag in self._flags]
        flags_df = self._per_key(batch_df, self._flags).withColumns(
            dict.fromkeys(previous_flags, F.lit(False))
        )
        if not self.rows.is_empty():
            flags_df = materialize(flags_df)
            existing_df = self.rows.like(flags_df, self._keys).select("*", *self._flags)
            flags_df = self._per_key(
                flags_df.union(existing_df), [*self._flags, *previous_flags]
            )
        changed_df = materialize(flags_df.where(_any_of(map(newly, self._flags))))
        yield changed_df
        self.rows.merge_batch(batch_id, changed_df)

    def _per_key(self, df: DataFrame, flags: Sequence[str]) -> DataFrame:
        return df.groupBy(*self._keys).agg(
            *(any_true(flag).alias(flag) for flag in flags)
        )


def newly(*flags: str) -> Column:
    """Return whether any of the flags is now set and none was set before the batch."""
    return _any_of(map(F.col, flags)) & ~_any_of(F.col(f"was_{flag}") for flag in flags)


def create_counter_table(
    spark: SparkSession, path: str, key_schema: str, count_columns: Sequence[str]
) -> UpsertTable:
    """Create a small table of running counts per key, incremented by each merge."""
    keys = as_schema(key_schema).names
    return UpsertTable(
        spark,
        path,
        ", ".join([key_schema, *(f"{name} bigint" for name in count_columns)]),
        lambda df: df.groupBy(*keys).agg(
            *(total(name).alias(name) for name in count_columns)
        ),
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
