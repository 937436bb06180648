"""Split a contact log into deliveries by load date."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.times import is_on_or_after, timestamp_ntz_literal

# The autumn 2020 log arrived in three deliveries: through September, October, and November onward.
AUTUMN_2020_DELIVERY_STARTS = (date(2020, 10, 1), date(2020, 11, 1))

_DELIVERY_NAME_PATTERN = re.compile(r"through row \d+ of the sync of (\S+)")


def split_by_load_date(
    contact_log: DataFrame,
    start_dates: Iterable[date],
    completed_deliveries: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Split the log into named deliveries, oldest first, resuming from ``completed_deliveries``.

    A new delivery begins on each of ``start_dates``. Its name records its high-water mark: the last
    load timestamp and the row count at that timestamp, since that sync may still have been running.
    Rows appended later therefore produce a new delivery name. Rows backdated to before the last
    completed load timestamp are not detected; merge those under a custom delivery name.
    """
    if watermarks := [
        datetime.fromisoformat(m[1])
        for m in map(_DELIVERY_NAME_PATTERN.fullmatch, completed_deliveries)
        if m
    ]:
        contact_log = contact_log.where(is_on_or_after("loaded_at", max(watermarks)))
    load_ranges = (
        contact_log.groupBy("loaded_at")
        .agg(F.count("loaded_at").alias("rows"))
        .groupBy(*(is_on_or_after("loaded_at", start) for start in start_dates))
        .agg(F.min("loaded_at"), F.max("loaded_at"), F.max_by("rows", "loaded_at"))
        .collect()
    )
    return {
        f"through row {row_count} of the sync of {max_ts.isoformat()}": contact_log.where(
            F.col("loaded_at").between(
                timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
            )
        )
        for min_ts, max_ts, row_count in sorted(
            row[-3:] for row in load_ranges if row[-1]
        )
    }
