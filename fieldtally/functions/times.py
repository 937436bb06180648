"""Date and timestamp expressions.

Event timestamps have no time zone. Several Spark operations (``date_trunc``, ``timestampdiff``,
Python ``datetime`` literals) convert through the session time zone and shift timestamps that fall
in a daylight-saving gap. These helpers avoid that, so results do not depend on the session zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of manually entered dates: 2020-09-11 and 11-Sep-2020.
DAY_FORMATS = ("yyyy-MM-dd", "d-MMM-yyyy")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is converted to the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_on_or_after(time: str, day: date) -> Column:
    """Check whether a timestamp is on or after ``day``. Supports predicate pushdown."""
    return F.col(time) >= timestamp_ntz_literal(day)


def before(time: str, day: date) -> Column:
    """Check whether a timestamp is before the start of ``day``."""
    return F.col(time) < timestamp_ntz_literal(day)


def day_start(time: Column | str) -> Column:
    """Truncate a timestamp to the day."""
    return F.to_date(time).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(time) + F.make_dt_interval(hours=F.hour(time))


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(F.to_date(time), "week")


def duration_hours(duration: Column) -> Column:
    """Convert an interval to fractional hours with microsecond precision."""
    microseconds = (duration.cast("decimal(18,6)") * 1_000_000).cast("bigint")
    return microseconds / 3_600_000_000


def date_range(start_date: date, end_date: date) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date``, inclusive."""
    return F.sequence(F.lit(start_date), F.lit(end_date))


def to_local_time(instant: datetime, time_zone: str) -> Column:
    """Convert an instant to a local timestamp in ``time_zone``."""
    utc_timestamp = timestamp_ntz_literal(instant.astimezone(UTC).replace(tzinfo=None))
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)


def to_local_date(instant: datetime, time_zone: str) -> Column:
    """Convert an instant to a local date in ``time_zone``."""
    return F.to_date(to_local_time(instant, time_zone))


def parse_day(text: Column) -> Column:
    """Parse a date in any of ``DAY_FORMATS``, returning null if none match."""
    return F.coalesce(*(F.try_to_date(text, pattern) for pattern in DAY_FORMATS))
