"""Arithmetic on timezone-naive timestamps.

Warehouse timestamps have no time zone. Spark's ``timestamp_diff`` and ``date_format`` convert such values through
the session time zone, shifting any that fall in a daylight-saving gap, so this module avoids both functions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    month,
    unix_date,
    year,
)

from cohortlake.clock import now
from cohortlake.functions import ColumnOrName, as_column

SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}

TIME_BUCKET_DAYS = 7
# Timestamps outside this range are clamped to the first or last bucket. Results stay exact, and an interval
# with a sentinel end date such as 9999-12-31 spans a bounded number of buckets.
BUCKETED_DATE_RANGE = (date(1990, 1, 1), date(2050, 1, 1))


def instant(moment: date | datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def midnight(day: ColumnOrName) -> Column:
    return as_column(day).cast("date").cast("timestamp_ntz")


def effective_end(end: ColumnOrName, as_of: datetime | None = None) -> Column:
    """Return an interval's end, or ``as_of`` (default: now) if the interval is open-ended."""
    return coalesce(end, instant(now(as_of)))


def in_period(
    time: ColumnOrName, start: date | datetime, end: date | datetime
) -> Column:
    """Check that a timestamp is in ``[start, end)``. Compares the raw column to allow predicate pushdown."""
    return (as_column(time) >= instant(start)) & (as_column(time) < instant(end))


def in_years(time: ColumnOrName, first_year: int, last_year: int) -> Column:
    """Check that a timestamp is in the calendar years ``first_year`` to ``last_year``, inclusive."""
    return in_period(time, date(first_year, 1, 1), date(last_year + 1, 1, 1))


def overlaps_years(
    start: ColumnOrName, end: ColumnOrName, first_year: int, last_year: int
) -> Column:
    """Check whether the closed interval ``[start, end]`` overlaps the given range of calendar years."""
    starts_before_range_end = as_column(start) < instant(date(last_year + 1, 1, 1))
    return starts_before_range_end & (as_column(end) >= instant(date(first_year, 1, 1)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in seconds as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_units(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in whole seconds, minutes, hours or days, truncated toward zero."""
    seconds = (as_column(end) - as_column(start)).cast("bigint")
    return call_function("div", seconds, lit(SECONDS_PER_UNIT[unit]))


def age_in_years(birth_date: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the age in whole years, truncated toward zero. In non-leap years a leap-day birthday falls on 1 March."""

    def to_yyyymmdd(value: ColumnOrName) -> Column:
        return year(value) * 10_000 + month(value) * 100 + F.day(value)

    return ((to_yyyymmdd(day) - to_yyyymmdd(birth_date)) / 10_000).cast("int")


def time_bucket(time: ColumnOrName, days: int = TIME_BUCKET_DAYS) -> Column:
    """Assign a date or timestamp to a bucket of ``days`` days. Bucket numbers are non-decreasing over time.

    Partitioning by key and bucket instead of by key alone spreads a hot key across many tasks.
    """
    min_date, max_date = map(lit, BUCKETED_DATE_RANGE)
    clamped_date = least(greatest(as_column(time).cast("date"), min_date), max_date)
    return coalesce((unix_date(clamped_date) / days).cast("int"), lit(0))


def hour_bucket(time: ColumnOrName) -> Column:
    """Hourly version of ``time_bucket``. Suits point events, which unlike intervals are not replicated per bucket."""
    min_time, max_time = map(instant, BUCKETED_DATE_RANGE)
    clamped_time = least(
        greatest(as_column(time).cast("timestamp_ntz"), min_time), max_time
    )
    # Keep the bucket non-nullable: Spark adds null filters for nullable join keys, which prevents shuffle reuse.
    return coalesce(elapsed_units("hour", min_time, clamped_time), lit(0))
