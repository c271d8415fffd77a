"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    when,
    year,
)

from tripmart.clock import CALENDAR_START

# Spark's cast also accepts "2024", "2024-1-5" and trailing text, so validate the format first.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(column: str) -> Column:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    date_str = col(column)
    return when(date_str.rlike(DATE_PATTERN), date_str.try_cast("date"))


def is_date_between(column: str, start_date: date, end_date: date) -> Column:
    """Check whether a date string is valid and within an inclusive range.

    Valid date strings sort chronologically, so the range filter is applied to the raw string.
    This allows predicate pushdown to skip Parquet row groups.
    """
    in_range = col(column).between(start_date.isoformat(), end_date.isoformat())
    return in_range & parse_date(column).isNotNull()


def in_calendar(day: Column, run_date: date | Column) -> Column:
    """Check whether a date is in the calendar, a contiguous range ending on the run date."""
    end_date = date_literal(run_date) if isinstance(run_date, date) else run_date
    return day.between(date_literal(CALENDAR_START), end_date)


def calendar_day(day: Column, run_date: date | Column) -> Column:
    """Return the date if it is within the calendar range, otherwise null."""
    return when(in_calendar(day, run_date), day)


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    parts = [extract(column) for extract in (year, month, dayofmonth, hour)]
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def at_time(day: str, time_of_day: time) -> Column:
    """Combine a date column and a time of day into a ``timestamp_ntz``."""
    return col(day).cast("timestamp_ntz") + expr(
        f"INTERVAL '{time_of_day}' HOUR TO SECOND"
    )


def date_literal(day: date) -> Column:
    """Return a date literal, cast from a string so the JVM time zone and calendar can't shift it."""
    return lit(day.isoformat()).cast("date")


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
