"""Date expressions. Timestamps are local (``timestamp_ntz``), so results don't depend on the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.text import matches

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_day_first_date(text: Column) -> Column:
    """Parse d-M-yyyy, with or without zero padding. Other formats and invalid dates return null."""
    year_first = F.array_join(F.reverse(F.split(text, "-")), "-")
    return F.when(
        matches(text, "[0-9]{1,2}-[0-9]{1,2}-" + _YEAR_PATTERN), year_first
    ).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse strict yyyy-MM-dd. Anything else returns null."""
    return F.when(matches(text, _ISO_DATE_PATTERN), text).try_cast("date")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse strict yyyy-MM-dd HH:mm:ss or yyyy-MM-dd. Anything else returns null."""
    return F.when(
        matches(text, f"{_ISO_DATE_PATTERN}(?: {_ISO_TIME_PATTERN})?"), text
    ).try_cast("timestamp_ntz")


def format_date(timestamp: Column | str, pattern: str) -> Column:
    """Format the date part of a date or timestamp."""
    return F.date_format(F.to_date(timestamp), pattern)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def format_year_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end)).cast("bigint")


def start_of_day_literal(day: date) -> Column:
    """Return the start of ``day`` as a literal, so that predicates on it are pushed down to the scan."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def next_month_start(day: date) -> date:
    """Return the first day of the month after ``day``."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def is_on_day(column: str, day: date) -> Column:
    """Check whether a timestamp falls on ``day``."""
    return _is_in_date_range(column, day, day + timedelta(days=1))


def is_in_month_range(column: str, first_month: date, last_month: date) -> Column:
    """Check whether a timestamp falls in the full calendar months from ``first_month`` through ``last_month``."""
    return _is_in_date_range(
        column, first_month.replace(day=1), next_month_start(last_month)
    )


def is_in_month(column: str, day: date) -> Column:
    """Check whether a timestamp falls in the calendar month of ``day``."""
    return is_in_month_range(column, day, day)


def _is_in_date_range(column: str, start: date, end: date) -> Column:
    timestamp = F.col(column)
    return (timestamp >= start_of_day_literal(start)) & (
        timestamp < start_of_day_literal(end)
    )
