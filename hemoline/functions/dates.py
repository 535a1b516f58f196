"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_sub,
    format_string,
    hour,
    last_day,
    lit,
    minute,
    month,
    try_subtract,
    weekday,
    when,
    year,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for any other input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def age_at(date: Column | str, birth_year: Column | str) -> Column:
    """Return the age reached in the calendar year of ``date``."""
    return try_subtract(year(date), birth_year)


def months_since_epoch(date: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (year(date) - 1970) * 12 + month(date) - 1


def month_end(epoch_month: Column | str) -> Column:
    """Return the last day of the month for a ``months_since_epoch`` value."""
    return last_day(add_months(lit("1970-01-01").cast("date"), epoch_month))


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def day_text(moment: Column) -> Column:
    """Format the date as yyyy-MM-dd."""
    return moment.cast("date").cast("string")


def format_day_first(moment: Column) -> Column:
    """Format the date as dd-MM-yyyy for report titles."""
    return date_format(moment.cast("date"), "dd-MM-yyyy")


def clock_text(moment: Column) -> Column:
    """Format the time as HH:mm. ``date_format`` would shift a naive timestamp in a DST gap."""
    return format_string("%02d:%02d", hour(moment), minute(moment))
