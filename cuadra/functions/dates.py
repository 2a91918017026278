"""Date arithmetic that is independent of the system clock and the session time zone."""

from datetime import date, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_DAY_MONTH_YEAR_PATTERN = r"\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\z"
_HOUR_MINUTE_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"


def in_years(
    value: ColumnOrName, start_year: int, end_year: int | None = None
) -> Column:
    """Check whether a date or timestamp falls in `start_year` through `end_year` (default: `start_year`).

    Uses a range predicate, which is pushed down to the Parquet scan, unlike a filter on `year(value)`.
    The bounds are strings so that Spark casts them to the column's type.
    """
    value = as_column(value)
    end_year_exclusive = (start_year if end_year is None else end_year) + 1
    return (value >= f"{start_year:+05d}-01-01") & (
        value < f"{end_year_exclusive:+05d}-01-01"
    )


def in_last_year(value: ColumnOrName, as_of: date) -> Column:
    """Check whether a date or timestamp falls in the calendar year before that of `as_of`."""
    return in_years(value, as_of.year - 1)


def calendar_date(value: ColumnOrName) -> Column:
    """Cast a date or timestamp to a date."""
    return as_column(value).cast("date")


def month_start(value: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return F.trunc(calendar_date(value), "month")


def year_start(value: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of the year."""
    return F.trunc(calendar_date(value), "year")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the days from `start` to `end` as a decimal, including fractional days."""
    elapsed = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return elapsed.cast("decimal(19,6)") / SECONDS_PER_DAY


def shift_months(value: ColumnOrName, months: ColumnOrName | int) -> Column:
    """Shift a date by whole months. Unlike `add_months`, a month end always maps to a month end."""
    start_date = calendar_date(value)
    shifted = F.add_months(start_date, months)
    return F.when(start_date == F.last_day(start_date), F.last_day(shifted)).otherwise(
        shifted
    )


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return full years from `start` to `end`. A 29 February anniversary falls on the 28th in non-leap years."""
    years, anniversary = _anniversary_in_year_of(start, end)
    return years - (anniversary > calendar_date(end)).cast("int")


def started_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return years from `start` to `end`, rounded up. The count increments the day after each anniversary."""
    years, anniversary = _anniversary_in_year_of(start, end)
    return years + (anniversary < calendar_date(end)).cast("int")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a `d-M-yyyy` string as a date, returning null if it is invalid."""
    text = as_column(text)
    year_first = F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_MONTH_YEAR_PATTERN), year_first.try_cast("date"))


def minute_of_day(text: ColumnOrName) -> Column:
    """Parse a time such as `17:15` or `9:05` into minutes since midnight, returning null if it is invalid."""
    text = as_column(text)
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring_index(text, ":", -1).try_cast("int")
    return F.when(text.rlike(_HOUR_MINUTE_PATTERN), hour * 60 + minute)


def is_after(text: ColumnOrName, cutoff: time) -> Column:
    """Check whether a time string is strictly after `cutoff`, returning null if it can't be parsed."""
    return minute_of_day(text) > cutoff.hour * 60 + cutoff.minute


def _anniversary_in_year_of(
    start: ColumnOrName, end: ColumnOrName
) -> tuple[Column, Column]:
    years = F.year(end) - F.year(start)
    return years, F.add_months(calendar_date(start), years * 12)
