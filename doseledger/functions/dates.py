"""Date helpers for ages, months and seasons. Ages are whole days since the ``date_of_birth`` column."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    month,
    sequence,
    trunc,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
SEASON_START_MONTH = 9


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years with fewer than four digits."""
    return lit(day.isoformat()).cast("date")


def age_in_days(day: Column | str) -> Column:
    return datediff(day, "date_of_birth")


def date_at_age(age_days: Column | str) -> Column:
    return date_add("date_of_birth", age_days)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between ``start`` and ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def month_starts(start: date, end: date) -> Column:
    """Return an array of month start dates from the month of ``start`` to the month of ``end``, inclusive."""
    return sequence(
        lit(start.replace(day=1)), lit(end.replace(day=1)), expr("INTERVAL 1 MONTH")
    )


def season_start_year(day: Column | str) -> Column:
    """Return the start year of the vaccination season (September through August) containing the date."""
    return F.year(day) - (month(day) < SEASON_START_MONTH).cast("int")


def shift_months(day: date, months: int) -> date:
    """Shift a reporting date by calendar months, clamping to the last day of a shorter month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year, month_index + 1, min(day.day, monthrange(year, month_index + 1)[1])
    )


def days_in_next_months(as_of: date, months: int) -> int:
    """Return the number of days in the ``months`` calendar months starting the day after ``as_of``."""
    first_day = as_of + timedelta(days=1)
    return (shift_months(first_day, months) - first_day).days
