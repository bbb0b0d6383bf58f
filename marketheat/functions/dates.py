"""Date arithmetic for monthly and quarterly periods."""

import calendar
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(date_col: Column) -> Column:
    """Return the number of months since January 1970. Every January is a multiple of 12."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_from_index(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return F.add_months(F.lit("1970-01-01").cast("date"), index)


def format_month(date_col: Column) -> Column:
    """Format a date as year and month, e.g. '2026-05'."""
    return F.date_format(date_col, "yyyy-MM")


def quarter_start(year: Column, quarter: Column) -> Column:
    """Return the first day of a quarter, or null if the year or quarter is out of range."""
    is_valid = year.between(1, 9999) & quarter.between(1, 4)
    return F.when(is_valid, F.make_date(year, quarter * 3 - 2, F.lit(1)))


def format_quarter(date_col: Column) -> Column:
    """Format a date as quarter and year, e.g. 'Q3 2024'."""
    return F.date_format(date_col, "QQQ yyyy")


def date_literal(value: date | None) -> Column:
    """Create a nullable date literal that is independent of the time zone."""
    return F.lit(value and value.isoformat()).cast("date")


def date_isin(date_col: Column, dates: Iterable[date]) -> Column:
    """Apply ``isin`` to dates of any year. Plain ``isin`` rejects dates before year 1000."""
    return date_col.isin([date_literal(value) for value in dates])


def subtract_months(start_date: date, months: int) -> date:
    """Subtract calendar months, clamping to the end of the month and to ``date.min``."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 - months, 12)
    if year < date.min.year:
        return date.min
    return date(
        year, month + 1, min(start_date.day, calendar.monthrange(year, month + 1)[1])
    )
