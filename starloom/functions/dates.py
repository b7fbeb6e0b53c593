"""Date arithmetic that is independent of the session's time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: str) -> Column:
    """Convert a date to a YYYYMMDD integer, the key of the calendar dimension."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def date_from_key(key_col: str) -> Column:
    """Convert a ``date_key`` back to a date, avoiding a dimension join per date role."""
    return F.expr(
        f"make_date(int({key_col} div 10000), int({key_col} div 100 % 100), {key_col} % 100)"
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months are consecutive integers."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_from_index(index_col: str) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return F.expr(f"make_date(int({index_col} div 12), {index_col} % 12 + 1, 1)")


def year_month(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date_col, "yyyy-MM")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def day_name(date_col: Column | str) -> Column:
    """Return the weekday's full English name."""
    return F.date_format(date_col, "EEEE")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= 5
