"""Strict parsers for an extract's string columns.

Each parser takes a column name and returns null for malformed values. Spark's casts alone are too
lenient (they trim, and accept exponents and trailing junk), so values are validated with a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A(?:0|[1-9][0-9]{0,8})\z"
AMOUNT_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"(?: (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?\z"
)
ZIP_LENGTH = 5


def _parse_if_matches(name: str, pattern: str, cast_expr: str) -> Column:
    return F.expr(f"CASE WHEN {name} RLIKE r'{pattern}' THEN {cast_expr} END")


def as_number(name: str) -> Column:
    """Parse one to nine digits without a leading zero as an int."""
    return _parse_if_matches(name, NUMBER_PATTERN, f"try_cast({name} AS int)")


def as_amount(name: str) -> Column:
    """Parse a plain decimal, rounded to cents half away from zero. Its magnitude must be below 100,000,000."""
    return _parse_if_matches(
        name, AMOUNT_PATTERN, f"try_cast({name} AS decimal(10, 2))"
    )


def as_day(name: str) -> Column:
    """Parse ``YYYY-M-D`` or ``YYYY-M-D H:M:S`` as a date. Both the date and any time part must be valid."""
    return _parse_if_matches(name, TIME_PATTERN, f"try_cast({name} AS date)")


def as_instant(name: str) -> Column:
    """Parse the same formats as ``as_day`` into a UTC timestamp, regardless of the session's time zone."""
    utc_string = f"concat({name}, if(contains({name}, ' '), 'Z', ' 0:0:0Z'))"
    return _parse_if_matches(name, TIME_PATTERN, f"try_cast({utc_string} AS timestamp)")


def padded_zip(name: str) -> Column:
    """Restore the leading zeros that spreadsheets drop, and truncate longer codes to ``ZIP_LENGTH``."""
    return F.lpad(name, ZIP_LENGTH, "0")
