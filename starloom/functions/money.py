"""Sums, ratios and percentages in decimal arithmetic, so that results do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def to_money(value: Column | str) -> Column:
    """Cast the value to the decimal type used for all reported amounts."""
    return (F.col(value) if isinstance(value, str) else value).cast(MONEY_TYPE)


def money_sum(value: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return to_money(F.coalesce(F.sum(value), F.lit(0)))


def divide_money(amount: Column | str, count: Column | str) -> Column:
    """Divide ``amount`` by ``count`` and round to cents; null if ``count`` is 0."""
    return to_money(F.try_divide(to_money(amount), to_money(count)))


def percent(
    part: Column | str, total: Column | str, result_type: str = "decimal(5,2)"
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero; null if ``total`` is 0."""
    return F.try_divide(to_money(part) * 100, to_money(total)).cast(result_type)


def growth_percent(value: Column | str, previous: Column | str) -> Column:
    """Return the percent change from ``previous`` to one decimal place; null if ``previous`` is null or 0."""
    return percent(to_money(value) - to_money(previous), previous, "decimal(18,1)")
