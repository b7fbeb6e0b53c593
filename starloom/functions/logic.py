"""Comparisons, flags and code lookups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def any_column_differs(left: Iterable[str], right: Iterable[str]) -> Column:
    """Return whether any pair of corresponding columns differs, using null-safe comparison."""
    return F.expr(
        " OR ".join(
            f"{a} IS DISTINCT FROM {b}" for a, b in zip(left, right, strict=True)
        )
    )


def yes_no_flag(condition: Column) -> Column:
    """Convert a condition to a warehouse flag: 'Y' if true, 'N' if false or null."""
    return F.when(condition, "Y").otherwise("N")


def map_code(code: Column | str, mapping: Mapping) -> Column:
    """Look up ``code`` in a small constant mapping, returning null if it is missing."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_col, code)
