"""Projection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each expression or column name to the name of its keyword argument."""
    return [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which repeats pattern matches and casts many times. Columns produced by a
    single-row generator are not inlined, while filters on other columns are still pushed down
    to the scan and whole-stage code generation still applies.
    """
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))
