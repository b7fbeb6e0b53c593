"""Value frequency counts per column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import alias_columns


def value_counts(tables: Mapping[str, DataFrame], **aggregations: Column) -> DataFrame:
    """Count ``rows`` per ``table_name``, ``column_name`` and ``value``.

    If ``aggregations`` are given, they are computed over each column's counts and returned instead.

    All columns must have the same type. Each table is scanned once, and values are pre-aggregated before the
    shuffle, so a dominant value causes no skew. Every column gets a null entry, even if its table is empty.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    stacked_dfs = []
    for table, df in tables.items():
        pairs = [
            f"{index}, {name}"
            for index, (source_table, name) in enumerate(columns, 1)
            if source_table == table
        ]
        stacked_dfs.append(
            df.selectExpr(
                f"stack({len(pairs)}, {', '.join(pairs)}) AS (number, value)",
                "1 AS weight",
            )
        )
    stacked_dfs.append(
        stacked_dfs[0]
        .sparkSession.range(len(columns), numPartitions=1)
        .selectExpr("int(id) + 1", "NULL", "0")
    )
    counts_df = (
        reduce(DataFrame.union, stacked_dfs)
        .groupBy("number", "value")
        .agg(F.sum("weight").alias("rows"))
    )
    if aggregations:
        counts_df = counts_df.groupBy("number").agg(*alias_columns(**aggregations))
    table_name, column_name = (
        F.element_at(F.lit(list(names)), F.col("number")) for names in zip(*columns)
    )
    return counts_df.select(
        *alias_columns(table_name=table_name, column_name=column_name), "*"
    ).drop("number")


def find_heavy_hitters(
    df: DataFrame, column: str, max_remaining_rows: int
) -> tuple[list, int]:
    """Find the smallest set of most frequent values whose removal leaves at most ``max_remaining_rows`` rows.

    Returns the values and the remaining row count. The column must have low cardinality, such as calendar months.
    """
    counts = sorted(df.groupBy(column).count().collect(), key=lambda row: row["count"])
    heavy_hitters = []
    remaining_rows = sum(row["count"] for row in counts)
    while remaining_rows > max_remaining_rows:
        value, count = counts.pop()
        heavy_hitters.append(value)
        remaining_rows -= count
    return heavy_hitters, remaining_rows
