"""Dense series from sparse aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_column: str,
    measures: Sequence[str],
    since: Column | None = None,
    through: Column | None = None,
) -> DataFrame:
    """Add a row with zero-filled ``measures`` for each integer period missing from a series.

    ``df`` has one row per key and period, such as a month or a day, so series length is bounded by the
    calendar. Each series runs from its first to its last period unless ``since`` or ``through`` extends
    it. Each row is exploded to fill the gap that follows it, so no date spine or join is needed.
    """
    window = Window.partitionBy(*keys).orderBy(period_column)
    period = F.col(period_column)
    start = (
        period
        if since is None
        else F.when(F.lag(period_column).over(window).isNull(), since).otherwise(period)
    )
    end = F.coalesce(
        F.lead(period_column).over(window) - 1, period if through is None else through
    )
    ranges_df = df.select(
        *keys, period_column, *measures, start.alias("_first"), end.alias("_last")
    )
    return ranges_df.withColumn(
        "_step", F.explode(F.sequence("_first", "_last"))
    ).selectExpr(
        *keys,
        f"_step AS {period_column}",
        *(f"if(_step = {period_column}, {name}, 0) AS {name}" for name in measures),
    )
