"""First, last and top-N rows per group, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]
SALT_BUCKETS = 1024


def nulls_last(column: Column | str) -> list[Column | str]:
    """Return sort expressions that order nulls last."""
    return [F.isnull(column), column]


def first_of(order: Order, columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the ``columns`` of the first row by ``order`` as a struct."""
    return F.min_by(F.struct(*columns), F.struct(*order))


def last_of(order: Order, columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the ``columns`` of the last row by ``order`` as a struct."""
    return F.max_by(F.struct(*columns), F.struct(*order))


def first_row(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` of each group's first row. Each task shuffles only one row per group."""
    return (
        df.groupBy(*keys)
        .agg(first_of(order, columns).alias("_row"))
        .select(*keys, "_row.*")
    )


def last_row(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` of each group's last row."""
    return (
        df.groupBy(*keys)
        .agg(last_of(order, columns).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_ranked(
    df: DataFrame, keys: Sequence[str], order: Order, max_rank: int, rank_column: str
) -> DataFrame:
    """Return each group's rows ranked up to ``max_rank``, including ties, with the rank in ``rank_column``.

    The filter directly follows the rank, so Spark applies the limit within each task before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= max_rank)


def top_ranked_with_total(
    df: DataFrame, keys: Sequence[str], measure: str, id_column: str, max_rank: int
) -> DataFrame:
    """Return each group's top rows by ``measure``, up to ``max_rank``, with their ``rank`` and the group ``total``.

    A windowed total would shuffle the whole group to one task. Instead, rows are first ranked in buckets
    salted by ``id_column``, and only each bucket's top rows and partial sum reach the final ranking.
    """
    salted_window = Window.partitionBy(*keys, "_heat").orderBy(F.desc(measure))
    group_window = Window.partitionBy(*keys).orderBy(F.desc(measure))
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    subtotal = F.when(
        F.row_number().over(salted_window) == 1,
        F.sum(measure).over(salted_window.rowsBetween(*frame)),
    )
    return (
        df.withColumn("_heat", F.pmod(F.xxhash64(id_column), F.lit(SALT_BUCKETS)))
        .withColumns({"rank": F.rank().over(salted_window), "total": subtotal})
        .filter(f"rank <= {max_rank}")
        .withColumns(
            {
                "rank": F.rank().over(group_window),
                "total": F.sum("total").over(group_window.rowsBetween(*frame)),
            }
        )
        .filter(f"rank <= {max_rank}")
        .drop("_heat")
    )
