"""Fingerprints for comparing two warehouse snapshots without a row-level join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.fact import FACT_KEY
from starloom.conform.star import Star
from starloom.functions.digest import EMPTY_DIGEST, rows_digest
from starloom.functions.money import to_money, money_sum
from starloom.operators.columns import alias_columns
from starloom.sources.store import TableStore


def table_fingerprints(
    store: TableStore, tables: Sequence[str], batch_id: int
) -> DataFrame:
    """Compute each table's row count, price total (if any), rows written by the batch, and digest of all values."""

    def compute_fingerprint(table: str) -> DataFrame:
        df = store.read(table)
        in_batch = (
            F.col("load_batch_id") == batch_id
            if "load_batch_id" in df.columns
            else F.lit(False)
        )
        return df.agg(
            *alias_columns(
                table_name=F.lit(table),
                row_count=F.count("*"),
                price_total=(
                    money_sum("price")
                    if "price" in df.columns
                    else to_money(F.lit(None))
                ),
                rows_written=F.count_if(in_batch),
                digest=rows_digest(df.columns),
            )
        )

    return reduce(DataFrame.unionByName, map(compute_fingerprint, tables))


def month_fingerprints(star: Star) -> DataFrame:
    """Compute each order month's line count, price total, and digest of the values a later extract can change."""
    digest_columns = [*FACT_KEY, "order_status", "delivered_date", "price"]
    return (
        star.lines("order_month", *digest_columns)
        .groupBy(*alias_columns(month_start="order_month"))
        .agg(
            *alias_columns(
                rows=F.count("*"),
                price=money_sum("price"),
                digest=rows_digest(digest_columns),
            )
        )
    )


def changed_months(star_a: Star, star_b: Star) -> DataFrame:
    """Join the monthly fingerprints of two builds and flag the months that differ."""
    left, right = (
        month_fingerprints(star).toDF(
            "month_start", f"rows_{side}", f"price_{side}", f"digest_{side}"
        )
        for side, star in (("a", star_a), ("b", star_b))
    )
    defaults = {"rows": 0, "price": 0, "digest": EMPTY_DIGEST}
    metrics = {
        f"{name}_{side}": F.coalesce(f"{name}_{side}", F.lit(defaults[name]))
        for name in defaults
        for side in "ab"
    }
    joined = left.join(right, "month_start", "full").select(
        "month_start", *alias_columns(**metrics)
    )
    return joined.withColumn("changed", F.col("digest_a") != F.col("digest_b"))
