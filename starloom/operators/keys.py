"""Surrogate keys and uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 8192


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key that must be unique."""


def generate_surrogate_key(id_columns: Sequence[str], last_key: int) -> Column:
    """Return an expression that assigns each row a unique key greater than ``last_key``.

    Rows are hashed into buckets by ``id_columns``, and each bucket generates keys from its own offset in
    steps of ``KEY_BUCKETS``. Buckets need no coordination, keys are deterministic across task retries,
    and since buckets fill evenly a large load leaves few gaps.
    """
    bucket = F.pmod(F.xxhash64(*id_columns), F.lit(KEY_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*id_columns))
        .cast("bigint")
    )
    return (row_number - 1) * KEY_BUCKETS + bucket + (last_key + 1)


def require_unique(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise ``DuplicateKeyError`` with an example key if ``df`` has duplicates on ``keys``."""
    duplicates_df = df.groupBy(*keys).count().filter("count > 1")
    summary = duplicates_df.agg(
        F.count("*").alias("keys"), F.min(F.struct(*keys)).alias("example")
    ).first()
    if summary["keys"]:
        raise DuplicateKeyError(
            f"{table}: {summary['keys']} repeated key(s), such as {summary['example'].asDict()}"
        )
