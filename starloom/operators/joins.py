"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At eight bytes per key, this caps the broadcast in ``prefilter_for_join`` at 16 MB of hashes.
BROADCAST_KEYS = 2_000_000
# Spark pushes longer IN lists down to Parquet only as a min/max range filter.
_MAX_PUSHDOWN_VALUES = 10


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    only_if: Column | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    ``only_if`` is an optional extra join condition. Null keys never match, and ``how`` is left, inner,
    left_semi or left_anti. No join hint is set: Spark broadcasts the table if it is small enough, and
    otherwise splits the skewed partitions.

    Spark's skew join optimization only applies when no other operator relies on the join's two shuffles.
    It is silently skipped when one side was just aggregated by the key, or when the next step groups by it.
    Null-safe equality partitions on expressions that no adjacent step shares, so the optimization stays available.
    """
    key_aliases = {key: f"_matched_{key}" for key in _normalize_join_keys(on)}
    lookup_df = table.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in key_aliases)
    ).withColumnsRenamed(key_aliases)
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df, condition if only_if is None else condition & only_if, how
    ).drop(*key_aliases.values())


def prefilter_for_join(
    table: DataFrame, rows: DataFrame, on: str | Sequence[str], row_count: int | None
) -> DataFrame:
    """Prefilter a large ``table`` before it is shuffled for a join with ``rows``.

    If ``row_count`` is known and small, the key hashes of ``rows`` are broadcast to filter the table during
    the scan. Otherwise the table is returned unfiltered. Rows that can match are never dropped.
    """
    if row_count is None or row_count > BROADCAST_KEYS:
        return table
    key_hash = F.xxhash64(*_normalize_join_keys(on))
    key_hashes_df = F.broadcast(rows.select(key_hash.alias("_wanted")))
    return table.join(key_hashes_df, key_hash == F.col("_wanted"), "left_semi")


def filter_by_keys(table: DataFrame, column: str, keys: Sequence) -> DataFrame:
    """Filter ``table`` to a small set of keys, using predicate pushdown to skip non-matching Parquet pages."""
    predicates = [
        F.col(column).isin(keys[i : i + _MAX_PUSHDOWN_VALUES])
        for i in range(0, len(keys), _MAX_PUSHDOWN_VALUES)
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    # The leading isin rejects a page's non-matching rows with one hash set lookup, short-circuiting the ORs.
    return (
        table.filter(F.col(column).isin(keys) & predicates[0])
        if keys
        else table.limit(0)
    )
