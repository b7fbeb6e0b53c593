"""Column statistics and heavy hitters, each computed in a single scan that shuffles only sketches."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sketches import distinct_estimate, distinct_sketch, merge_bucket
from starloom.operators.columns import alias_columns

HEAVY_HITTER_SHARE = 0.0015


def column_statistics(df: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts, exact min and max as strings, and approximate distinct count."""
    partial_aggs = [F.count("*").alias("rows")]
    final_aggs = []
    for index, name in enumerate(df.columns):
        partial_stats = alias_columns(
            filled=F.count(name),
            least=F.min(name),
            greatest=F.max(name),
            sketch=distinct_sketch(name),
        )
        partial_aggs.append(F.struct(*partial_stats).alias(f"c{index}"))
        final_stats = alias_columns(
            column_name=F.lit(name),
            row_count=F.expr("nvl(sum(rows), 0)"),
            null_count=F.expr(f"nvl(sum(rows - c{index}.filled), 0)"),
            min_value=F.expr(f"string(min(c{index}.least))"),
            max_value=F.expr(f"string(max(c{index}.greatest))"),
            distinct_estimate=distinct_estimate(f"c{index}.sketch"),
        )
        final_aggs.append(F.struct(*final_stats))
    merged = (
        df.groupBy(merge_bucket())
        .agg(*partial_aggs)
        .agg(F.array(*final_aggs).alias("columns"))
    )
    return merged.select(F.inline("columns"))


def find_heavy_hitters(
    df: DataFrame, key_columns: Mapping[str, str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """For each key column, return the values estimated to account for at least ``min_share`` of its non-null rows.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count, regardless of
    row order. The sketch is sized to keep this error below a quarter of ``min_share``.
    """
    num_counters = ceil(14 / min_share)
    keys = (
        df.select(*alias_columns(**key_columns))
        .unpivot([], list(key_columns), "key_type", "key_value")
        .filter("key_value IS NOT NULL")
    )
    return (
        keys.groupBy("key_type", merge_bucket())
        .agg(
            *alias_columns(
                rows=F.count("*"),
                sketch=F.expr(f"approx_top_k_accumulate(key_value, {num_counters})"),
            )
        )
        .groupBy("key_type")
        .agg(
            *alias_columns(
                total_rows=F.sum("rows"),
                sketch=F.expr(f"approx_top_k_combine(sketch, {num_counters})"),
            )
        )
        .selectExpr(
            "key_type",
            f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (key_value, row_estimate)",
            "total_rows",
        )
        .filter(F.col("row_estimate") >= F.col("total_rows") * min_share)
    )
