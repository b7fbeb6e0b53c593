"""Mergeable sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
DISTINCT_PRECISION = 14
MERGE_BUCKETS = 256


def distinct_sketch(value_col: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first to support all types and empty strings."""
    return F.expr(
        f"hll_sketch_agg(if({value_col} IS NULL, NULL, xxhash64({value_col})), {DISTINCT_PRECISION})"
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Merge the sketches in a group and return the estimated distinct count."""
    return F.expr(f"nvl(hll_sketch_estimate(hll_union_agg({sketch_col})), 0)")


def merge_bucket() -> Column:
    """Return a grouping key for two-stage aggregation, so that no single task receives all partial sketches."""
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")
