"""Data drift gate: block an extract whose profile deviates from the baseline of earlier extracts.

An extract's profile consists of a histogram per column over a small, fixed set of buckets, order counts
by day and status, and cardinality and skew metrics for each ID column. A profile has a few thousand rows
regardless of the extract's size, so a baseline is cheap to store.
Each tolerance is a fixed threshold plus a sampling error margin, which grows as the tables shrink.
"""

from __future__ import annotations

import logging
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.functions.text import as_amount, as_day, as_number
from starloom.operators.columns import alias_columns
from starloom.operators.tallies import value_counts
from starloom.quality.gate import GateResult
from starloom.sources.extract import Extract
from starloom.sources.layouts import LAYOUTS, ORDERS, PRODUCTS
from starloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

BASELINE_TABLE = "extract_shape"

CATEGORICAL_COLUMNS = {
    "customer_state",
    "seller_state",
    "order_status",
    "payment_type",
    "product_category_name",
}
AMOUNT_COLUMNS = {"price", "freight_value", "payment_value"}
NUMERIC_COLUMNS = {
    "order_item_id",
    "payment_sequential",
    "payment_installments",
    *PRODUCTS.columns[2:],
}
TIMESTAMP_COLUMNS = {"shipping_limit_date", *ORDERS.columns[3:]}
# These columns change as an order progresses, so a delivery of recent orders is expected to differ from the baseline.
ORDER_PROGRESS_COLUMNS = (
    "order_status",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
# Order lifecycle statuses. All other values share one extra bucket.
STATUSES = (
    "created",
    "approved",
    "processing",
    "invoiced",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
ID_COLUMNS = {
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
}
PER_ORDER_LAYOUTS = ("customers", "order_items", "payments")

CODE_BUCKETS = 256
RECENT_DAYS = 28
STANDARD_ERRORS = 4
MAX_RATE_SHIFT = 0.05
MAX_DISTRIBUTION_SHIFT = 0.15
MAX_ROWS_PER_ORDER_FACTOR = 1.25
MAX_DAILY_ORDERS_FACTOR = 3.0
MAX_DISTINCT_LOSS = 0.5
# Statuses are compared per week of order age up to this limit; all older orders form a single group.
SETTLING_WEEKS = 8

_ORDER_DAY = "order_day"
_DAY_AND_STATUS = "day_and_status"
_STATUS_SLOTS = len(STATUSES) + 1
# The three ID column metrics are stored in sentinel buckets that no real value maps to.
_FILLED, _DISTINCT, _MOST_FREQUENT = _ID_FIGURES = -2001, -2002, -2003
# Sentinel bucket for unparseable values, well below the buckets of negative amounts.
_UNPARSEABLE_BUCKET = -1000
_COLUMN_KEY = ["layout", "column_name"]


def _bucket(name: str) -> Column:
    """Bucket amounts and numbers on a log2 scale, categoricals by hash and other text by length, preserving nulls."""
    if name in AMOUNT_COLUMNS | NUMERIC_COLUMNS:
        bucket = F.floor(
            F.asinh(as_amount(name) if name in AMOUNT_COLUMNS else as_number(name))
            / log(2)
        )
    elif name in TIMESTAMP_COLUMNS:
        bucket = F.when(as_day(name).isNotNull(), 0)
    elif name in CATEGORICAL_COLUMNS:
        return F.expr(f"nvl2({name}, pmod(xxhash64({name}), {CODE_BUCKETS}), NULL)")
    else:
        return F.expr(f"floor(2 * log2(octet_length({name}) + 1))")
    return F.coalesce(bucket, F.expr(f"nvl2({name}, {_UNPARSEABLE_BUCKET}L, NULL)"))


def _id_metrics(extract: Extract) -> DataFrame:
    """Compute the non-null count, distinct count and top value frequency of each ID column."""
    id_columns = {
        name: sorted(ID_COLUMNS & set(layout.columns))
        for name, layout in LAYOUTS.items()
    }
    hashed = {
        layout: extract.table(layout).selectExpr(
            *(f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in names)
        )
        for layout, names in id_columns.items()
        if names
    }
    non_null = "nvl2(value, rows, 0)"
    metrics_sql = f"map({_FILLED}L, sum({non_null}), {_DISTINCT}L, count(value), {_MOST_FREQUENT}L, max({non_null}))"
    return value_counts(hashed, figures=F.expr(metrics_sql)).select(
        "table_name", "column_name", F.explode("figures")
    )


def extract_shape(
    extract: Extract, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Profile the extract, returning a ``rows`` count per ``layout``, ``column_name`` and ``bucket``."""
    tables = {}
    for layout in LAYOUTS:
        df = extract.table(layout)
        buckets = {name: _bucket(name) for name in LAYOUTS[layout].columns}
        if layout == ORDERS.name:
            df = df.withColumn(_ORDER_DAY, as_day("order_purchase_timestamp"))
            buckets[_ORDER_DAY] = F.when(
                calendar.holds(_ORDER_DAY), F.unix_date(_ORDER_DAY).cast("bigint")
            )
            status_index = F.coalesce(
                F.array_position(F.lit(list(STATUSES)), F.col("order_status")), F.lit(0)
            )
            buckets[_DAY_AND_STATUS] = (
                buckets[_ORDER_DAY] * _STATUS_SLOTS + status_index
            )
        tables[layout] = df.select(*alias_columns(**buckets))
    return (
        value_counts(tables)
        .union(_id_metrics(extract))
        .toDF(*_COLUMN_KEY, "bucket", "rows")
    )


def _column_tests(bucket_counts: DataFrame) -> DataFrame:
    """Test each column's null rate, unparseable rate and distribution shift (total variation distance)."""
    column_window = Window.partitionBy(*_COLUMN_KEY)
    shares = (
        bucket_counts.filter(~F.col("column_name").isin(_ORDER_DAY, _DAY_AND_STATUS))
        .withColumns(
            {
                "n": F.sum("usual_rows").over(column_window),
                "m": F.sum("observed_rows").over(column_window),
            }
        )
        .filter("n > 0 AND m > 0")
        .selectExpr(
            *_COLUMN_KEY,
            "bucket",
            "usual_rows / n AS usual",
            "observed_rows / m AS observed",
            "(usual_rows + observed_rows) / (n + m) AS pooled",
            "sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)) AS error",
        )
    )
    is_stable = ~F.col("column_name").isin(*ORDER_PROGRESS_COLUMNS)
    check_nulls = is_stable | (F.col("column_name") == "order_status")
    rates = shares.filter(
        (F.col("bucket") == _UNPARSEABLE_BUCKET) | F.isnull("bucket") & check_nulls
    ).selectExpr(
        *_COLUMN_KEY,
        "nvl2(bucket, 'unreadable_rate', 'null_rate') AS test",
        "usual",
        "observed",
        "abs(observed - usual) AS deviation",
        f"{MAX_RATE_SHIFT} + {STANDARD_ERRORS} * error AS tolerance",
    )
    total_variation = F.expr("sum(abs(observed - usual)) / 2")
    distributions = (
        shares.filter(is_stable)
        .groupBy(*_COLUMN_KEY)
        .agg(
            *alias_columns(
                test=F.lit("distribution"),
                usual=F.lit(0.0),
                observed=total_variation,
                deviation=total_variation,
                tolerance=F.sum("error") + MAX_DISTRIBUTION_SHIFT,
            )
        )
    )
    return rates.unionByName(distributions)


def _volume_test(counts: DataFrame, test_name: str, max_factor: float) -> DataFrame:
    """Compare ``usual_rows / usual_base`` with the observed ratio on a log scale."""
    standard_error = "sqrt(1 / (usual_rows + 1) + 1 / (observed_rows + 1))"
    return counts.filter("usual_rows > 0").selectExpr(
        "layout",
        "string(NULL) AS column_name",
        f"'{test_name}' AS test",
        "usual_rows / greatest(usual_base, 1) AS usual",
        "observed_rows / greatest(observed_base, 1) AS observed",
        "abs(ln((observed + 1e-9) / (usual + 1e-9))) AS deviation",
        f"ln({max_factor}) + {STANDARD_ERRORS} * {standard_error} AS tolerance",
    )


def _rows_per_order_test(bucket_counts: DataFrame) -> DataFrame:
    is_first_column = F.concat_ws(".", *_COLUMN_KEY).isin(
        [f"{name}.{layout.columns[0]}" for name, layout in LAYOUTS.items()]
    )
    table_counts = (
        bucket_counts.filter(is_first_column)
        .groupBy("layout")
        .agg(
            *alias_columns(
                usual_rows=F.sum("usual_rows"), observed_rows=F.sum("observed_rows")
            )
        )
    )
    order_counts = {
        f"{side}_base": F.expr(f"max(if(layout = 'orders', {side}_rows, 0)) OVER ()")
        for side in ("usual", "observed")
    }
    per_order = table_counts.withColumns(order_counts).filter(
        F.col("layout").isin(*PER_ORDER_LAYOUTS) & (F.col("usual_base") > 0)
    )
    return _volume_test(per_order, "rows_per_order", MAX_ROWS_PER_ORDER_FACTOR)


def _add_age(daily_counts: DataFrame) -> DataFrame:
    """Add the age of each ``day`` per profile, relative to the day by which 99% of its orders were placed."""
    for side in ("usual", "observed"):
        reached_p99 = (
            f"sum({side}_rows) OVER (ORDER BY day) >= 0.99 * sum({side}_rows) OVER ()"
        )
        age = "min(if(reached, day, NULL)) OVER () - day"
        daily_counts = daily_counts.withColumn(
            "reached", F.expr(reached_p99)
        ).withColumn(f"{side}_age", F.expr(age))
    return daily_counts


def _orders_per_day_test(bucket_counts: DataFrame) -> DataFrame:
    """Compare average daily order volume over each profile's own last ``RECENT_DAYS`` days."""
    daily_counts = bucket_counts.filter(
        (F.col("column_name") == _ORDER_DAY) & F.isnotnull("bucket")
    ).withColumnRenamed("bucket", "day")
    aggregates = {}
    for side in ("usual", "observed"):
        is_recent = f"{side}_age BETWEEN 0 AND {RECENT_DAYS - 1} AND {side}_rows > 0"
        aggregates[f"{side}_rows"] = F.expr(f"sum(if({is_recent}, {side}_rows, 0))")
        aggregates[f"{side}_base"] = F.expr(f"max(if({is_recent}, {side}_age + 1, 1))")
    recent_totals = (
        _add_age(daily_counts).groupBy("layout").agg(*alias_columns(**aggregates))
    )
    return _volume_test(recent_totals, "orders_per_day", MAX_DAILY_ORDERS_FACTOR)


def _status_by_age_test(bucket_counts: DataFrame) -> DataFrame:
    """Test the status distribution's total variation distance from the baseline, adjusted for order age."""
    daily_counts = bucket_counts.filter(
        (F.col("column_name") == _DAY_AND_STATUS) & F.isnotnull("bucket")
    ).selectExpr(
        "*",
        f"floor(bucket / {_STATUS_SLOTS}) AS day",
        f"pmod(bucket, {_STATUS_SLOTS}) AS status",
    )
    unpivot_sql = "stack(2, usual_age, usual_rows, 0L, observed_age, 0L, observed_rows) AS (age, usual, seen)"
    age_window = f"OVER (PARTITION BY least(greatest(age, 0) div 7, {SETTLING_WEEKS}))"
    per_status = (
        _add_age(daily_counts)
        .selectExpr("layout", "status", unpivot_sql)
        .withColumn(
            "expected",
            F.expr(
                f"try_divide(usual, sum(usual) {age_window}) * sum(seen) {age_window}"
            ),
        )
        .filter("expected IS NOT NULL")
        .groupBy("layout", "status")
        .agg(*(F.sum(name).alias(name) for name in ("usual", "seen", "expected")))
    )
    totals = per_status.groupBy("layout").agg(
        *alias_columns(
            n=F.sum("usual"),
            m=F.sum("seen"),
            moved=F.expr("sum(abs(seen - expected)) / 2"),
        )
    )
    return totals.filter("m > 0").selectExpr(
        "layout",
        "'order_status' AS column_name",
        "'distribution' AS test",
        "0D AS usual",
        "moved / m AS observed",
        "observed AS deviation",
        f"{MAX_DISTRIBUTION_SHIFT} + {STANDARD_ERRORS} * sqrt(1 / n + 1 / m) / 2 AS tolerance",
    )


def _id_tests(metrics: DataFrame) -> DataFrame:
    """Test each ID column for skew toward a single value and for a drop in cardinality.

    Smaller tables have fewer repeated IDs and larger tables have more distinct IDs, so the distinct ratio is
    only compared with the lower bound that the baseline implies for a table of this size.
    """
    aggregates = {
        f"{side}_{name}": F.expr(f"max(if(bucket = {bucket}, {side}_rows, 0))")
        for side in ("usual", "observed")
        for name, bucket in zip(("filled", "distinct", "top"), _ID_FIGURES)
    }
    id_stats = (
        metrics.groupBy(*_COLUMN_KEY)
        .agg(*alias_columns(**aggregates))
        .filter("usual_filled > 0 AND observed_filled > 0")
    )
    error_margin = (
        f"{STANDARD_ERRORS} * sqrt(1 / usual_filled + 1 / observed_filled) / 2"
    )
    tests_sql = f"""stack(2,
        'top_share', usual_top / usual_filled, observed_top / observed_filled, {MAX_RATE_SHIFT}D,
        'distinct_ratio', usual_distinct / greatest(usual_filled, observed_filled), observed_distinct / observed_filled,
            {MAX_DISTINCT_LOSS}D
    ) AS (test, usual, observed, allowed)"""
    deviation = "greatest(if(test = 'top_share', observed - usual, 1 - observed / usual), 0) AS deviation"
    return id_stats.selectExpr("*", tests_sql).selectExpr(
        *_COLUMN_KEY,
        "test",
        "usual",
        "observed",
        deviation,
        f"allowed + {error_margin} AS tolerance",
    )


def drift_tests(baseline: DataFrame, profile: DataFrame) -> DataFrame:
    """Compare ``profile`` with ``baseline``, returning one row per test, flagged ``unusual`` if out of tolerance."""
    combined = baseline.selectExpr(
        *_COLUMN_KEY, "bucket", "rows AS usual_rows", "0 AS observed_rows"
    ).union(profile.selectExpr(*_COLUMN_KEY, "bucket", "0", "rows"))
    sums = alias_columns(
        usual_rows=F.sum("usual_rows"), observed_rows=F.sum("observed_rows")
    )
    bucket_counts = materialize(
        combined.groupBy(*_COLUMN_KEY, "bucket").agg(*sums)
    ).rows
    is_id_metric = F.expr(f"bucket IN {_ID_FIGURES}").eqNullSafe(True)
    histogram_tests = (
        _column_tests,
        _rows_per_order_test,
        _orders_per_day_test,
        _status_by_age_test,
    )
    results = [
        *(test(bucket_counts.filter(~is_id_metric)) for test in histogram_tests),
        _id_tests(bucket_counts.filter(is_id_metric)),
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "unusual", F.expr("deviation > tolerance")
    )


def drift_gate(
    baseline: DataFrame, extract: Extract, calendar: Calendar = STANDARD_CALENDAR
) -> GateResult:
    """Pass an extract only if all of its ``drift_tests`` are within tolerance."""
    failures_agg = F.collect_set(
        F.when(F.col("unusual"), F.concat_ws(" ", *_COLUMN_KEY, "test"))
    )
    results = materialize(
        drift_tests(baseline, extract_shape(extract, calendar)), unusual=failures_agg
    )
    failures = sorted(results.metrics["unusual"])
    reason = (
        f"unusual: {', '.join(failures)}"
        if failures
        else f"all {results.row_count} tests are within tolerance"
    )
    logger.info("drift gate: %s", reason)
    return GateResult(
        not failures,
        reason,
        results.rows.withColumn("verdict", F.lit("hold" if failures else "pass")),
    )
