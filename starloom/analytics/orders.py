"""Order analytics: daily backlog and payment allocation to order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.conform.fact import FACT_KEY
from starloom.conform.lines import parse_order_dates, has_revenue_status
from starloom.conform.payments import UNKNOWN_CODE
from starloom.conform.star import Star
from starloom.functions.money import MONEY_TYPE
from starloom.functions.text import as_amount
from starloom.operators.columns import with_columns_evaluated_once, alias_columns
from starloom.operators.joins import lookup
from starloom.operators.series import fill_gaps
from starloom.sources.scratch import materialize

# Backlog deltas for an order's three events: placed, overdue and delivered.
_BACKLOG_DELTAS_SQL = """stack(3,
    placed_on, 1, 1, 0,
    if(overruns, overdue_on, NULL), 0, 0, 1,
    closed_on, 0, -1, if(overruns, -1, 0)
) AS (day, placed, opened, overran)"""


def compute_daily_backlog(
    orders: DataFrame, customers: DataFrame, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Count placed, open (undelivered) and overdue orders per state and day.

    Uses running sums of +1/-1 deltas to avoid exploding each order into one row per open day.
    """
    has_valid_dates = F.expr(
        "order_delivered_customer_date IS NULL OR delivered_date >= order_date"
    )
    order_intervals = (
        parse_order_dates(orders.filter(has_revenue_status()))
        .filter(calendar.holds("order_date") & has_valid_dates)
        .selectExpr(
            "customer_id",
            "unix_date(order_date) AS placed_on",
            "unix_date(delivered_date) AS closed_on",
            "greatest(unix_date(estimated_date) + 1, placed_on) AS overdue_on",
            "estimated_date IS NOT NULL AND nvl(overdue_on < closed_on, true) AS overruns",
        )
    )
    measures = ["placed", "opened", "overran"]
    deltas = materialize(
        lookup(
            order_intervals,
            customers.select("customer_id", "customer_state"),
            "customer_id",
        )
        .selectExpr("customer_state", _BACKLOG_DELTAS_SQL)
        .filter(calendar.holds("date_from_unix_date(day)"))
        .groupBy("customer_state", "day")
        .agg(*(F.sum(name).alias(name) for name in measures)),
        first=F.min("day"),
        last=F.expr("max(if(placed > 0, day, NULL))"),
    )
    first_day = F.lit(deltas.metrics["first"])
    last_day = F.lit(deltas.metrics["last"])
    daily_deltas = fill_gaps(
        deltas.rows.filter(F.col("day") <= last_day),
        ["customer_state"],
        "day",
        measures,
        first_day,
        last_day,
    )
    running_window = Window.partitionBy("customer_state").orderBy("day")
    return daily_deltas.select(
        "customer_state",
        *alias_columns(
            calendar_date=F.date_from_unix_date("day"),
            placed_orders="placed",
            open_orders=F.sum("opened").over(running_window),
            overdue_orders=F.sum("overran").over(running_window),
        ),
    )


def _build_prorated_cents_sql(weight: str) -> str:
    """Build SQL for ``paid * weight / total``, rounded half up using integer division.

    Falls back to slower decimal arithmetic only where longs could overflow.
    """
    long_sql, decimal_sql = (
        f"({two_literal} * paid * ({weight}) + total) div (2 * total)"
        for two_literal in ("2L", "2BD")
    )
    return f"if(greatest(paid, total) < 2000000000, {long_sql}, {decimal_sql})"


def allocate_payments(star: Star, payments: DataFrame) -> DataFrame:
    """Allocate each order's total per payment type to its lines, in proportion to price plus freight.

    Rounds running totals rather than individual shares, so the allocations sum exactly to the amount paid.
    """
    distinct_payments = payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_value"
    ).distinct()
    payment_totals = (
        with_columns_evaluated_once(
            distinct_payments.fillna(UNKNOWN_CODE, "payment_type"),
            amount=as_amount("payment_value"),
        )
        .filter("amount >= 0")
        .groupBy("order_id", "payment_type")
        .agg(F.expr("sum(bigint(amount * 100)) AS paid"))
    )
    # An order has at most 1,000 lines in the fact table. If they all have zero cost, they get equal weights.
    running_window = Window.partitionBy("order_id").orderBy("order_item_id")
    order_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lines = (
        star.lines(*FACT_KEY, "price", "freight_value")
        .selectExpr(*FACT_KEY, "bigint((price + freight_value) * 100) AS cost")
        .withColumn(
            "weight",
            F.when(F.max("cost").over(order_window) == 0, 1).otherwise(F.col("cost")),
        )
        .withColumns(
            {
                "through": F.sum("weight").over(running_window),
                "total": F.sum("weight").over(order_window),
            }
        )
    )
    allocated_cents_sql = f"{_build_prorated_cents_sql('through')} - {_build_prorated_cents_sql('through - weight')}"
    return lines.join(payment_totals, "order_id").selectExpr(
        *FACT_KEY,
        "payment_type",
        f"CAST(({allocated_cents_sql}) * 0.01 AS {MONEY_TYPE}) AS allocated",
    )
