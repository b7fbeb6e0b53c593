"""Source-to-target reconciliation of row counts and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.conform.customers import PERSON_KEY
from starloom.conform.lines import (
    FAULT_NAMES,
    has_revenue_status,
    get_line_fault,
    parse_items,
    parse_orders,
)
from starloom.conform.payments import UNKNOWN_CODE
from starloom.conform.star import Star
from starloom.functions.dates import month_start
from starloom.functions.logic import map_code
from starloom.functions.money import to_money, money_sum, percent
from starloom.functions.text import as_amount
from starloom.operators.columns import with_columns_evaluated_once, alias_columns
from starloom.sources.extract import Extract
from starloom.sources.layouts import ORDER_ITEMS, PAYMENTS


def line_outcomes(
    extract: Extract, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Summarize order item rows by purchase month and outcome: sale, excluded, rejected or duplicate."""
    lines = extract.order_items.groupBy(*ORDER_ITEMS.key, "price", "freight_value").agg(
        F.count("*").alias("copies")
    )
    totals = {
        f"{measure}_total": money_sum(F.expr(f"{measure}_amount * rows"))
        for measure in ("price", "freight")
    }
    # Pre-aggregate so that an order of any size contributes only a few rows to the join with its header.
    per_order = (
        parse_items(lines)
        .selectExpr("*", "stack(2, false, 1L, true, copies - 1) AS (is_copy, rows)")
        .filter("rows > 0")
        .groupBy("order_id", "item_fault", "is_copy")
        .agg(*alias_columns(rows=F.sum("rows"), **totals))
    )
    outcome = F.coalesce(
        F.when(F.col("is_copy"), "copy"),
        map_code(get_line_fault(), FAULT_NAMES),
        F.when(has_revenue_status(), "sale").otherwise("excluded"),
    )
    return (
        per_order.join(parse_orders(extract.orders, calendar), "order_id", "left")
        .groupBy(*alias_columns(month_start=month_start("order_date"), outcome=outcome))
        .agg(
            F.sum("rows").alias("row_count"),
            *(money_sum(total).alias(total) for total in totals),
        )
    )


def payment_mismatches(extract: Extract) -> DataFrame:
    """Return orders whose payments do not match their lines' price plus freight, with the mismatch reason."""
    lines = with_columns_evaluated_once(
        extract.order_items.select(
            *ORDER_ITEMS.key, "price", "freight_value"
        ).distinct(),
        goods=as_amount("price"),
        freight=as_amount("freight_value"),
    ).selectExpr(
        "order_id",
        "nvl(goods, 0) + nvl(freight, 0) AS charged",
        "goods IS NULL OR freight IS NULL AS bad",
    )
    payments = with_columns_evaluated_once(
        extract.payments.select(*PAYMENTS.key, "payment_value").distinct(),
        amount=as_amount("payment_value"),
    ).selectExpr("order_id", "nvl(amount, 0) AS paid", "amount IS NULL AS bad")
    mismatch_reason = F.expr(
        """CASE WHEN paid IS NULL THEN 'no_payment' WHEN charged IS NULL THEN 'no_lines' WHEN bad THEN 'bad_amount'
                WHEN paid > charged THEN 'overpaid' WHEN paid < charged THEN 'underpaid' END"""
    )
    mismatches = (
        lines.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *alias_columns(
                charged=to_money(F.sum("charged")),
                paid=to_money(F.sum("paid")),
                bad=F.bool_or("bad"),
            )
        )
        .withColumn("finding", mismatch_reason)
        .filter("finding IS NOT NULL")
    )
    return mismatches.join(extract.orders, "order_id", "left").select(
        "order_id",
        "order_status",
        "finding",
        "charged",
        "paid",
        to_money(F.expr("paid - charged")).alias("difference"),
    )


def unknown_member_shares(star: Star) -> DataFrame:
    """Compute the count and share of fact rows that reference the unknown member, per month and dimension."""
    unknown_flags = {
        "customer": F.isnull(PERSON_KEY),
        "product": F.isnull("listed_product_id"),
        "seller": F.isnull("listed_seller_id"),
        "payment_type": F.col("payment_type") == UNKNOWN_CODE,
    }
    lines = star.lines(
        "order_month",
        "price",
        PERSON_KEY,
        "listed_product_id",
        "listed_seller_id",
        "payment_type",
    )
    totals_by_flags = lines.groupBy(
        *alias_columns(month_start="order_month", **unknown_flags)
    ).agg(*alias_columns(lines=F.count("*"), price=F.sum("price")))
    return (
        totals_by_flags.unpivot(
            ["month_start", "lines", "price"],
            list(unknown_flags),
            "dimension",
            "is_unknown",
        )
        .groupBy("month_start", "dimension")
        .agg(
            *alias_columns(
                line_count=F.sum("lines"),
                unknown_lines=F.expr("sum(if(is_unknown, lines, 0))"),
                unknown_price=money_sum(F.when(F.col("is_unknown"), F.col("price"))),
            )
        )
        .withColumn("unknown_pct", percent("unknown_lines", "line_count"))
    )
