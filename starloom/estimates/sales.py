"""Approximate distinct buyer counts over any month range, and delivery time quantiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.conform.customers import PERSON_KEY
from starloom.conform.star import Star
from starloom.functions.money import money_sum
from starloom.functions.sketches import distinct_estimate, distinct_sketch
from starloom.functions.text import as_instant
from starloom.operators.columns import with_columns_evaluated_once, alias_columns
from starloom.operators.joins import lookup

SUMMARY_TABLE = "sales_summaries"
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def sales_summaries(star: Star) -> DataFrame:
    """Compute exact revenue and distinct-count sketches of orders and persons per month and category."""
    return (
        star.order_revenue("order_month", "category", PERSON_KEY)
        .groupBy(*alias_columns(month_start="order_month"), "category")
        .agg(
            *alias_columns(
                revenue=money_sum("revenue"),
                orders=distinct_sketch("order_id"),
                persons=distinct_sketch(PERSON_KEY),
            )
        )
    )


def _build_summary_aggregates() -> list[Column]:
    return alias_columns(
        revenue=money_sum("revenue"),
        order_estimate=distinct_estimate("orders"),
        person_estimate=distinct_estimate("persons"),
    )


def build_summary_cube(summaries: DataFrame) -> DataFrame:
    """Cube revenue and estimated order and person counts by month and category, without rescanning sales."""
    level = F.grouping_id().cast("int").alias("grouping_level")
    return summaries.cube("month_start", "category").agg(
        level, *_build_summary_aggregates()
    )


def summarize_month_range(
    summaries: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Return total revenue and estimated order and person counts over an inclusive month range."""
    return summaries.filter(F.col("month_start").between(start_month, end_month)).agg(
        *_build_summary_aggregates()
    )


def estimate_delivery_quantiles(
    orders: DataFrame, customers: DataFrame, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Estimate quantiles of purchase-to-delivery time, in seconds, by the order's customer state and year."""
    delivered_orders = with_columns_evaluated_once(
        orders.filter("order_status = 'delivered'"),
        bought=F.unix_seconds(as_instant("order_purchase_timestamp")),
        arrived=F.unix_seconds(as_instant("order_delivered_customer_date")),
    )
    date_columns = {
        f"{name}_on": F.expr(f"date_from_unix_date(int({name} div 86400))")
        for name in ("bought", "arrived")
    }
    delivery_times = (
        delivered_orders.withColumns(date_columns)
        .filter(
            calendar.holds("bought_on")
            & calendar.holds("arrived_on")
            & F.expr("arrived >= bought")
        )
        .selectExpr(
            "customer_id",
            "year(bought_on) AS order_year",
            "arrived - bought AS seconds",
        )
    )
    quantiles = F.percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup(
            delivery_times,
            customers.select("customer_id", "customer_state"),
            "customer_id",
        )
        .groupBy("customer_state", "order_year")
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                **{name: quantiles[index] for index, name in enumerate(QUANTILES)},
            )
        )
    )
