"""Seller performance analytics. Sellers not yet in the seller dimension are reported under their own id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.lines import came_late, was_delivered
from starloom.conform.star import ExtractStar, Star
from starloom.functions.money import percent
from starloom.functions.text import as_instant
from starloom.operators.columns import alias_columns
from starloom.operators.ordered import OrderedRows
from starloom.reports.revenue import monthly_trend


def seller_trends(star: Star) -> DataFrame:
    """Compute monthly revenue, growth, year-to-date total and rank per seller, including months with no sales."""
    sales = star.order_revenue("seller_id", "order_month").filter(
        "seller_id IS NOT NULL"
    )
    monthly_revenue = (
        monthly_trend(sales, ["seller_id"])
        .drop("prev_month_revenue")
        .withColumn("deficit", -F.col("revenue"))
    )
    ranked = OrderedRows(
        monthly_revenue, ["month_start"], ["deficit", "seller_id"]
    ).ranked()
    return ranked.withColumn("month_rank", F.col("rank").cast("int")).drop(
        "deficit", "rank"
    )


def build_delivery_scorecard(star: ExtractStar) -> DataFrame:
    """Compute delivered orders, late deliveries, late carrier handovers and median delivery days per seller."""
    order_columns = [
        "order_id",
        "order_date",
        "delivered_date",
        "estimated_date",
        "order_delivered_carrier_date",
    ]
    shipments = (
        star.lines(*order_columns, "order_status", "seller_id", "shipping_limit_date")
        .filter(was_delivered() & F.isnotnull("seller_id"))
        .groupBy(*order_columns, "seller_id")
        .agg(F.min(as_instant("shipping_limit_date")).alias("shipping_limit"))
    )
    is_late_handover = as_instant("order_delivered_carrier_date") > F.col(
        "shipping_limit"
    )
    # Compute the exact median from a histogram, whose size is bounded by the calendar range, not by order volume.
    histogram = shipments.groupBy(
        "seller_id", F.datediff("delivered_date", "order_date").alias("days")
    ).agg(
        *alias_columns(
            orders=F.count("*"),
            late=F.count_if(came_late()),
            left_late=F.count_if(is_late_handover),
        )
    )
    return histogram.groupBy("seller_id").agg(
        *alias_columns(
            delivered_orders=F.sum("orders"),
            late_orders=F.sum("late"),
            late_pct=percent(F.sum("late"), F.sum("orders")),
            late_handovers=F.sum("left_late"),
            median_days=F.percentile("days", 0.5, F.col("orders")),
        )
    )
