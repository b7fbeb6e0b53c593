"""Order count reports by purchase, estimated delivery and actual delivery date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.lines import came_late, was_delivered
from starloom.conform.star import Star
from starloom.functions.dates import (
    day_name,
    is_weekend,
    iso_weekday,
    month_start,
    year_month,
)
from starloom.functions.money import money_sum, percent
from starloom.operators.columns import alias_columns
from starloom.reports.revenue import COMPARED_YEARS


def late_delivery_cube(star: Star) -> DataFrame:
    """Return the share of delivered orders that missed the estimated date, by state and year, with all subtotals."""
    orders = star.orders(
        "order_status",
        "customer_state",
        "order_month",
        "delivered_date",
        "estimated_date",
    )
    state_year_counts = (
        orders.filter(was_delivered())
        .groupBy("customer_state", F.year("order_month").alias("year"))
        .agg(*alias_columns(delivered=F.count("*"), late=F.count_if(came_late())))
    )
    cube = state_year_counts.cube("customer_state", "year").agg(
        *alias_columns(
            level=F.grouping_id(),
            delivered_orders=F.sum("delivered"),
            late_orders=F.sum("late"),
        )
    )
    return cube.selectExpr(
        "if(level >= 2, 'ALL STATES', customer_state) AS customer_state",
        "coalesce(string(year), 'ALL YEARS') AS order_year",
        "int(level) AS grouping_level",
        "delivered_orders",
        "late_orders",
    ).withColumn("late_pct", percent("late_orders", "delivered_orders"))


def weekday_orders_pivot(
    star: Star, years: Sequence[int] = COMPARED_YEARS
) -> DataFrame:
    """Return order counts by day of week with one column per year. Missing counts are 0, not null."""
    orders = star.orders("order_month", "order_date").filter(
        F.year("order_month").isin(*years)
    )
    yearly_aggs = {
        f"orders_{year}": F.expr(f"sum(if(year(order_date) = {year}, count, 0))")
        for year in years
    }
    weekday_columns = alias_columns(
        day_of_week_num=iso_weekday("order_date"), day_name=day_name("order_date")
    )
    return (
        orders.groupBy("order_date")
        .count()
        .groupBy(*weekday_columns)
        .agg(*alias_columns(**yearly_aggs))
    )


def role_playing_dates(star: Star) -> DataFrame:
    """Return order counts and revenue by purchase, estimated delivery and actual delivery month."""
    date_roles = {
        "order_month": "order_date",
        "estimated_month": "estimated_date",
        "delivered_month": "delivered_date",
    }
    totals = (
        star.order_revenue(*date_roles.values())
        .groupBy(
            *(
                month_start(date_column).alias(month_column)
                for month_column, date_column in date_roles.items()
            )
        )
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                revenue=money_sum("revenue"),
                weekend_deliveries=F.count_if(is_weekend("delivered_date")),
            )
        )
    )
    return totals.withColumns(
        {month_column: year_month(month_column) for month_column in date_roles}
    )
