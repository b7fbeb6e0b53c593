"""Dashboard metrics derived from the monthly revenue and cohort retention reports.

Ratios are recomputed from totals. Averaging the reports' ratios would weight low- and high-volume months equally.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import divide_money, money_sum, percent
from starloom.operators.columns import alias_columns

FIRST_MONTH = date(2017, 1, 1)
LAST_MONTH = date(2018, 8, 1)
CURVE_MONTHS = 12


def revenue_kpis(
    monthly_revenue: DataFrame, start: date = FIRST_MONTH, end: date = LAST_MONTH
) -> DataFrame:
    """Return a single row of revenue KPIs for the months from ``start`` to ``end``, inclusive."""
    sort_key = F.struct(-F.col("revenue"), "month_start", "revenue", "mom_growth_pct")
    best_month = F.min(F.when(F.col("order_count") > 0, sort_key))
    total_orders = F.coalesce(F.sum("order_count"), F.lit(0))
    yearly_aggs = {
        f"ytd_{year}": money_sum(F.when(F.col("year_num") == year, F.col("revenue")))
        for year in range(start.year, end.year + 1)
    }
    return monthly_revenue.filter(F.col("month_start").between(start, end)).agg(
        *alias_columns(
            revenue=money_sum("revenue"),
            order_count=total_orders,
            avg_order_value=divide_money(F.sum("revenue"), total_orders),
            best_month=best_month["month_start"],
            best_month_revenue=best_month["revenue"],
            best_month_growth_pct=best_month["mom_growth_pct"],
            **yearly_aggs,
        )
    )


def pooled_retention(
    cohort_retention: DataFrame, start: date = FIRST_MONTH, end: date = LAST_MONTH
) -> DataFrame:
    """Return the first-year retention curve pooled across the cohorts from ``start`` to ``end``, inclusive."""
    in_range = F.col("cohort_month").between(start, end) & F.col(
        "months_since_first"
    ).between(1, CURVE_MONTHS)
    total_size = F.sum("cohort_size")
    total_active = F.sum("active_customers")
    return (
        cohort_retention.filter(in_range)
        .groupBy("months_since_first")
        .agg(
            *alias_columns(
                cohort_count=F.count("*"),
                cohort_size=total_size,
                active_customers=total_active,
            )
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )
