"""Revenue reports. Revenue is the sum of sale prices, excluding freight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.conform.dimensions import UNKNOWN_CITY, UNKNOWN_ID
from starloom.conform.payments import payment_label
from starloom.conform.star import Star
from starloom.functions.dates import month_index, month_from_index
from starloom.functions.logic import map_code
from starloom.functions.money import (
    growth_percent,
    to_money,
    divide_money,
    money_sum,
    percent,
)
from starloom.operators.columns import alias_columns
from starloom.operators.picks import top_ranked_with_total, top_ranked
from starloom.operators.series import fill_gaps

COMPARED_YEARS = (2017, 2018)
MAIN_PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")


def _totals(order_revenue: DataFrame, *keys: str) -> DataFrame:
    return order_revenue.groupBy(*keys).agg(
        *alias_columns(order_count=F.count("*"), revenue=money_sum("revenue"))
    )


def monthly_totals(order_revenue: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate order count and revenue by ``keys`` and ``month_start``."""
    return _totals(order_revenue, *keys, "order_month").withColumnRenamed(
        "order_month", "month_start"
    )


def _trend(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    indexed = totals.withColumn("month", month_index("month_start"))
    filled = fill_gaps(indexed, keys, "month", ["order_count", "revenue"])
    previous_revenue = F.lag("revenue").over(Window.partitionBy(*keys).orderBy("month"))
    ytd_window = Window.partitionBy(*keys, F.expr("month div 12")).orderBy("month")
    return filled.withColumn("prev_month_revenue", previous_revenue).select(
        *keys,
        month_from_index("month").alias("month_start"),
        "order_count",
        "revenue",
        "prev_month_revenue",
        *alias_columns(
            mom_growth_pct=growth_percent("revenue", "prev_month_revenue"),
            ytd_revenue=to_money(F.sum("revenue").over(ytd_window)),
        ),
    )


def monthly_trend(order_revenue: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return totals, growth and year-to-date revenue per ``keys`` for every month from the first sale to the last."""
    return _trend(monthly_totals(order_revenue, keys), keys)


def monthly_revenue(star: Star) -> DataFrame:
    """Return monthly revenue with month-over-month growth and year-to-date totals, including months without sales."""
    return monthly_report(monthly_totals(star.order_revenue("order_month")))


def monthly_report(totals: DataFrame) -> DataFrame:
    """Build the ``monthly_revenue`` report from the ``monthly_totals`` of the months with sales."""
    return _trend(totals).select(
        "month_start",
        *alias_columns(
            year_num=F.year("month_start"), month_num=F.month("month_start")
        ),
        "order_count",
        "revenue",
        divide_money("revenue", "order_count").alias("avg_order_value"),
        "prev_month_revenue",
        "mom_growth_pct",
        "ytd_revenue",
    )


def revenue_state_category(star: Star) -> DataFrame:
    """Return revenue by customer state and category, with state subtotals and a grand total. Null states stay null.

    A distinct count under a rollup would shuffle every order once per level. Instead, count one line per order
    and one per (order, category), then roll up only the pre-aggregated rows.
    """
    previous_category = F.lag("category").over(
        Window.partitionBy("order_id").orderBy("category")
    )
    counts = {
        "in_category": F.expr("count_if(previous IS DISTINCT FROM category)"),
        "in_state": F.count_if(F.isnull("previous")),
    }
    return (
        star.sales("order_id", "customer_state", "category", "price")
        .withColumn("previous", previous_category)
        .groupBy("customer_state", "category")
        .agg(*alias_columns(**counts, revenue=F.sum("price")))
        .rollup("customer_state", "category")
        .agg(
            *alias_columns(
                level=F.grouping_id(),
                **{name: F.sum(name) for name in counts},
                revenue=money_sum("revenue"),
            )
        )
        .selectExpr(
            "if(level = 3, 'ALL STATES', customer_state) AS customer_state",
            "if(level > 0, 'ALL CATEGORIES', category) AS category",
            "int(level) AS grouping_level",
            "if(level > 0, in_state, in_category) AS order_count",
            "revenue",
        )
    )


def revenue_grouping_sets(star: Star) -> DataFrame:
    """Return revenue by year, by payment type and in total. Payment codes that share a label are grouped together."""
    # Each order has one month and one payment type, so the pre-aggregated order counts are additive.
    totals = _totals(
        star.order_revenue("order_month", "payment_type"), "order_month", "payment_type"
    )
    keys = {
        "year_num": F.year("order_month"),
        "payment_type": payment_label("payment_type"),
    }
    breakdown = map_code(F.grouping_id(), {1: "YEAR", 2: "PAYMENT TYPE", 3: "TOTAL"})
    return (
        totals.withColumns(keys)
        .groupingSets([["year_num"], ["payment_type"], []], *keys)
        .agg(
            *alias_columns(
                breakdown=breakdown,
                order_count=F.sum("order_count"),
                revenue=money_sum("revenue"),
            )
        )
        .select("breakdown", *keys, "order_count", "revenue")
    )


def payment_mix_monthly(star: Star) -> DataFrame:
    """Return monthly revenue by each order's primary payment type, with credit card and boleto shares."""
    filters = {code: F.col("payment_type") == code for code in MAIN_PAYMENT_TYPES}
    filters["other"] = ~F.col("payment_type").isin(*MAIN_PAYMENT_TYPES)
    aggs = {
        f"{code}_revenue": money_sum(F.when(condition, F.col("revenue")))
        for code, condition in filters.items()
    }
    sales = star.sales("order_month", "payment_type", "price")
    by_type = sales.groupBy("order_month", "payment_type").agg(
        F.sum("price").alias("revenue")
    )
    by_month = by_type.groupBy(*alias_columns(month_start="order_month")).agg(
        *alias_columns(**aggs, total_revenue=money_sum("revenue"))
    )
    return by_month.withColumns(
        {
            f"{code}_share_pct": percent(
                f"{code}_revenue", "total_revenue", "decimal(4,1)"
            )
            for code in ("credit_card", "boleto")
        }
    )


def top_categories_by_state(star: Star, places: int = 3) -> DataFrame:
    """Return the top categories by revenue in each customer state. Ties share a rank."""
    totals = _totals(
        star.order_revenue("customer_state", "category"), "customer_state", "category"
    )
    top_categories = top_ranked(
        totals, ["customer_state"], [F.desc("revenue")], places, "category_rank"
    )
    return top_categories.select(
        "customer_state", "category_rank", "category", "revenue", "order_count"
    )


def seller_rank_in_state(star: Star, places: int = 10) -> DataFrame:
    """Return the top sellers by revenue in each seller state, with their share of the state's total revenue."""
    seller_columns = ["listed_seller_id", "seller_state", "seller_city"]
    totals = _totals(star.order_revenue(*seller_columns), *seller_columns)
    return top_ranked_with_total(
        totals, ["seller_state"], "revenue", "listed_seller_id", places
    ).select(
        "seller_state",
        *alias_columns(
            seller_rank="rank",
            seller_id=F.coalesce("listed_seller_id", F.lit(UNKNOWN_ID)),
            seller_city=F.when(F.isnull("listed_seller_id"), UNKNOWN_CITY).otherwise(
                F.col("seller_city")
            ),
            revenue="revenue",
            order_count="order_count",
            state_revenue_share_pct=percent("revenue", "total"),
        ),
    )


def category_quarter_pivot(
    star: Star, years: Sequence[int] = COMPARED_YEARS
) -> DataFrame:
    """Return revenue per category with one column per quarter. Quarters without sales are null, not 0."""
    sales = star.sales("category", "order_month", "price").filter(
        F.year("order_month").isin(*years)
    )
    quarter_key = F.expr("year(order_month) * 10 + quarter(order_month)")
    aliases = {
        year * 10 + quarter: f"rev_{year}_q{quarter}"
        for year in years
        for quarter in (1, 2, 3, 4)
    }
    pivoted = (
        sales.withColumn("quarter", quarter_key)
        .groupBy("category")
        .pivot("quarter", list(aliases))
        .sum("price")
    )
    return pivoted.select(
        "category", *(to_money(f"`{key}`").alias(name) for key, name in aliases.items())
    )
