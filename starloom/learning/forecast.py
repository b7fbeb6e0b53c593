"""Top-down forecast of weekly revenue per category.

A single category's weekly revenue is too noisy to show a trend. Total weekly revenue is forecast
instead, then allocated to the categories by their recent share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.star import Star
from starloom.functions.money import money_sum
from starloom.sources.scratch import materialize

FIRST_WEEK = date(2019, 4, 1)
WEEKS_AHEAD = 12
WEEKS_PER_YEAR = 52
SHARE_HALF_LIFE_WEEKS = 26
# A week is a seasonal peak or trough if its relative deviation from the local median exceeded this in every prior year.
SEASONAL_DEVIATION_THRESHOLD = 0.25
SURROUNDING_WEEKS = 6


def _extrapolate_trend(history: np.ndarray, horizon: int) -> np.ndarray:
    """Extrapolate a linear trend through the medians of the last year's two halves, which are robust to peaks."""
    last_year = history[-WEEKS_PER_YEAR:]
    if len(last_year) < 2 * SURROUNDING_WEEKS:
        return np.full(horizon, last_year.mean())
    first_half_median, second_half_median = map(np.median, np.array_split(last_year, 2))
    slope = (second_half_median - first_half_median) / (len(last_year) / 2)
    return np.maximum(
        second_half_median + slope * (len(last_year) / 4 + 0.5 + np.arange(horizon)), 0
    )


def _estimate_seasonal_factor(history: np.ndarray, week: int) -> float:
    ratios = []
    for past_week in range(
        len(history) + week % WEEKS_PER_YEAR - WEEKS_PER_YEAR,
        SURROUNDING_WEEKS - 1,
        -WEEKS_PER_YEAR,
    ):
        if baseline := np.median(
            history[past_week - SURROUNDING_WEEKS : past_week + SURROUNDING_WEEKS + 1]
        ):
            ratios.append(history[past_week] / baseline)
    is_seasonal = len(ratios) >= 2 and (
        min(ratios) > 1 + SEASONAL_DEVIATION_THRESHOLD
        or max(ratios) < 1 - SEASONAL_DEVIATION_THRESHOLD
    )
    return float(np.mean(ratios)) if is_seasonal else 1.0


def forecast_weekly_series(history: np.ndarray, horizon: int) -> list[float]:
    """Forecast the next ``horizon`` values of a weekly series as its trend times a yearly seasonal factor."""
    return [
        float(level) * _estimate_seasonal_factor(history, week)
        for week, level in enumerate(_extrapolate_trend(history, horizon))
    ]


def forecast_category_sales(
    star: Star, first_week: date = FIRST_WEEK, horizon: int = WEEKS_AHEAD
) -> DataFrame:
    """Forecast category revenue for ``horizon`` weeks from ``first_week`` using earlier sales, alongside actuals."""
    week_offset = F.floor(F.datediff("order_date", F.lit(first_week)) / 7).cast("int")
    sales_df = (
        star.sales("category", "order_date", "price")
        .withColumn("week", week_offset)
        .filter(F.col("week") < horizon)
    )
    weekly_df = materialize(
        sales_df.groupBy("category", "week").agg(
            money_sum("price").alias("actual_revenue")
        )
    ).rows
    history_df = weekly_df.filter("week < 0")

    revenue_by_week = dict(history_df.groupBy("week").sum("actual_revenue").collect())
    past_weeks = np.arange(min(revenue_by_week, default=-1), 0)
    weekly_totals = np.array(
        [float(revenue_by_week.get(week, 0)) for week in past_weeks]
    )
    weighted_total = (
        float(weekly_totals @ 2 ** (past_weeks / SHARE_HALF_LIFE_WEEKS)) or 1.0
    )
    share = (
        F.expr(f"sum(actual_revenue * pow(2, week / {SHARE_HALF_LIFE_WEEKS}))")
        / weighted_total
    )

    total_forecast = F.posexplode(
        F.lit(forecast_weekly_series(weekly_totals, horizon))
    ).alias("week", "market")
    forecasts_df = (
        history_df.groupBy("category")
        .agg(share.alias("share"))
        .select("*", total_forecast)
    )
    return forecasts_df.join(weekly_df, ["category", "week"], "left").select(
        "category",
        F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
        F.coalesce("actual_revenue", F.lit(0)).alias("actual_revenue"),
        F.expr("share * market AS forecast_revenue"),
    )
