"""Predict delivery time and late-delivery probability from features available at purchase time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.conform.lines import came_late, parse_order_dates
from starloom.functions.text import as_number
from starloom.learning.regression import (
    FeatureSpec,
    predict_probabilities,
    predict_values,
)
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.picks import first_row
from starloom.sources.extract import Extract

SCORING_START_DATE = date(2019, 1, 1)
BULKY_GRAMS = 20_000

# Delays are multiplicative, so both models use log-transformed delivery days.
_FEATURES = FeatureSpec(
    identity="order_id",
    numbers=["log_promised_days", "within_state", "bulkiness"],
    groups=["seller_id", "customer_state", "route", "season"],
    signal="log_days",
    prior_weight=5,
)


def _get_delivered_orders(extract: Extract, calendar: Calendar) -> DataFrame:
    """Return delivered orders with the customer's state and the seller and product of the first line item."""
    delivered_df = parse_order_dates(
        extract.orders.filter("order_status = 'delivered'")
    )
    orders_df = delivered_df.filter(
        calendar.holds("order_date") & calendar.holds("delivered_date")
    )
    orders_df = lookup(orders_df, extract.customers, "customer_id")
    first_items_df = first_row(
        extract.order_items,
        ["order_id"],
        ["order_item_id"],
        ["seller_id", "product_id"],
    )
    orders_df = orders_df.join(first_items_df, "order_id", "left")
    orders_df = lookup(
        lookup(orders_df, extract.sellers, "seller_id"), extract.products, "product_id"
    )
    return orders_df.withColumns(
        {
            "actual_days": F.datediff("delivered_date", "order_date"),
            "is_late": came_late(),
        }
    )


def _build_examples(
    deliveries_df: DataFrame, label: Column, scoring_start: date
) -> DataFrame:
    return deliveries_df.withColumn(
        "log_days", F.expr("log1p(greatest(actual_days, 0))")
    ).select(
        "order_id",
        "actual_days",
        "is_late",
        "log_days",
        "seller_id",
        "customer_state",
        *alias_columns(
            label=F.when(F.col("order_date") < scoring_start, label),
            route=F.struct("seller_state", "customer_state"),
            season=F.month("order_date"),
            log_promised_days=F.expr(
                "if(datediff(estimated_date, order_date) BETWEEN 0 AND 365,"
                " log1p(datediff(estimated_date, order_date)), NULL)"
            ),
            within_state=F.col("seller_state") == F.col("customer_state"),
            bulkiness=F.tanh(as_number("product_weight_g") / BULKY_GRAMS),
        ),
    )


def late_delivery_chances(
    extract: Extract,
    scoring_start: date = SCORING_START_DATE,
    calendar: Calendar = STANDARD_CALENDAR,
) -> DataFrame:
    """Train on orders before ``scoring_start`` and predict the late-delivery probability for the rest."""
    orders_with_estimate_df = _get_delivered_orders(extract, calendar).filter(
        calendar.holds("estimated_date")
    )
    predictions_df = predict_probabilities(
        _build_examples(orders_with_estimate_df, F.col("is_late"), scoring_start),
        _FEATURES,
    )
    return predictions_df.selectExpr(
        "order_id", "is_late", "prediction AS late_probability"
    )


def delivery_days(
    extract: Extract,
    scoring_start: date = SCORING_START_DATE,
    calendar: Calendar = STANDARD_CALENDAR,
) -> DataFrame:
    """Train on orders before ``scoring_start`` and predict the median days to delivery for the rest."""
    valid_orders_df = _get_delivered_orders(extract, calendar).filter(
        "actual_days >= 0"
    )
    predictions_df = predict_values(
        _build_examples(valid_orders_df, F.col("log_days"), scoring_start), _FEATURES
    )
    days_sql = f"least(greatest(expm1(prediction), 0), {calendar.day_count})"
    return predictions_df.selectExpr(
        "order_id", "actual_days", f"{days_sql} AS predicted_days"
    )
