"""Predict whether a new customer will make a repeat purchase, using only their first order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY
from starloom.conform.lines import came_late
from starloom.conform.star import Star
from starloom.learning.regression import FeatureSpec, predict_probabilities
from starloom.operators.columns import alias_columns
from starloom.operators.picks import first_row

REPURCHASE_WINDOW_DAYS = 180
SCORED_FROM = date(2018, 7, 1)
SCORED_THROUGH = date(2018, 12, 31)

_FEATURES = FeatureSpec(
    identity=PERSON_KEY,
    numbers=["came_late", "log_revenue"],
    groups=["category", "payment_type"],
    signal="label",
    prior_weight=30,
)


def _get_first_orders(star: Star) -> DataFrame:
    """Return each customer's first order, with its first line item's category and the ``came_back`` repurchase flag."""
    order_cols = [
        "order_id",
        PERSON_KEY,
        "order_date",
        "delivered_date",
        "estimated_date",
        "payment_type",
    ]
    orders_df = (
        star.sales(*order_cols, "order_item_id", "product_id", "price")
        .filter(F.isnotnull(PERSON_KEY))
        .groupBy(*order_cols)
        .agg(
            *alias_columns(
                product_id=F.min_by("product_id", "order_item_id"),
                revenue=F.sum("price"),
            )
        )
    )
    # Deduplicate to one order per customer per day, so the date range bounds the size of each window partition.
    dedup_keys = [PERSON_KEY, "order_date"]
    daily_orders_df = first_row(
        orders_df,
        dedup_keys,
        ["order_id"],
        [name for name in orders_df.columns if name not in dedup_keys],
    )
    customer_window = Window.partitionBy(PERSON_KEY).orderBy("order_date")
    gap_days = F.datediff(F.lead("order_date").over(customer_window), "order_date")
    window_cols = {
        "came_back": F.coalesce(gap_days <= REPURCHASE_WINDOW_DAYS, F.lit(False)),
        "visit": F.row_number().over(customer_window),
    }
    return star.with_category(
        daily_orders_df.withColumns(window_cols).filter("visit = 1")
    )


def predict_repurchase_probability(
    star: Star, scoring_start: date = SCORED_FROM, scoring_end: date = SCORED_THROUGH
) -> DataFrame:
    """Predict repurchase probability for customers acquired in the scoring period (inclusive), training on earlier ones."""
    examples_df = (
        _get_first_orders(star)
        .filter(F.col("order_date") <= scoring_end)
        .select(
            PERSON_KEY,
            "order_id",
            "came_back",
            *_FEATURES.groups,
            *alias_columns(
                label=F.when(F.col("order_date") < scoring_start, F.col("came_back")),
                came_late=came_late(),
                log_revenue=F.log1p("revenue"),
            ),
        )
    )
    return predict_probabilities(examples_df, _FEATURES).selectExpr(
        PERSON_KEY,
        "order_id AS first_order_id",
        "came_back",
        "prediction AS return_probability",
    )
