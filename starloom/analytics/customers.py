"""Customer value analytics: RFM segmentation and cohort lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY
from starloom.conform.fact import FACT_KEY
from starloom.conform.star import Star
from starloom.functions.dates import month_index, month_from_index
from starloom.functions.money import to_money, divide_money, money_sum
from starloom.operators.columns import alias_columns
from starloom.operators.ordered import quantile_scores
from starloom.operators.picks import first_of
from starloom.operators.series import fill_gaps
from starloom.sources.scratch import materialize

SCORE_LEVELS = 5


def compute_rfm_metrics(star: Star) -> DataFrame:
    """Compute ``recency_days`` (relative to the latest sale overall), ``order_count`` and ``revenue`` per person."""
    per_person = (
        star.order_revenue(PERSON_KEY, "order_date")
        .filter(F.isnotnull(PERSON_KEY))
        .groupBy(PERSON_KEY)
        .agg(
            *alias_columns(
                last_day=F.max("order_date"),
                order_count=F.count("*"),
                revenue=money_sum("revenue"),
            )
        )
    )
    persons = materialize(per_person, latest=F.max("last_day"))
    recency = F.datediff(F.lit(persons.metrics["latest"]), "last_day")
    return persons.rows.select(
        PERSON_KEY, recency.alias("recency_days"), "order_count", "revenue"
    )


def value_segments(star: Star) -> DataFrame:
    """Score each person from 1 to 5 on recency, frequency and monetary value, by the exact fraction ranked lower."""
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": "order_count",
        "value_score": "revenue",
    }
    return quantile_scores(
        compute_rfm_metrics(star), SCORE_LEVELS, **score_inputs
    ).withColumn("segment", F.concat_ws("", *score_inputs))


def lifetime_value(star: Star) -> DataFrame:
    """Compute cumulative revenue per cohort member by month, with cohorts keyed on first-sale month and category."""
    first_sale = first_of(["order_date", *FACT_KEY], ["product_id"])
    # Pre-aggregate so each person's collected list has one entry per month, regardless of purchase volume.
    persons = (
        star.sales(PERSON_KEY, *FACT_KEY, "order_date", "product_id", "price")
        .filter(F.isnotnull(PERSON_KEY))
        .groupBy(PERSON_KEY, month_index("order_date").alias("month"))
        .agg(
            *alias_columns(product_id=first_sale["product_id"], revenue=F.sum("price"))
        )
        .groupBy(PERSON_KEY)
        .agg(
            *alias_columns(
                cohort=F.min("month"),
                product_id=F.min_by("product_id", "month"),
                months=F.collect_list(F.struct("month", "revenue")),
            )
        )
    )
    cohort_keys = ["cohort", "first_category"]
    cohort_months = materialize(
        star.with_category(persons)
        .selectExpr("cohort", "category AS first_category", "inline(months)")
        .groupBy(*cohort_keys, "month")
        .agg(*alias_columns(buyers=F.count("*"), revenue=money_sum("revenue"))),
        latest=F.max("month"),
    )
    filled_months = fill_gaps(
        cohort_months.rows,
        cohort_keys,
        "month",
        ["buyers", "revenue"],
        through=F.lit(cohort_months.metrics["latest"]),
    )
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("month")
    return filled_months.select(
        *alias_columns(
            cohort_month=month_from_index("cohort"),
            first_category="first_category",
            months_since_first=F.expr("month - cohort"),
            cohort_size=F.first("buyers").over(cohort_window),
            revenue="revenue",
            cumulative_revenue=to_money(F.sum("revenue").over(cohort_window)),
        )
    ).withColumn("value_per_person", divide_money("cumulative_revenue", "cohort_size"))
