"""Customer reports. A customer is identified by the same natural key across all address versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.conform.customers import ADDRESS_COLUMNS, PERSON_KEY
from starloom.conform.star import Star
from starloom.functions.dates import month_index, month_from_index
from starloom.functions.logic import yes_no_flag
from starloom.functions.money import percent
from starloom.operators.columns import alias_columns
from starloom.operators.ordered import OrderedRows
from starloom.operators.series import fill_gaps

RETENTION_MONTHS = 35


def cohort_retention(star: Star, retention_months: int = RETENTION_MONTHS) -> DataFrame:
    """Return monthly active customers and retention for each first-purchase-month cohort."""
    # Each collected set is bounded by the number of calendar months, regardless of order volume.
    customer_months = (
        star.orders(PERSON_KEY, "order_month")
        .filter(F.isnotnull(PERSON_KEY))
        .groupBy(PERSON_KEY)
        .agg(F.collect_set(month_index("order_month")).alias("months"))
    )
    # After this aggregation there is only one row per (cohort, month).
    cohort_activity = (
        customer_months.select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
        .withColumn("latest", F.max("month").over(Window.partitionBy()))
    )
    filled = fill_gaps(
        cohort_activity,
        ["cohort"],
        "month",
        ["active_customers"],
        through=F.col("latest"),
    )
    return (
        filled.filter(f"month - cohort <= {retention_months}")
        .select(
            *alias_columns(
                cohort_month=month_from_index("cohort"),
                months_since_first=F.expr("month - cohort"),
                cohort_size=F.first("active_customers").over(
                    Window.partitionBy("cohort").orderBy("month")
                ),
                active_customers="active_customers",
            )
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def repeat_purchase_gap(star: Star) -> DataFrame:
    """Return repeat customers' orders with a sequence number and the days since the previous order."""
    orders = star.orders(PERSON_KEY, "order_date").filter(F.isnotnull(PERSON_KEY))
    numbered_orders = OrderedRows(
        orders, [PERSON_KEY], ["order_date", "order_id"]
    ).scan(neighbours=["order_date"])
    return numbered_orders.filter("group_size > 1").selectExpr(
        PERSON_KEY,
        "int(position) AS order_number",
        "int(group_size) AS total_orders",
        "order_id",
        "order_date",
        "previous_order_date",
        "datediff(order_date, previous_order_date) AS days_since_previous",
        "next_order_date",
    )


def address_moves(history: DataFrame) -> DataFrame:
    """Return the previous and new address for each version in ``history`` after a customer's first."""
    previous_address = F.lag(F.struct(*ADDRESS_COLUMNS)).over(
        Window.partitionBy(PERSON_KEY).orderBy("version")
    )
    return (
        history.withColumn("before", previous_address)
        .filter("before IS NOT NULL")
        .select(
            PERSON_KEY,
            "version",
            *alias_columns(
                from_city="before.city",
                from_state="before.state",
                from_zip_prefix="before.zip_code_prefix",
                to_city="city",
                to_state="state",
                to_zip_prefix="zip_code_prefix",
                changed_state=yes_no_flag(F.col("state") != F.col("before.state")),
                recorded_at="effective_from",
                is_current="is_current",
            ),
        )
    )


def customer_moves(star: Star) -> DataFrame:
    """Return customer address changes and when the warehouse recorded them."""
    return address_moves(star.customer_history())
