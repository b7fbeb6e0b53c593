"""Parse and validate order lines.

Lines and orders are parsed and validated separately, so that either can be filtered before the join.
Fault codes are numbered by precedence; a line gets the lower of its own code and its order's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.functions.text import as_amount, as_day, as_number
from starloom.operators.columns import with_columns_evaluated_once

UNREADABLE, INCOMPLETE, NEGATIVE, OFF_CALENDAR, SOUND = range(1, 6)
FAULT_NAMES = {
    UNREADABLE: "unreadable",
    INCOMPLETE: "incomplete",
    NEGATIVE: "negative",
    OFF_CALENDAR: "off_calendar",
}

# Limits of the fact table's columns. An order therefore has at most 1,000 valid lines.
MAX_ITEM_NUMBER = 999
MAX_ORDER_ID_LENGTH = 32
MAX_STATUS_LENGTH = 20

ORDER_KEY = "_order"

# Orders with these statuses stay in the fact table but are excluded from revenue.
STATUSES_WITHOUT_REVENUE = ("canceled", "unavailable")

_ITEM_FAULT_SQL = f"""CASE
    WHEN item_number IS NULL OR item_number > {MAX_ITEM_NUMBER} OR length(order_id) > {MAX_ORDER_ID_LENGTH}
      OR price IS NOT NULL AND price_amount IS NULL
      OR freight_value IS NOT NULL AND freight_amount IS NULL THEN {UNREADABLE}
    WHEN price IS NULL OR freight_value IS NULL THEN {INCOMPLETE}
    WHEN price_amount < 0 OR freight_amount < 0 THEN {NEGATIVE}
    ELSE {SOUND}
END"""
_ORDER_UNREADABLE_SQL = f"""length(order_status) > {MAX_STATUS_LENGTH}
    OR order_purchase_timestamp IS NOT NULL AND order_date IS NULL
    OR order_delivered_customer_date IS NOT NULL AND delivered_date IS NULL
    OR order_estimated_delivery_date IS NOT NULL AND estimated_date IS NULL"""


def has_revenue_status() -> Column:
    """Return whether a valid line with this ``order_status`` counts toward revenue."""
    return ~F.col("order_status").isin(*STATUSES_WITHOUT_REVENUE)


def was_delivered() -> Column:
    """Return whether the order has both a delivered status and a delivery date."""
    return F.expr("order_status = 'delivered' AND delivered_date IS NOT NULL")


def came_late() -> Column:
    """Return whether the order was delivered after the estimated date, or null if either date is missing."""
    return F.expr("delivered_date > estimated_date")


def parse_items(items: DataFrame) -> DataFrame:
    """Add ``item_number``, ``price_amount``, ``freight_amount`` and ``item_fault``."""
    parsed = with_columns_evaluated_once(
        items,
        item_number=as_number("order_item_id"),
        price_amount=as_amount("price"),
        freight_amount=as_amount("freight_value"),
    )
    return parsed.withColumn("item_fault", F.expr(_ITEM_FAULT_SQL))


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """Add ``order_date``, ``delivered_date`` and ``estimated_date``, null where missing or unparseable."""
    return with_columns_evaluated_once(
        orders,
        order_date=as_day("order_purchase_timestamp"),
        delivered_date=as_day("order_delivered_customer_date"),
        estimated_date=as_day("order_estimated_delivery_date"),
    )


def parse_orders(
    orders: DataFrame, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Add ``order_fault`` and the three date columns from ``parse_order_dates``."""
    in_calendar = (
        calendar.holds("order_date")
        & calendar.holds("delivered_date")
        & calendar.holds("estimated_date")
    )
    fault_code = (
        F.when(F.expr(_ORDER_UNREADABLE_SQL), UNREADABLE)
        .when(F.expr("order_status IS NULL OR order_date IS NULL"), INCOMPLETE)
        .when(~in_calendar, OFF_CALENDAR)
        .otherwise(SOUND)
    )
    return parse_order_dates(orders).withColumn("order_fault", fault_code)


def get_line_fault() -> Column:
    """Return the fault code of a parsed item joined to its parsed order. A missing order counts as ``INCOMPLETE``."""
    return F.expr(f"least(item_fault, coalesce(order_fault, {INCOMPLETE}))")


def repartition_by_order(items: DataFrame) -> DataFrame:
    """Add ``ORDER_KEY`` and repartition by it, so that lines can be grouped and joined to their orders.

    A line without a valid item number is ``UNREADABLE`` regardless of its order, so it gets its own
    partition key. This limits skew to at most 1,000 distinct lines per order.
    """
    has_valid_item_number = as_number("order_item_id") <= MAX_ITEM_NUMBER
    partition_key = F.when(has_valid_item_number, F.col("order_id")).otherwise(
        F.concat_ws("|", "order_item_id", "order_id")
    )
    return items.withColumn(ORDER_KEY, partition_key).repartition(ORDER_KEY)


def validate_lines(
    items: DataFrame, orders: DataFrame, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Parse the deduplicated ``items``, adding ``fault`` and, where the item number is valid, the order's columns.

    Expects items already partitioned by ``repartition_by_order``, so they are not shuffled again.
    """
    joined = items.join(
        parse_orders(orders, calendar).withColumnRenamed("order_id", ORDER_KEY),
        ORDER_KEY,
        "left",
    )
    return parse_items(joined).withColumn("fault", get_line_fault())
