"""The order fact table: an accumulating snapshot with one row per order, its milestones and stage durations.

Unlike the sales fact it includes every order, and a later extract overwrites all of an order's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.functions.dates import date_key
from starloom.functions.money import money_sum
from starloom.functions.text import as_day, as_instant
from starloom.operators.columns import with_columns_evaluated_once, alias_columns

ORDER_FACT_TABLE = "fact_orders"

# Maps each milestone's date key to its source timestamp column.
MILESTONES = {
    "order_date_key": "order_purchase_timestamp",
    "approved_date_key": "order_approved_at",
    "carrier_date_key": "order_delivered_carrier_date",
    "delivered_date_key": "order_delivered_customer_date",
    "estimated_delivery_date_key": "order_estimated_delivery_date",
}
# Durations of the stages between the first four milestones.
STAGE_DURATION_COLUMNS = ("approval_seconds", "handover_seconds", "transit_seconds")


def build_order_facts(
    orders: DataFrame, lines: DataFrame, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Build the fact rows for ``orders``, with the line count and total price from the sales fact ``lines``.

    A timestamp that is null, unparseable or outside the calendar yields a null date key and null adjacent durations.
    """
    parsed = with_columns_evaluated_once(
        orders,
        **{f"{field}_day": as_day(field) for field in MILESTONES.values()},
        **{
            f"{field}_second": F.unix_seconds(as_instant(field))
            for field in MILESTONES.values()
        },
    )
    in_calendar = {
        field: calendar.holds(f"{field}_day") for field in MILESTONES.values()
    }
    date_keys = {
        key_col: F.when(in_calendar[field], date_key(f"{field}_day"))
        for key_col, field in MILESTONES.items()
    }
    epoch_seconds = [
        F.when(in_calendar[field], F.col(f"{field}_second"))
        for field in MILESTONES.values()
    ]
    durations = {
        name: end - start
        for name, start, end in zip(
            STAGE_DURATION_COLUMNS, epoch_seconds, epoch_seconds[1:]
        )
    }
    totals = lines.groupBy("order_id").agg(
        *alias_columns(line_count=F.count("*"), price_total=money_sum("price"))
    )
    milestones = parsed.select(
        "order_id", "order_status", *alias_columns(**date_keys, **durations)
    )
    return milestones.join(totals, "order_id", "left").fillna(
        0, ["line_count", "price_total"]
    )
