"""Derive inserts, updates and rejects for the sales fact table, which has one row per order line.

Only an order's status and delivery date can change after the sale. All other columns, notably the
customer version, keep their initially loaded values and are not revalidated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import error_codes
from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.conform.lines import (
    INCOMPLETE,
    NEGATIVE,
    OFF_CALENDAR,
    ORDER_KEY,
    UNREADABLE,
    repartition_by_order,
    validate_lines,
)
from starloom.functions.dates import date_key, month_start
from starloom.functions.logic import any_column_differs, map_code
from starloom.operators.columns import with_columns_evaluated_once, alias_columns
from starloom.sources.scratch import create_empty_df

FACT_TABLE = "fact_sales"
FACT_STEP = "FACT_SALES"
FACT_KEY = ["order_id", "order_item_id"]
FACT_PARTITION = "order_month"
DATE_ROLES = {
    "order_date_key": "order_date",
    "delivered_date_key": "delivered_date",
    "estimated_delivery_date_key": "estimated_date",
}
INSERT = "insert"
UPDATE = "update"
REJECT = "reject"
KEEP = "keep"
# Maximum duplicates of a line for one task to drop. Heavier skew is detected by counting rows in a few hash buckets.
SKEW_THRESHOLD_ROWS = 200_000

_SKEW_SALT_BUCKETS = 64
_LINE_VALUE_COLUMNS = ["product_id", "seller_id", "price", "freight_value"]
_STORED_SCHEMA = "order_id string, order_item_id int, order_status string, delivered_date_key int, order_month date"
_ERROR_CODES_BY_FAULT = {
    INCOMPLETE: error_codes.MISSING_VALUE,
    NEGATIVE: error_codes.NEGATIVE_AMOUNT,
    OFF_CALENDAR: error_codes.OUTSIDE_CALENDAR,
}
_ERROR_MESSAGES = {
    error_codes.UNREADABLE_VALUE: "Value not readable",
    error_codes.MISSING_VALUE: "Order or required value missing",
    error_codes.NEGATIVE_AMOUNT: "Amount below zero",
    error_codes.OUTSIDE_CALENDAR: "Day outside the calendar",
    error_codes.VALUE_ERASED: "Status of a stored line would become null",
    error_codes.CONFLICTING_KEY: "Key delivered with differing values",
}
# Raw values included in the error message when they are not null.
_ERROR_DETAIL_COLUMNS = {
    "item": "order_item_id",
    "price": "price",
    "freight": "freight_value",
    "status": "order_status",
    "purchased": "order_purchase_timestamp",
    "delivered": "order_delivered_customer_date",
    "estimated": "order_estimated_delivery_date",
}


def deduplicate_if_skewed(items: DataFrame, item_count: int | None) -> DataFrame:
    """Deduplicate the items up front if one line has enough duplicates to cause a straggler task."""
    if item_count is not None and item_count <= SKEW_THRESHOLD_ROWS:
        return items
    bucket_counts = items.groupBy(
        F.pmod(F.xxhash64(*FACT_KEY), F.lit(_SKEW_SALT_BUCKETS))
    ).count()
    excess_rows = (
        bucket_counts.agg(F.max("count") - F.sum("count") / _SKEW_SALT_BUCKETS).first()[
            0
        ]
        or 0
    )
    return (
        items.select(*FACT_KEY, *_LINE_VALUE_COLUMNS).distinct()
        if excess_rows > SKEW_THRESHOLD_ROWS
        else items
    )


def _deduplicate_lines(items: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Return one row per incoming key with its stored fact values, flagging keys with conflicting duplicates."""
    incoming = items.select(*FACT_KEY, F.struct(*_LINE_VALUE_COLUMNS).alias("line"))
    stored_cols = alias_columns(
        kept_status="order_status",
        kept_delivered_date_key="delivered_date_key",
        kept_month="order_month",
    )
    # A stored item number has exactly one string representation, so a stored line groups with its incoming rows.
    stored_lines = stored_facts.select(
        "order_id",
        *alias_columns(
            order_item_id=F.expr("string(order_item_id)"), kept=F.struct(*stored_cols)
        ),
    )
    combined = repartition_by_order(
        incoming.unionByName(stored_lines, allowMissingColumns=True)
    )
    line_hash = F.when(F.isnotnull("line"), F.xxhash64("line"))
    per_key = combined.groupBy(ORDER_KEY, *FACT_KEY).agg(
        *alias_columns(
            line=F.min("line"),
            conflicting=F.min(line_hash) != F.max(line_hash),
            kept=F.max("kept"),
        )
    )
    return per_key.filter("line IS NOT NULL").select(
        ORDER_KEY, *FACT_KEY, "line.*", "conflicting", "kept.*"
    )


def assign_line_actions(
    items: DataFrame,
    orders: DataFrame,
    stored_facts: DataFrame | None,
    calendar: Calendar = STANDARD_CALENDAR,
    order_keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row per distinct line with its ``action`` and, for rejected lines, the reason.

    Lines that are not rejected are also joined to ``order_keys`` by order, without another shuffle.
    """
    stored_facts = (
        create_empty_df(items.sparkSession, _STORED_SCHEMA)
        if stored_facts is None
        else stored_facts
    )
    lines = validate_lines(
        _deduplicate_lines(items, stored_facts), orders, calendar
    ).withColumns(
        {
            "was_stored": F.isnotnull("kept_month"),
            **{key_col: date_key(date_col) for key_col, date_col in DATE_ROLES.items()},
        }
    )
    is_new = ~F.col("was_stored")
    is_changed = any_column_differs(
        ["order_status", "delivered_date_key"],
        ["kept_status", "kept_delivered_date_key"],
    )
    error_code = (
        F.when(F.col("conflicting"), error_codes.CONFLICTING_KEY)
        .when(F.col("fault") == UNREADABLE, error_codes.UNREADABLE_VALUE)
        .when(is_new, map_code("fault", _ERROR_CODES_BY_FAULT))
        .when(F.isnull("order_status"), error_codes.VALUE_ERASED)
        .when(
            is_changed & ~calendar.holds("delivered_date"), error_codes.OUTSIDE_CALENDAR
        )
    )
    is_rejected = F.isnotnull("error_code")
    stored_cols = ["was_stored", "kept_status", "kept_delivered_date_key"]
    reject_details = F.struct(
        "order_id", "error_code", *_ERROR_DETAIL_COLUMNS.values(), *stored_cols
    )
    validated = with_columns_evaluated_once(lines, error_code=error_code)
    key_cols = []
    if order_keys is not None:
        key_cols = order_keys.drop("order_id").columns
        matches_order = F.col(ORDER_KEY) == F.col("_keyed")
        validated = validated.join(
            order_keys.withColumnRenamed("order_id", "_keyed"),
            matches_order & ~is_rejected,
            "left",
        )
    return validated.select(
        *alias_columns(
            action=F.when(is_rejected, REJECT)
            .when(is_new, INSERT)
            .when(is_changed, UPDATE)
            .otherwise(KEEP),
            reject=F.when(is_rejected, reject_details),
            order_id="order_id",
            order_item_id="item_number",
        ),
        *DATE_ROLES,
        "product_id",
        "seller_id",
        "order_status",
        *alias_columns(
            price="price_amount",
            freight_value="freight_amount",
            order_month=F.coalesce("kept_month", month_start("order_date")),
        ),
        *key_cols,
    )


def build_fact_inserts(line_actions: DataFrame, batch_id: int) -> DataFrame:
    """Return the fact rows to insert, with product and seller ids not yet resolved to surrogate keys."""
    inserts = line_actions.filter(F.col("action") == INSERT).drop("action", "reject")
    return inserts.withColumn("load_batch_id", F.lit(batch_id).cast("bigint"))


def get_rejected_lines(line_actions: DataFrame) -> DataFrame:
    """Return the rejected lines with their error, raw values and stored fact values."""
    details_sql = ", ".join(
        f"'{label}=' || {name}" for label, name in _ERROR_DETAIL_COLUMNS.items()
    )
    message = F.concat_ws(
        " | ",
        map_code("error_code", _ERROR_MESSAGES),
        F.expr(f"concat_ws(' ', {details_sql})"),
    )
    rejects = line_actions.filter(F.col("action") == REJECT).select("reject.*")
    return rejects.withColumns(
        {"source_key": F.concat_ws("|", *FACT_KEY), "error_message": message}
    )


def build_fact_updates(
    stored_facts: DataFrame, line_actions: DataFrame, batch_id: int
) -> DataFrame:
    """Return the rows of ``stored_facts`` marked for update, with their new values applied."""
    mutable_cols = ["order_status", "delivered_date_key"]
    updates = line_actions.filter(F.col("action") == UPDATE).select(
        *FACT_KEY, *mutable_cols
    )
    updated = (
        stored_facts.drop(*mutable_cols)
        .join(updates, FACT_KEY)
        .withColumn("load_batch_id", F.lit(batch_id).cast("bigint"))
    )
    return updated.select(*stored_facts.columns)
