"""Customer addresses and address history.

The source has one customer row per order, so a person (``customer_unique_id``) can appear with
many addresses in one load. The address from their earliest order is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import padded_zip
from starloom.operators.changes import build_versions
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.picks import Order, first_row, nulls_last

PERSON_KEY = "customer_unique_id"
ADDRESS_COLUMNS = ["zip_code_prefix", "city", "state"]


def get_purchase_sort_order() -> Order:
    """Return the sort order for a person's rows: purchase timestamp string (nulls last), then customer id."""
    return [*nulls_last("purchase_text"), "customer_id"]


def with_address(customers: DataFrame) -> DataFrame:
    """Add ``ADDRESS_COLUMNS``, normalized for storage and comparison."""
    zip_code = padded_zip("customer_zip_code_prefix")
    return customers.select(
        "*",
        *alias_columns(
            zip_code_prefix=zip_code, city="customer_city", state="customer_state"
        ),
    )


def with_purchase_text(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every customer row with its address and the minimum ``purchase_text`` of its orders, if any."""
    purchases = orders.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("purchase_text")
    )
    return with_address(customers).join(purchases, "customer_id", "left")


def get_order_addresses(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the customer row, address and ``purchase_text`` for each order with a matching customer."""
    purchases = orders.selectExpr(
        "customer_id", "order_purchase_timestamp AS purchase_text"
    )
    return with_address(lookup(purchases, customers, "customer_id", "inner"))


def get_first_addresses(
    customers: DataFrame, orders: DataFrame, load_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest address per person, or per person and load if ``load_keys`` columns are given.

    Rows read from files have a ``line_id`` and may have null or duplicate ids: nulls sort last, ties go to the later line.
    """
    sort_order = get_purchase_sort_order()
    if "line_id" in customers.columns:
        sort_order = [
            *nulls_last("purchase_text"),
            *nulls_last("customer_id"),
            -F.col("line_id"),
        ]
    return first_row(
        with_purchase_text(customers, orders),
        [PERSON_KEY, *load_keys],
        sort_order,
        ADDRESS_COLUMNS,
    )


def get_feed_rows_after(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the distinct change feed rows that are newer than ``cutoff``."""
    return feed.filter(F.col("feed_at") > F.lit(cutoff)).distinct()


def union_customers_with_feed(
    customers: DataFrame, feed: DataFrame | None, loaded_at: datetime
) -> DataFrame:
    """Union the ``customers`` snapshot with later change feed rows, identifying each load by ``feed_at``."""
    snapshot = customers.withColumn("feed_at", F.lit(loaded_at))
    return (
        snapshot
        if feed is None
        else snapshot.unionByName(get_feed_rows_after(feed, loaded_at))
    )


def build_address_history(
    customers: DataFrame, orders: DataFrame, feed: DataFrame | None, loaded_at: datetime
) -> DataFrame:
    """Build the SCD Type 2 address history from the ``customers`` snapshot and later change files."""
    addresses = get_first_addresses(
        union_customers_with_feed(customers, feed, loaded_at), orders, ["feed_at"]
    )
    return build_versions(
        addresses.withColumnRenamed("feed_at", "effective_from"),
        PERSON_KEY,
        ADDRESS_COLUMNS,
        ["effective_from"],
    )
