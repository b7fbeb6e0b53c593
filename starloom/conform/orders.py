"""Apply incremental updates to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.picks import last_row
from starloom.sources.layouts import ORDERS

UPDATE_SORT_COLUMNS = ["extracted_at", "update_id"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order by extraction time, breaking ties by the highest update id."""
    return last_row(
        updates, ORDERS.key, UPDATE_SORT_COLUMNS, [*UPDATE_SORT_COLUMNS, *ORDERS.values]
    )


def upsert_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each order into ``orders``."""
    unchanged = orders.join(
        updates.select("order_id").distinct(), "order_id", "left_anti"
    )
    return unchanged.unionByName(get_latest_updates(updates).select(*ORDERS.columns))
