"""Streaming jobs. Each processes the available data in a source folder and returns the stored result.

Pass the ``store`` from a previous run to resume from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.conform.customers import PERSON_KEY
from starloom.conform.fact import FACT_KEY, FACT_TABLE
from starloom.sources.extract import Extract
from starloom.sources.scratch import create_empty_df
from starloom.sources.store import TableStore
from starloom.sources.tables import FIRST_LOAD_AT, read_table, stream_table
from starloom.streaming import customers, errors, handovers, orders, sales

_DESTINATION_SCHEMA = (
    "order_id string, order_item_id string, destination string, error_code int, "
    "order_date_key int, price decimal(10,2), product_id string, seller_id string"
)


def stream_customer_delta(
    spark: SparkSession, sf_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Apply the customer feed and return the address history of every person in it."""
    store = store or TableStore.temporary(spark, "stream")
    feed_df = stream_table(spark, sf_dir, "customer_feed")
    customers.subscribe_to_address_changes(
        feed_df, store, Extract.from_parquet(spark, sf_dir), FIRST_LOAD_AT
    ).catch_up()
    return customers.customer_history(store).join(
        customers.read_streamed_persons(store), PERSON_KEY, "left_semi"
    )


def stream_order_upsert(
    spark: SparkSession, sf_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Upsert order updates and return the current state of every order."""
    store = store or TableStore.temporary(spark, "stream")
    updates_df = stream_table(spark, sf_dir, "order_updates")
    orders.stream_order_updates(
        updates_df, store, read_table(spark, sf_dir, "raw_orders")
    ).catch_up()
    order_columns = [
        "order_id",
        "customer_id",
        "order_status",
        "order_delivered_customer_date",
    ]
    return orders.order_state(store).select(
        *order_columns, "last_update_id", "last_extracted_at", "update_count"
    )


def stream_fact_load(
    spark: SparkSession, sf_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Load order lines and return each distinct line with its destination (fact or quarantine)."""
    store = store or TableStore.temporary(spark, "stream")
    items_df = stream_table(spark, sf_dir, "raw_order_items")
    sales.stream_order_lines(
        items_df, store, Extract.from_parquet(spark, sf_dir)
    ).catch_up()
    if FACT_TABLE not in store.tables:
        return create_empty_df(spark, _DESTINATION_SCHEMA)
    quarantined_df = store.read(sales.QUARANTINE_TABLE).selectExpr(
        *FACT_KEY, "'quarantine' AS destination", "error_code"
    )
    fact_df = store.read(FACT_TABLE).selectExpr(
        "order_id",
        "string(order_item_id) AS order_item_id",
        "'fact' AS destination",
        "order_date_key",
        "price",
        "product_id",
        "seller_id",
    )
    return quarantined_df.unionByName(fact_df, allowMissingColumns=True)


def stream_daily_revenue(
    spark: SparkSession, sf_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Aggregate revenue by purchase date and seller state."""
    store = store or TableStore.temporary(spark, "stream")
    items_df = stream_table(spark, sf_dir, "raw_order_items")
    sales.follow_daily_revenue(
        items_df, store, Extract.from_parquet(spark, sf_dir)
    ).catch_up()
    return sales.daily_revenue(store)


def stream_error_bursts(
    spark: SparkSession, sf_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Sessionize the error log into bursts."""
    store = store or TableStore.temporary(spark, "stream")
    errors.subscribe_to_errors(
        stream_table(spark, sf_dir, "etl_error_log"), store
    ).catch_up()
    return errors.error_bursts(store)


def stream_late_handover(
    spark: SparkSession, sf_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Return the order lines handed to the carrier after their shipping limit."""
    store = store or TableStore.temporary(spark, "stream")
    streams = (
        stream_table(spark, sf_dir, table)
        for table in ("raw_orders", "raw_order_items")
    )
    handovers.subscribe_to_handovers(*streams, store).catch_up()
    return handovers.late_handovers(store)
