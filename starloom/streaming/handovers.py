"""Match the order and order line streams to alert on lines that a seller handed to the carrier late.

Either side can arrive arbitrarily late, so a stream-stream join would have to keep every line in
state indefinitely. Instead, a line is buffered only if it arrives before its order, and only the
handover timestamp is stored for each order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import as_instant
from starloom.operators.columns import with_columns_evaluated_once
from starloom.operators.joins import lookup
from starloom.operators.parallel import run_concurrently
from starloom.sources.layouts import ORDER_ITEMS
from starloom.sources.scratch import materialize
from starloom.sources.store import Change, TableStore
from starloom.streaming.increments import MicroBatch, Subscription

ALERT_TABLE = "late_handovers"
HANDOVER_TABLE = "order_handovers"
PENDING_LINES_TABLE = "lines_without_order"

_LINE = [*ORDER_ITEMS.key, "seller_id", "shipping_limit"]
_LINE_SCHEMA = (
    "order_id string, order_item_id string, seller_id string, shipping_limit timestamp"
)


def late_handovers(store: TableStore) -> DataFrame:
    """Return all stored late handover alerts, one per order line."""
    return store.read(
        ALERT_TABLE,
        or_empty=f"{_LINE_SCHEMA}, handed_over timestamp, seconds_late bigint",
    )


def subscribe_to_handovers(
    orders: DataFrame, items: DataFrame, store: TableStore
) -> Subscription:
    """Create a subscription that appends an alert for each line handed to the carrier after its shipping limit."""
    valid_items_df = with_columns_evaluated_once(
        items, shipping_limit=as_instant("shipping_limit_date")
    ).filter("shipping_limit IS NOT NULL")
    handovers_df = orders.select(
        "order_id", as_instant("order_delivered_carrier_date").alias("handed_over")
    )
    # In the combined stream, a null shipping limit identifies an order row.
    combined_df = valid_items_df.select(*_LINE).unionByName(
        handovers_df, allowMissingColumns=True
    )

    def prepare_changes(micro_batch: MicroBatch) -> list[Change]:
        new_orders_df = micro_batch.rows.filter("shipping_limit IS NULL").select(
            *handovers_df.columns
        )
        known_orders_df = micro_batch.narrow(
            store.read(HANDOVER_TABLE, or_empty=handovers_df.schema), "order_id"
        ).union(new_orders_df)
        new_lines_df = micro_batch.rows.filter("shipping_limit IS NOT NULL").select(
            *_LINE
        )
        pending_lines_df = micro_batch.narrow(
            store.read(PENDING_LINES_TABLE, or_empty=_LINE_SCHEMA), "order_id"
        )
        lines_df = new_lines_df.union(pending_lines_df)
        joined_df = lookup(
            lines_df, known_orders_df.withColumn("ordered", F.lit(True)), "order_id"
        )
        late_or_unmatched_df = materialize(
            joined_df.filter(
                "ordered IS NULL OR handed_over > shipping_limit"
            ).distinct()
        ).rows
        alerts_df = (
            late_or_unmatched_df.filter("ordered")
            .join(
                micro_batch.narrow(late_handovers(store), "order_id"),
                ORDER_ITEMS.key,
                "left_anti",
            )
            .select(*_LINE, "handed_over")
            .withColumn(
                "seconds_late",
                F.unix_seconds("handed_over") - F.unix_seconds("shipping_limit"),
            )
        )
        new_pending_df = (
            late_or_unmatched_df.filter("ordered IS NULL")
            .join(pending_lines_df, ORDER_ITEMS.key, "left_anti")
            .select(*_LINE)
        )
        appends = {
            ALERT_TABLE: alerts_df,
            HANDOVER_TABLE: new_orders_df,
            PENDING_LINES_TABLE: new_pending_df,
        }
        write_tasks = [
            partial(store.prepare, *entry, append=True, sorted_by="order_id")
            for entry in appends.items()
        ]
        return run_concurrently(store.spark, write_tasks)

    return Subscription("handovers", combined_df, store, prepare_changes)
