"""Maintain the current state of each order from a stream with late-arriving and duplicate updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import alias_columns
from starloom.operators.parallel import run_concurrently
from starloom.operators.picks import last_of
from starloom.sources.layouts import ORDERS
from starloom.sources.scratch import materialize
from starloom.sources.store import Change, TableStore
from starloom.streaming.increments import MicroBatch, Subscription

STATE_TABLE = "order_state"
APPLIED_TABLE = "applied_updates"

_RECENCY_COLUMNS = ["last_extracted_at", "last_update_id"]


def order_state(store: TableStore) -> DataFrame:
    """Return one row per order with its latest values, the update that set them and its update count."""
    return store.read(STATE_TABLE)


def stream_order_updates(
    updates: DataFrame, store: TableStore, orders: DataFrame
) -> Subscription:
    """Initialize the state table from ``orders`` if it does not exist, then upsert ``updates``.

    A stale update increments the update count but does not overwrite newer values.
    """
    initial_state_exprs = [
        "bigint(NULL) AS last_update_id",
        "timestamp(NULL) AS last_extracted_at",
        "0L AS update_count",
    ]
    if STATE_TABLE not in store.tables:
        store.replace(
            STATE_TABLE,
            orders.selectExpr(*ORDERS.columns, *initial_state_exprs),
            sorted_by="order_id",
        )

    def prepare_changes(batch: MicroBatch) -> list[Change]:
        applied_df = batch.narrow(
            store.read(APPLIED_TABLE, or_empty="update_id bigint"), "update_id"
        )
        new_updates_df = materialize(
            batch.rows.distinct().join(applied_df, "update_id", "left_anti")
        ).rows
        incoming_df = new_updates_df.selectExpr(
            *ORDERS.columns,
            "update_id AS last_update_id",
            "extracted_at AS last_extracted_at",
            "1L AS update_count",
        )
        existing_df = batch.narrow(order_state(store), "order_id")
        merged_df = (
            incoming_df.withColumn("offered", F.lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                *alias_columns(
                    newest=last_of(
                        _RECENCY_COLUMNS, [*ORDERS.values, *_RECENCY_COLUMNS]
                    ),
                    update_count=F.sum("update_count"),
                    offered=F.bool_or("offered"),
                )
            )
            .filter("offered")
            .select("order_id", "newest.*", "update_count")
        )
        return run_concurrently(
            store.spark,
            [
                lambda: store.prepare_update(STATE_TABLE, merged_df, ["order_id"]),
                lambda: store.prepare(
                    APPLIED_TABLE,
                    new_updates_df.select("update_id"),
                    append=True,
                    sorted_by="update_id",
                ),
            ],
        )

    return Subscription("order_updates", updates, store, prepare_changes)
