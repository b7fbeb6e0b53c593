"""Maintain the fact and daily revenue tables from a stream of order lines joined to static tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.dimensions import UNKNOWN_ID
from starloom.conform.fact import FACT_KEY, FACT_TABLE
from starloom.conform.star import ExtractStar
from starloom.functions.money import MONEY_TYPE, money_sum
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.parallel import run_concurrently
from starloom.plans.fact import plan_sales_writes, classify_lines_against, screen_lines
from starloom.sources.extract import Extract
from starloom.sources.store import Change, TableStore
from starloom.streaming.increments import KEY_LOOKUP_MAX_ROWS, MicroBatch, Subscription

QUARANTINE_TABLE = "fact_quarantine"
DAILY_TABLE = "daily_revenue"
COUNTED_TABLE = "counted_sales"

_DAILY_SCHEMA = f"order_date date, seller_state string, line_count bigint, order_count bigint, revenue {MONEY_TYPE}"
_COUNTED_SCHEMA = "order_id string, order_item_id int, seller_state string"
_JOIN_KEYS = {
    "orders": "order_id",
    "payments": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
}


def _build_extract(batch: MicroBatch, static_extract: Extract) -> Extract:
    """Build an extract from the micro-batch's order lines, pruning the static tables by join key."""

    def read_pruned_table(table_name: str) -> DataFrame:
        df = static_extract.table(table_name)
        return (
            batch.narrow(df, _JOIN_KEYS[table_name]) if table_name in _JOIN_KEYS else df
        )

    return Extract(read_pruned_table).with_tables(order_items=batch.rows)


def with_listed_ids(extract: Extract, lines: DataFrame) -> DataFrame:
    """Replace product and seller IDs that are missing from the extract with the unknown member ID."""
    for dimension_df, id_column in (
        (extract.products, "product_id"),
        (extract.sellers, "seller_id"),
    ):
        joined_df = lookup(
            lines,
            dimension_df.selectExpr(id_column, f"{id_column} AS listed"),
            id_column,
        )
        lines = joined_df.withColumn(
            id_column, F.coalesce("listed", F.lit(UNKNOWN_ID))
        ).drop("listed")
    return lines


def stream_order_lines(
    items: DataFrame,
    store: TableStore,
    static_extract: Extract,
    add_keys: Callable[[Extract, DataFrame], DataFrame] = with_listed_ids,
) -> Subscription:
    """Route each distinct order line to the fact or quarantine table using the nightly load's rules.

    Each line's ``load_batch_id`` is the ID of the next load batch. To stream into an already loaded
    warehouse, pass ``partial(with_dimension_keys, store)`` as ``add_keys``.
    """

    def prepare_changes(batch: MicroBatch) -> list[Change]:
        extract = _build_extract(batch, static_extract)
        if batch.row_count <= KEY_LOOKUP_MAX_ROWS and FACT_TABLE in store.tables:
            existing_df = batch.narrow(store.read(FACT_TABLE), "order_id")
            lines = classify_lines_against(
                existing_df, extract, item_count=batch.row_count
            )
        else:
            lines = screen_lines(store, extract, item_count=batch.row_count)
        quarantined_df = batch.narrow(
            store.read(QUARANTINE_TABLE, or_empty=lines.rejects.schema), "order_id"
        )
        new_rejects_df = lines.rejects.join(quarantined_df, FACT_KEY, "left_anti")
        writes = plan_sales_writes(
            store, store.note("last_batch_id", 0) + 1, lines, partial(add_keys, extract)
        )
        writes.append(
            partial(
                store.prepare,
                QUARANTINE_TABLE,
                new_rejects_df,
                append=True,
                sorted_by="order_id",
            )
        )
        return run_concurrently(store.spark, writes)

    return Subscription("fact_lines", items, store, prepare_changes)


def daily_revenue(store: TableStore) -> DataFrame:
    """Return the current line count, order count and revenue by order date and seller state."""
    return store.read(DAILY_TABLE, or_empty=_DAILY_SCHEMA)


def follow_daily_revenue(
    items: DataFrame, store: TableStore, static_extract: Extract
) -> Subscription:
    """Update the daily totals incrementally, counting each sale once and each order once per seller state."""
    group_keys = ["order_date", "seller_state"]

    def prepare_changes(batch: MicroBatch) -> list[Change]:
        sales_df = ExtractStar(_build_extract(batch, static_extract)).sales(
            *FACT_KEY, *group_keys, "price"
        )
        # An order has at most 1,000 sales, which bounds the size of both collected sets.
        seen_df = (
            batch.narrow(
                store.read(COUNTED_TABLE, or_empty=_COUNTED_SCHEMA), "order_id"
            )
            .groupBy("order_id")
            .agg(
                *alias_columns(
                    items=F.collect_set("order_item_id"),
                    states=F.collect_set(F.struct("seller_state")),
                )
            )
        )
        new_sales_df = (
            sales_df.join(seen_df, "order_id", "left")
            .filter("array_contains(items, order_item_id) IS NOT TRUE")
            .selectExpr(
                *sales_df.columns,
                "array_contains(states, struct(seller_state)) IS NOT TRUE AS new_order",
            )
        )
        counted_change = store.prepare(
            COUNTED_TABLE, new_sales_df, append=True, sorted_by="order_id"
        )
        batch_totals_df = (
            store.written_rows(counted_change)
            .groupBy(*group_keys)
            .agg(
                F.count("*"),
                F.expr("count(DISTINCT if(new_order, order_id, NULL))"),
                money_sum("price"),
            )
        )
        totals_df = (
            daily_revenue(store)
            .union(batch_totals_df)
            .groupBy(*group_keys)
            .agg(
                *alias_columns(
                    line_count=F.sum("line_count"),
                    order_count=F.sum("order_count"),
                    revenue=money_sum("revenue"),
                )
            )
        )
        return [counted_change, store.prepare(DAILY_TABLE, totals_df)]

    return Subscription("daily_revenue", items, store, prepare_changes)
