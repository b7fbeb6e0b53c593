"""Load step for the order fact table. Runs after the sales fact step because it counts the sales fact's lines."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.conform.fact import FACT_TABLE
from starloom.conform.fulfilment import ORDER_FACT_TABLE, build_order_facts
from starloom.operators.changes import scd1_changes
from starloom.operators.joins import prefilter_for_join
from starloom.operators.parallel import run_concurrently
from starloom.plans.dimensions import MemberCounts
from starloom.sources.scratch import materialize
from starloom.sources.store import TableStore, recent_table

logger = logging.getLogger(__name__)


def merge_orders(
    store: TableStore,
    batch_id: int,
    orders: DataFrame,
    calendar: Calendar = STANDARD_CALENDAR,
) -> MemberCounts:
    """Upsert ``orders`` into the order fact table in one commit. Unchanged orders are not rewritten."""
    order_count = orders.count()
    audit_columns = {"load_batch_id": F.lit(batch_id).cast("bigint")}
    # Lines are partially aggregated per order before the shuffle, so an extra shuffle to filter them is not worthwhile.
    facts = build_order_facts(
        orders,
        prefilter_for_join(store.read(FACT_TABLE), orders, "order_id", order_count),
        calendar,
    )
    if ORDER_FACT_TABLE not in store.tables:
        store.commit(
            initial_change := store.prepare(
                ORDER_FACT_TABLE, facts.withColumns(audit_columns)
            )
        )
        return MemberCounts(initial_change.row_count, 0)

    existing = prefilter_for_join(
        store.read(ORDER_FACT_TABLE), orders, "order_id", order_count
    )
    is_new = F.isnull("load_batch_id")
    changed = materialize(
        scd1_changes(existing, facts, "order_id", "load_batch_id"),
        new=F.count_if(is_new),
    )
    counts = MemberCounts(
        changed.metrics["new"], changed.row_count - changed.metrics["new"]
    )
    inserts, updates = (
        changed.rows.filter(condition).withColumns(audit_columns)
        for condition in (is_new, ~is_new)
    )
    writes = []
    if counts.inserted:
        writes.append(partial(store.prepare, ORDER_FACT_TABLE, inserts, append=True))
    if counts.updated:
        writes.append(
            partial(store.prepare_update, ORDER_FACT_TABLE, updates, ["order_id"])
        )
    store.commit(*run_concurrently(store.spark, writes))
    store.tidy(recent_table(ORDER_FACT_TABLE))
    logger.info("%s: %s", ORDER_FACT_TABLE, counts)
    return counts
