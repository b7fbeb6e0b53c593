"""Fact load steps. Inserts are appended and updates go to the side table, so a merge writes only changed rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.audit.log import AuditLog, Batch
from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.conform.customers import PERSON_KEY
from starloom.conform.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PAYMENT_TYPE,
    PRODUCT,
    SELLER,
    UNKNOWN_KEY,
)
from starloom.conform.fact import (
    FACT_KEY,
    FACT_PARTITION,
    FACT_STEP,
    FACT_TABLE,
    INSERT,
    KEEP,
    REJECT,
    UPDATE,
    assign_line_actions,
    build_fact_inserts,
    get_rejected_lines,
    build_fact_updates,
    deduplicate_if_skewed,
)
from starloom.conform.payments import get_primary_payment_types
from starloom.operators.columns import alias_columns
from starloom.operators.joins import BROADCAST_KEYS, lookup, prefilter_for_join
from starloom.operators.parallel import run_concurrently
from starloom.operators.tallies import find_heavy_hitters
from starloom.plans.dimensions import current_keys
from starloom.sources.extract import Extract
from starloom.sources.scratch import materialize
from starloom.sources.store import Change, TableStore, recent_table

logger = logging.getLogger(__name__)

# Late-arriving dimensions, whose members may be loaded after their first sale.
_LATE_DIMENSIONS = {"product": PRODUCT, "seller": SELLER}


@dataclass(frozen=True)
class LineCounts:
    """Number of distinct order lines read from an extract, and how many were inserted, updated or rejected."""

    read: int
    inserted: int
    updated: int
    rejected: int


@dataclass(frozen=True)
class ClassifiedLines:
    """Result of comparing an extract with the ``stored`` lines. ``decisions`` excludes unchanged lines."""

    decisions: DataFrame
    counts: LineCounts
    stored: DataFrame | None

    @cached_property
    def rejects(self) -> DataFrame:
        return get_rejected_lines(self.decisions)


def read_lines_for_orders(
    store: TableStore, rows: DataFrame, row_count: int | None
) -> DataFrame:
    """Read the fact table, prefiltered for a join with ``rows`` on ``order_id``. No matching line is dropped.

    For small inputs, the keys are broadcast. Other inputs are first joined to one hash and month per existing
    order, which removes new orders. Month partitions with many matches are then read in full, and the remaining
    months are filtered during the scan.
    """
    fact_df = store.read(FACT_TABLE)
    if row_count is not None and row_count <= BROADCAST_KEYS:
        return prefilter_for_join(fact_df, rows, "order_id", row_count)
    order_hash = F.xxhash64("order_id")
    existing_orders_df = fact_df.select(
        order_hash.alias("_order"), FACT_PARTITION
    ).distinct()
    matched_df = materialize(
        existing_orders_df.join(
            rows.select(order_hash.alias("_order")).distinct(), "_order"
        )
    ).rows
    in_hot_partition = F.col(FACT_PARTITION).isin(
        find_heavy_hitters(matched_df, FACT_PARTITION, BROADCAST_KEYS)[0]
    )
    order_hashes_df = F.broadcast(matched_df.filter(~in_hot_partition).select("_order"))
    filtered_df = fact_df.filter(~in_hot_partition).join(
        order_hashes_df, order_hash == F.col("_order"), "left_semi"
    )
    return fact_df.filter(in_hot_partition).union(filtered_df)


def classify_lines_against(
    existing_df: DataFrame | None,
    extract: Extract,
    calendar: Calendar = STANDARD_CALENDAR,
    item_count: int | None = None,
    order_keys_df: DataFrame | None = None,
) -> ClassifiedLines:
    """Classify the extract's lines against ``existing_df`` once, materializing the inserts, updates and rejects."""
    action = F.col("action")
    materialized = materialize(
        assign_line_actions(
            deduplicate_if_skewed(extract.order_items, item_count),
            extract.orders,
            existing_df,
            calendar,
            order_keys_df,
        ),
        keep=action != KEEP,
        inserted=F.count_if(action == INSERT),
        updated=F.count_if(action == UPDATE),
        rejected=F.count_if(action == REJECT),
    )
    counts = LineCounts(
        *(
            materialized.metrics[name]
            for name in ("row_count", "inserted", "updated", "rejected")
        )
    )
    return ClassifiedLines(materialized.rows, counts, existing_df)


def screen_lines(
    store: TableStore,
    extract: Extract,
    calendar: Calendar = STANDARD_CALENDAR,
    item_count: int | None = None,
    keyed: bool = False,
) -> ClassifiedLines:
    """Classify the extract's lines against the fact table. ``item_count`` is the extract's line count, if known.

    On the initial load every valid line is an insert, and setting ``keyed`` adds the order-level keys in the same pass.
    """
    if FACT_TABLE in store.tables:
        return classify_lines_against(
            read_lines_for_orders(store, extract.order_items, item_count),
            extract,
            calendar,
            item_count,
        )
    return classify_lines_against(
        None,
        extract,
        calendar,
        item_count,
        _order_keys(store, extract) if keyed else None,
    )


def prepare_inserts(store: TableStore, rows: DataFrame) -> Change:
    """Stage new rows to append to the fact table."""
    return store.prepare(
        FACT_TABLE, rows, append=True, partition_by=FACT_PARTITION, sorted_by="order_id"
    )


def plan_sales_writes(
    store: TableStore,
    batch_id: int,
    lines: ClassifiedLines,
    add_keys: Callable[[DataFrame], DataFrame],
) -> list[Callable[[], Change]]:
    """Return callables that stage any inserts and updates, for the caller to run and commit.

    ``add_keys`` is applied only to inserts, so dimension lookups are never repeated for existing lines.
    """
    writes = []
    if lines.counts.inserted or FACT_TABLE not in store.tables:
        writes.append(
            lambda: prepare_inserts(
                store, add_keys(build_fact_inserts(lines.decisions, batch_id))
            )
        )
    if lines.counts.updated:
        updates_df = lines.decisions.filter(F.col("action") == UPDATE)
        rows = build_fact_updates(
            prefilter_for_join(
                lines.stored, updates_df, "order_id", lines.counts.updated
            ),
            updates_df,
            batch_id,
        )
        writes.append(partial(store.prepare_update, FACT_TABLE, rows, FACT_KEY))
    return writes


def merge_sales(
    store: TableStore,
    batch: Batch,
    lines: ClassifiedLines,
    add_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Write inserts and updates to the fact table and rejects to the error log in a single commit."""
    writes = plan_sales_writes(store, batch.batch_id, lines, add_keys)
    if lines.counts.rejected:
        writes.append(
            partial(AuditLog(store).prepare_errors, batch, FACT_STEP, lines.rejects)
        )
    store.commit(*run_concurrently(store.spark, writes))
    store.tidy(recent_table(FACT_TABLE))
    logger.info("%s: %s", FACT_TABLE, lines.counts)


def _order_keys(store: TableStore, extract: Extract) -> DataFrame:
    """Resolve customer and payment type keys at order grain, so the larger line-level data needs only one join."""
    customers_df = lookup(
        extract.customers.select("customer_id", PERSON_KEY),
        current_keys(store, CUSTOMER),
        PERSON_KEY,
    )
    payments_df = get_primary_payment_types(extract.payments).withColumnRenamed(
        "payment_type", PAYMENT_TYPE.natural_key
    )
    payments_df = lookup(
        payments_df, current_keys(store, PAYMENT_TYPE), PAYMENT_TYPE.natural_key
    )
    # order_id is not skewed (at most 1,000 lines per order), and plain joins on it reuse the same partitioning.
    orders_df = lookup(
        extract.orders.select("order_id", "customer_id"),
        customers_df.drop(PERSON_KEY),
        "customer_id",
    )
    return orders_df.drop("customer_id").join(
        payments_df.drop(PAYMENT_TYPE.natural_key), "order_id", "left"
    )


def with_dimension_keys(
    store: TableStore, extract: Extract, lines: DataFrame
) -> DataFrame:
    """Replace natural keys with surrogate keys, using each customer's current version.

    Lines with no matching dimension row get the unknown member. An unmatched product or seller ID is kept
    in an ``unlisted_`` column (null on matched lines) so that the line can be re-keyed later.
    Order-level keys already added by ``screen_lines`` are preserved.
    """
    # Each lookup narrows the rows, so the dimension that is most likely to be broadcast goes first.
    for dimension in (SELLER, PRODUCT):
        natural_key = dimension.natural_key
        unmatched_id = F.when(F.isnull(dimension.surrogate_key), F.col(natural_key))
        lines = lookup(lines, current_keys(store, dimension), natural_key)
        lines = lines.withColumn(f"unlisted_{natural_key}", unmatched_id).drop(
            natural_key
        )
    if CUSTOMER.surrogate_key not in lines.columns:
        lines = lines.join(_order_keys(store, extract), "order_id", "left")
    key_columns = [CUSTOMER.surrogate_key, PAYMENT_TYPE.surrogate_key]
    for dimension in _LATE_DIMENSIONS.values():
        key_columns += [dimension.surrogate_key, f"unlisted_{dimension.natural_key}"]
    keyed_df = lines.select(*lines.drop(*key_columns).columns, *key_columns)
    return keyed_df.fillna(
        UNKNOWN_KEY, [dimension.surrogate_key for dimension in DIMENSIONS]
    )


def rekey_late_members(store: TableStore) -> DataFrame:
    """Re-key lines with an unknown product or seller whose late-arriving member has since been loaded.

    Returns the corrections, one row per line and dimension. The lines are otherwise unchanged.
    """
    fact_df = store.read(FACT_TABLE)
    matched_dfs, new_keys, update_exprs = [], {}, {}
    for name, dimension in _LATE_DIMENSIONS.items():
        unlisted_column = f"unlisted_{dimension.natural_key}"
        unresolved_df = fact_df.dropna(subset=[unlisted_column]).select(
            *FACT_KEY,
            *alias_columns(dimension=F.lit(name), member_id=unlisted_column),
            "price",
        )
        members_df = current_keys(store, dimension).toDF("member_id", "member_key")
        matched_dfs.append(lookup(unresolved_df, members_df, "member_id", "inner"))
        new_keys[name] = F.max(F.when(F.col("dimension") == name, F.col("member_key")))
        update_exprs[dimension.surrogate_key] = F.coalesce(
            name, dimension.surrogate_key
        )
        update_exprs[unlisted_column] = F.when(F.isnull(name), F.col(unlisted_column))
    corrections = materialize(reduce(DataFrame.unionByName, matched_dfs))
    if corrections.row_count:
        candidates_df = read_lines_for_orders(
            store, corrections.rows, corrections.row_count
        )
        affected_df = candidates_df.join(
            corrections.rows.groupBy(*FACT_KEY).agg(*alias_columns(**new_keys)),
            FACT_KEY,
        )
        store.commit(
            store.prepare_update(
                FACT_TABLE, affected_df.withColumns(update_exprs), FACT_KEY
            )
        )
        store.tidy(recent_table(FACT_TABLE))
    logger.info("%s: %d key(s) repaired", FACT_TABLE, corrections.row_count)
    return corrections.rows
