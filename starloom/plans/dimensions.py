"""Dimension load steps. Each step is idempotent and makes a single commit."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.audit.log import Batch
from starloom.conform.calendar import DATE_TABLE, Calendar
from starloom.conform.customers import ADDRESS_COLUMNS, PERSON_KEY, get_first_addresses
from starloom.conform.dimensions import (
    CUSTOMER,
    PAYMENT_TYPE,
    PRODUCT,
    SELLER,
    Dimension,
    payment_type_members,
    product_members,
    seller_members,
    find_unparseable_measures,
)
from starloom.functions.logic import map_code
from starloom.operators.changes import scd2_changes, scd2_initial_versions, scd1_changes
from starloom.operators.joins import prefilter_for_join
from starloom.operators.keys import generate_surrogate_key, require_unique
from starloom.operators.parallel import run_concurrently
from starloom.sources.extract import Extract
from starloom.sources.scratch import materialize
from starloom.sources.store import Change, TableSubset, TableStore, recent_table

logger = logging.getLogger(__name__)

NULLED_MEASURES_TABLE = "etl_nulled_measures"
# Up to this row count, grouping and sorting in a single task is faster than scheduling shuffle stages.
SINGLE_PARTITION_MAX_ROWS = 100_000


@dataclass(frozen=True)
class MemberCounts:
    """Number of rows inserted and updated by a dimension step."""

    inserted: int
    updated: int


def read_members(
    store: TableStore, dimension: Dimension, subset: TableSubset | None = None
) -> DataFrame:
    """Read the dimension's rows, excluding the unknown member. The result is empty before the initial load."""
    return dimension.listed(
        store.read(dimension.table, or_empty=dimension.schema, excerpt=subset)
    )


def current_keys(store: TableStore, dimension: Dimension) -> DataFrame:
    """Return the natural and surrogate keys of the current members, which new sales may reference."""
    return dimension.current(read_members(store, dimension)).select(
        dimension.natural_key, dimension.surrogate_key
    )


def extend_calendar(store: TableStore, calendar: Calendar) -> MemberCounts:
    """Append missing dates to the date dimension. Existing rows are never rewritten."""
    dates_df = calendar.days(store.spark)
    missing_df = dates_df.join(
        store.read(DATE_TABLE, or_empty=dates_df.schema), "date_key", "left_anti"
    )
    change = store.prepare(DATE_TABLE, missing_df.hint("rebalance"), append=True)
    store.commit(change)
    return MemberCounts(change.row_count, 0)


def assign_surrogate_keys(
    store: TableStore, dimension: Dimension, rows: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Generate surrogate keys for rows that lack one, and cast the result to the dimension's schema."""
    new_key = generate_surrogate_key(
        id_columns, store.note(f"last_key:{dimension.table}", 0)
    )
    keyed_df = rows.withColumn(
        dimension.surrogate_key, F.coalesce(dimension.surrogate_key, new_key)
    )
    return keyed_df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in dimension.types.items()
        )
    )


def _prepare_members(
    store: TableStore,
    dimension: Dimension,
    existing_df: DataFrame,
    changed_df: DataFrame,
    id_columns: Sequence[str],
) -> tuple[list[Change], MemberCounts]:
    """Assign surrogate keys to new rows, stage the changes and verify one current row per natural key.

    Inserts are appended and updates go to the side table, so no existing row is rewritten.
    ``existing_df`` must contain at least the current rows of the natural keys that changed.
    """
    table = dimension.table
    key = F.col(dimension.surrogate_key)
    last_key = store.note(f"last_key:{table}", 0)
    keyed_df = assign_surrogate_keys(store, dimension, changed_df, id_columns)
    is_update = key.between(1, last_key)
    if table not in store.tables:
        keyed_df = keyed_df.unionByName(dimension.unknown_member(store.spark))
    change = store.prepare(
        table,
        keyed_df,
        append=True,
        inserted=F.count_if(key > last_key),
        updated=F.count_if(is_update),
        last_key=F.greatest(F.max(key), F.lit(last_key)),
    )
    counts = MemberCounts(change.metrics["inserted"], change.metrics["updated"])
    written_df, changes = store.written_rows(change), [change]
    verify = partial(
        _require_one_current, existing_df, dimension, written_df, change.row_count
    )
    if counts.updated:
        stage_inserts = partial(
            store.prepare, table, written_df.filter(~is_update), append=True
        )
        stage_updates = partial(
            store.prepare_update,
            table,
            written_df.filter(is_update),
            [dimension.surrogate_key],
        )
        _, *changes = run_concurrently(
            store.spark, [verify, stage_inserts, stage_updates]
        )
    elif change.row_count:
        verify()
    logger.info(
        "%s: %d row(s) inserted, %d updated", table, counts.inserted, counts.updated
    )
    return [
        staged.noting({f"last_key:{table}": change.metrics["last_key"]})
        for staged in changes
    ], counts


def _require_one_current(
    existing_df: DataFrame, dimension: Dimension, written: DataFrame, row_count: int
) -> None:
    """Check that upserting ``written`` would leave none of its members with more than one current row."""
    keys_df = dimension.current(existing_df).select(
        dimension.natural_key, dimension.surrogate_key
    )
    candidates_df = prefilter_for_join(
        keys_df, written, dimension.natural_key, row_count
    )
    unchanged_df = candidates_df.join(written, candidates_df.columns, "left_anti")
    current_df = unchanged_df.union(
        dimension.current(written).select(*candidates_df.columns)
    )
    require_unique(current_df, [dimension.natural_key], dimension.table)


def _commit_members(
    store: TableStore, dimension: Dimension, changes: Sequence[Change], **metadata: str
) -> None:
    store.commit(*changes, notes=metadata)
    store.tidy(recent_table(dimension.table))


def _prepare_overwrite(
    store: TableStore, dimension: Dimension, members_df: DataFrame, batch_id: int
) -> tuple[list[Change], MemberCounts]:
    existing_df = read_members(store, dimension)
    changed_df = scd1_changes(
        existing_df, members_df, dimension.natural_key, dimension.surrogate_key
    )
    upserts_df = changed_df.withColumn("load_batch_id", F.lit(batch_id))
    return _prepare_members(
        store, dimension, existing_df, upserts_df, [dimension.natural_key]
    )


def overwrite_members(
    store: TableStore, dimension: Dimension, members_df: DataFrame, batch_id: int
) -> MemberCounts:
    """Upsert members (SCD Type 1), preserving surrogate keys and members missing from the source."""
    changes, counts = _prepare_overwrite(store, dimension, members_df, batch_id)
    _commit_members(store, dimension, changes)
    return counts


def merge_payment_types(
    store: TableStore, batch: Batch, extract: Extract
) -> MemberCounts:
    """Insert new payment type codes."""
    return overwrite_members(
        store, PAYMENT_TYPE, payment_type_members(extract.payments), batch.batch_id
    )


def merge_sellers(store: TableStore, batch: Batch, extract: Extract) -> MemberCounts:
    """Insert new sellers and overwrite changed addresses."""
    return overwrite_members(
        store, SELLER, seller_members(extract.sellers), batch.batch_id
    )


def merge_products(store: TableStore, batch: Batch, extract: Extract) -> MemberCounts:
    """Upsert products. Non-numeric measures are stored as null and recorded in an audit table."""
    members_df = product_members(extract.products, extract.categories)
    nulled_df = find_unparseable_measures(extract.products).withColumn(
        "batch_id", F.lit(batch.batch_id).cast("bigint")
    )
    (changes, counts), audit_change = run_concurrently(
        store.spark,
        [
            lambda: _prepare_overwrite(store, PRODUCT, members_df, batch.batch_id),
            lambda: store.prepare(NULLED_MEASURES_TABLE, nulled_df, append=True),
        ],
    )
    _commit_members(store, PRODUCT, [*changes, audit_change])
    return counts


def customers_loaded_at(store: TableStore) -> datetime:
    """Return the start time of the latest customer batch, or the start of the history if none has been loaded."""
    watermark = store.note("customers_loaded_at")
    return (
        datetime.fromisoformat(watermark)
        if watermark
        else CUSTOMER.unknown["effective_from"]
    )


def _version_customers(
    store: TableStore,
    batches: Sequence[Batch],
    members_df: DataFrame,
    source_df: DataFrame,
) -> MemberCounts:
    if batches[0].started_at < customers_loaded_at(store):
        raise ValueError(
            f"the customer history already reaches beyond {batches[0].started_at}"
        )
    valid_df = source_df.filter(F.isnotnull(PERSON_KEY))
    if CUSTOMER.table in store.tables or len(batches) > 1:
        current_df = CUSTOMER.current(members_df)
        changed_df = scd2_changes(
            current_df, valid_df, PERSON_KEY, CUSTOMER.surrogate_key, ADDRESS_COLUMNS
        )
    else:
        changed_df = scd2_initial_versions(valid_df, CUSTOMER.surrogate_key)
    changes, counts = _prepare_members(
        store, CUSTOMER, members_df, changed_df, [PERSON_KEY, "version"]
    )
    _commit_members(
        store, CUSTOMER, changes, customers_loaded_at=batches[-1].started_at.isoformat()
    )
    return counts


def merge_customers(store: TableStore, batch: Batch, extract: Extract) -> MemberCounts:
    """Merge customers (SCD Type 2): on an address change, expire the current version and insert a new one."""
    batch_columns = {
        "effective_from": F.lit(batch.started_at),
        "load_batch_id": F.lit(batch.batch_id),
    }
    source_df = get_first_addresses(extract.customers, extract.orders).withColumns(
        batch_columns
    )
    return _version_customers(store, [batch], read_members(store, CUSTOMER), source_df)


def _materialize_and_coalesce(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and coalesce a small result to one partition to avoid downstream shuffles."""
    result = materialize(rows)
    return (
        result.rows.coalesce(1)
        if result.row_count <= SINGLE_PARTITION_MAX_ROWS
        else result.rows
    )


def merge_change_files(
    store: TableStore,
    batches: Sequence[Batch],
    feed_df: DataFrame,
    feed_row_count: int,
    orders: DataFrame,
    subset: TableSubset | None = None,
) -> MemberCounts:
    """Apply the change files whose ``feed_at`` matches a batch start time, in order, in one pass over the dimension.

    If ``feed_row_count`` is small, the orders and the dimension are prefiltered to avoid shuffling them in full.
    Passing a ``subset`` that covers the files' customers also avoids a full scan of the dimension.
    """
    batch_id_expr = map_code(
        "feed_at", {batch.started_at: batch.batch_id for batch in batches}
    )
    dates_df = prefilter_for_join(
        orders.select("customer_id", "order_purchase_timestamp"),
        feed_df,
        "customer_id",
        feed_row_count,
    )
    members_df = prefilter_for_join(
        read_members(store, CUSTOMER, subset), feed_df, PERSON_KEY, feed_row_count
    )
    if 0 < feed_row_count <= SINGLE_PARTITION_MAX_ROWS:
        dates_df, members_df = run_concurrently(
            store.spark,
            [partial(_materialize_and_coalesce, df) for df in (dates_df, members_df)],
        )
        feed_df = feed_df.coalesce(1)
    addresses_df = get_first_addresses(feed_df, dates_df, ["feed_at"])
    source_df = addresses_df.withColumn(
        "load_batch_id", batch_id_expr
    ).withColumnRenamed("feed_at", "effective_from")
    return _version_customers(store, batches, members_df, source_df)


DIMENSION_STEPS: dict[str, Callable[[TableStore, Batch, Extract], MemberCounts]] = {
    CUSTOMER.table: merge_customers,
    PRODUCT.table: merge_products,
    SELLER.table: merge_sellers,
    PAYMENT_TYPE.table: merge_payment_types,
}
