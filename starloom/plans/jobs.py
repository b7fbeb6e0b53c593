"""Load jobs that build a temporary warehouse from a source folder and return the loaded data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.audit.log import FULL, MAX_KEY_LENGTH, AuditLog, Batch
from starloom.conform import payments
from starloom.conform.calendar import DATE_TABLE, STANDARD_CALENDAR
from starloom.conform.customers import ADDRESS_COLUMNS, PERSON_KEY
from starloom.conform.dimensions import (
    CUSTOMER,
    PAYMENT_TYPE,
    PRODUCT,
    PRODUCT_MEASURES,
    SELLER,
    UNKNOWN_ID,
    Dimension,
)
from starloom.conform.fact import DATE_ROLES, FACT_KEY, FACT_STEP, FACT_TABLE
from starloom.conform.fulfilment import ORDER_FACT_TABLE
from starloom.conform.orders import upsert_orders
from starloom.exports.change_file import find_moved_customers, write_change_file
from starloom.functions.logic import any_column_differs
from starloom.functions.text import as_day
from starloom.operators.joins import lookup, prefilter_for_join
from starloom.plans.dimensions import (
    MemberCounts,
    customers_loaded_at,
    extend_calendar,
    overwrite_members,
    read_members,
)
from starloom.plans.fact import (
    ClassifiedLines,
    merge_sales,
    classify_lines_against,
    screen_lines,
    with_dimension_keys,
)
from starloom.plans.fulfilment import merge_orders
from starloom.plans.staging import commit_staged, copy_extract
from starloom.plans.warehouse import STAR_TABLES, Warehouse
from starloom.quality.checks import CheckFailed
from starloom.quality.fingerprint import table_fingerprints
from starloom.reports.customers import address_moves
from starloom.sources.change_sources import GeneratedChangeSource
from starloom.sources.delivery import Delivery
from starloom.sources.extract import Extract
from starloom.sources.layouts import ORDERS, PAYMENTS
from starloom.sources.locations import DELTA_DIR, LANDING_DIR, RAW_DIR, LandedSource
from starloom.sources.scratch import create_empty_df, scratch_folder
from starloom.sources.store import TableStore
from starloom.sources.tables import FIRST_LOAD_AT, read_table

NIGHT = timedelta(days=1)
PERSON_KEYS = Dimension(
    "person_keys", "customer_key", PERSON_KEY, {}, {PERSON_KEY: UNKNOWN_ID}
)


def nightly_full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly load on an empty warehouse and return the fact rows with their dimensions' natural keys."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    warehouse.full_load(RAW_DIR, FIRST_LOAD_AT)
    key_aliases = {
        PERSON_KEY: PERSON_KEY,
        "listed_product_id": "product_id",
        "listed_seller_id": "seller_id",
        "payment_type": "payment_type_code",
    }
    value_columns = ["order_status", "price", "freight_value", "load_batch_id"]
    lines = warehouse.star().lines(*FACT_KEY, *DATE_ROLES, *key_aliases, *value_columns)
    return lines.fillna(UNKNOWN_ID, list(key_aliases)).withColumnsRenamed(key_aliases)


def nightly_load_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the extract, then the next night's CSV delivery, and return the fact rows with customer versions."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    warehouse.full_load(RAW_DIR, FIRST_LOAD_AT)
    warehouse.full_load(LANDING_DIR, FIRST_LOAD_AT + NIGHT)
    store = warehouse.store
    customers = store.read(CUSTOMER.table).selectExpr(
        "customer_key", PERSON_KEY, "version AS customer_version"
    )
    sellers = store.read(SELLER.table).select("seller_key", "seller_id")
    return lookup(
        lookup(store.read(FACT_TABLE), customers, "customer_key"), sellers, "seller_key"
    ).select(
        *FACT_KEY,
        "order_date_key",
        "delivered_date_key",
        "order_status",
        PERSON_KEY,
        "customer_version",
        "seller_id",
        "price",
        "load_batch_id",
    )


def nightly_rerun_unchanged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check idempotency by loading the same extract twice and reporting what the second load rewrote in each table."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    fingerprints = []
    for started_at in (FIRST_LOAD_AT, FIRST_LOAD_AT + NIGHT):
        (batch,) = warehouse.full_load(RAW_DIR, started_at).batches
        fingerprints.append(
            table_fingerprints(warehouse.store, STAR_TABLES, batch.batch_id)
        )
    before, after = fingerprints
    return after.join(
        before.selectExpr("table_name", "struct(row_count, digest) AS before"),
        "table_name",
    ).selectExpr(
        "table_name",
        "row_count",
        "price_total",
        # The date dimension has no batch ids, so writes to it can only be detected by a higher row count.
        "greatest(rows_written, row_count - before.row_count) AS rows_written",
        "digest = before.digest AS same_content",
    )


def stage_extract_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the valid files of a CSV delivery, log the rejected files and return the staged records."""
    delivery = LandedSource(sf_dir).delivery(spark)
    store = TableStore.temporary(spark, "staging")
    with AuditLog(store).batch(FULL, LANDING_DIR) as batch:
        commit_staged(
            store, batch, copy_extract(store, delivery.as_extract(keep_repeats=True))
        )
    return delivery.all_records


def dim_date_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the date dimension, then extend it to the latest estimated delivery date of any order."""
    store = TableStore.temporary(spark, "calendar")
    extend_calendar(store, STANDARD_CALENDAR)
    max_estimated_date = (
        read_table(spark, sf_dir, "raw_orders")
        .agg(F.max(as_day("order_estimated_delivery_date")))
        .first()[0]
    )
    if (
        max_estimated_date is not None
        and max_estimated_date > STANDARD_CALENDAR.last_day
    ):
        extend_calendar(store, replace(STANDARD_CALENDAR, last_day=max_estimated_date))
    return store.read(DATE_TABLE)


def _merge_two_batches(
    spark: SparkSession, folder: str, dimension: Dimension, delivery_extract: Extract
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, folder)
    warehouse.load_dimensions(
        [dimension.table], Extract.from_parquet(spark, folder), RAW_DIR
    )
    warehouse.load_dimensions([dimension.table], delivery_extract, LANDING_DIR)
    return warehouse.store.read(dimension.table)


def dim_payment_type_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the payment type dimension from the extract, then add any new codes from the delivery."""
    delivery_extract = (
        LandedSource(sf_dir).delivery(spark).as_extract(keep_repeats=True)
    )
    return _merge_two_batches(spark, sf_dir, PAYMENT_TYPE, delivery_extract)


def dim_product_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the product dimension from the extract, then upsert from delivered files whose measures are all numeric."""
    numeric_columns = {"products": list(PRODUCT_MEASURES.values())}
    delivery = Delivery.of_lines(
        read_table(spark, sf_dir, "landing_lines"), numeric_columns
    )
    delivery_extract = delivery.as_extract().with_tables(
        categories=read_table(spark, sf_dir, "raw_categories")
    )
    return _merge_two_batches(spark, sf_dir, PRODUCT, delivery_extract)


def dim_seller_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the seller dimension from the extract, then upsert the sellers from the delivery."""
    return _merge_two_batches(spark, sf_dir, SELLER, LandedSource(sf_dir).open(spark))


def surrogate_key_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign surrogate keys to persons in the extract, then in the feed, and return their keys after each batch."""
    store = TableStore.temporary(spark, "keys")
    snapshots = []
    for batch_id, table in enumerate(("raw_customers", "customer_feed"), 1):
        overwrite_members(
            store,
            PERSON_KEYS,
            read_table(spark, sf_dir, table).select(PERSON_KEY).distinct(),
            batch_id,
        )
        snapshots.append(read_members(store, PERSON_KEYS))
    initial_keys = snapshots[0].selectExpr(
        PERSON_KEY, "customer_key AS key_after_batch_1"
    )
    return (
        snapshots[1]
        .selectExpr(PERSON_KEY, "load_batch_id AS first_batch_id", "customer_key")
        .join(initial_keys, PERSON_KEY, "left")
    )


def _build_customer_warehouse(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, Extract]:
    warehouse = Warehouse.temporary(spark, folder)
    extract = Extract.from_parquet(spark, folder)
    warehouse.load_dimensions([CUSTOMER.table], extract, RAW_DIR, FIRST_LOAD_AT)
    return warehouse, extract


def customer_delta_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer dimension after the initial load and all subsequent address change files."""
    warehouse, extract = _build_customer_warehouse(spark, sf_dir)
    warehouse.load_change_files(
        read_table(spark, sf_dir, "customer_feed"), extract.orders
    )
    return read_members(warehouse.store, CUSTOMER)


def customer_delta_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the customers, apply a change file generated from the same extract and return the affected versions."""
    initial_warehouse, extract = _build_customer_warehouse(spark, sf_dir)
    change_source = GeneratedChangeSource(scratch_folder(spark, "change-file"))
    write_change_file(
        find_moved_customers(extract.customers, extract.orders),
        f"{change_source.folder}/customer_delta.csv",
    )
    warehouse = Warehouse(initial_warehouse.store, {DELTA_DIR: change_source})
    loaded_at = FIRST_LOAD_AT + NIGHT
    warehouse.load_changes(started_at=loaded_at, orders=extract.orders)
    rerun_result = warehouse.load_changes(
        started_at=loaded_at + NIGHT, orders=extract.orders
    )
    if any(counts != MemberCounts(0, 0) for counts in rerun_result.members.values()):
        raise CheckFailed(
            f"loading the change file a second time changed the history: {rerun_result.members}"
        )
    is_affected = F.lit(loaded_at).isin(F.col("effective_from"), F.col("effective_to"))
    return (
        read_members(warehouse.store, CUSTOMER)
        .filter(is_affected)
        .drop(CUSTOMER.surrogate_key)
    )


def full_load_after_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the extract after the change files and return the persons reverted to their original address."""
    warehouse, extract = _build_customer_warehouse(spark, sf_dir)
    warehouse.load_change_files(
        read_table(spark, sf_dir, "customer_feed"), extract.orders
    )
    replayed_at = customers_loaded_at(warehouse.store) + NIGHT
    (replay_batch,) = warehouse.load_dimensions(
        [CUSTOMER.table], extract, RAW_DIR, replayed_at
    ).batches
    affected_versions = read_members(warehouse.store, CUSTOMER).filter(
        F.col("load_batch_id") == replay_batch.batch_id
    )
    return address_moves(affected_versions).select(
        PERSON_KEY,
        "version",
        *(
            f"{prefix}_{field}"
            for prefix in ("from", "to")
            for field in ("zip_prefix", "city", "state")
        ),
    )


def primary_payment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order's primary payment, as used in the fact table."""
    return payments.get_primary_payments(read_table(spark, sf_dir, "raw_payments"))


def fact_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the extract's order lines, keep the valid ones ready to load, and log and return the rejects."""
    store = TableStore.temporary(spark, "quarantine")
    extract = Extract.from_parquet(spark, sf_dir)
    audit = AuditLog(store)
    with audit.batch(FULL, RAW_DIR, FIRST_LOAD_AT) as batch:
        lines = screen_lines(store, extract)
        store.commit(audit.prepare_errors(batch, FACT_STEP, lines.rejects))
    # Lines without an item number were rejected before the join to orders.
    orders = prefilter_for_join(
        extract.orders,
        lines.rejects.select("order_id").distinct(),
        "order_id",
        lines.counts.rejected,
    )
    return lookup(lines.rejects.drop(*ORDERS.values), orders, "order_id").select(
        *FACT_KEY,
        F.substring("source_key", 1, MAX_KEY_LENGTH).alias("source_key"),
        "error_code",
        "price",
        "freight_value",
        "order_purchase_timestamp",
        "error_message",
    )


def merge_nightly_batches(
    store: TableStore, folder: str
) -> Iterator[tuple[Batch, Extract, ClassifiedLines]]:
    """Merge the extract's lines into a fact table without dimensions, then merge again with the order updates applied.

    Each batch is yielded after it completes.
    """
    extract = Extract.from_parquet(store.spark, folder)
    updates = read_table(store.spark, folder, "order_updates")
    for batch_extract in (
        extract,
        extract.with_tables(orders=upsert_orders(extract.orders, updates)),
    ):
        with AuditLog(store).batch(FULL, RAW_DIR) as batch:
            # Every line is redelivered, so compare against the entire fact table.
            lines = classify_lines_against(
                store.read(FACT_TABLE) if FACT_TABLE in store.tables else None,
                batch_extract,
            )
            merge_sales(store, batch, lines)
        yield batch, batch_extract, lines


def _fact_after_updates(
    spark: SparkSession, folder: str
) -> tuple[TableStore, ClassifiedLines]:
    store = TableStore.temporary(spark, "fact")
    *_, (_, _, lines) = merge_nightly_batches(store, folder)
    return store, lines


def fact_merge_later_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after merging a later extract with late-arriving lines and order updates."""
    store, _ = _fact_after_updates(spark, sf_dir)
    value_columns = ["order_status", "price", "freight_value", "load_batch_id"]
    return store.read(FACT_TABLE).select(*FACT_KEY, *DATE_ROLES, *value_columns)


def fact_merge_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inserts and updates rejected when merging a later extract into the fact table."""
    _, lines = _fact_after_updates(spark, sf_dir)
    return lines.rejects.select(
        *FACT_KEY, "error_code", "was_stored", "kept_status", "kept_delivered_date_key"
    )


def late_dimension_rekey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the extract, add the delivery's late-arriving products and sellers, and re-key the lines that reference them."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    warehouse.full_load(RAW_DIR, FIRST_LOAD_AT)
    delivery_extract = LandedSource(sf_dir).open(spark)
    warehouse.load_dimensions(
        [PRODUCT.table, SELLER.table], delivery_extract, LANDING_DIR
    )
    products = delivery_extract.products.select(
        F.lit("product"), "product_id", "product_category_name"
    )
    sellers = delivery_extract.sellers.select(
        F.lit("seller"), "seller_id", "seller_state"
    )
    delivered_members = products.union(sellers).toDF(
        "dimension", "member_id", "member_attribute"
    )
    rekeyed_lines = lookup(
        warehouse.rekey_late_members(), delivered_members, ["dimension", "member_id"]
    )
    return rekeyed_lines.select(*FACT_KEY, *delivered_members.columns, "price")


def order_fulfilment_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order fact table, with milestones and stage durations, after loading the extract and its order updates."""
    store = TableStore.temporary(spark, "fact")
    for batch, batch_extract, _ in merge_nightly_batches(store, sf_dir):
        merge_orders(store, batch.batch_id, batch_extract.orders)
    return store.read(ORDER_FACT_TABLE)


def fact_customer_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load customers and order lines, then re-key each line to the address version in effect at purchase time."""
    warehouse, extract = _build_customer_warehouse(spark, sf_dir)
    store = warehouse.store
    without_payments = extract.with_tables(
        payments=create_empty_df(spark, PAYMENTS.schema)
    )
    with warehouse.audit.batch(FULL, RAW_DIR, FIRST_LOAD_AT) as batch:
        merge_sales(
            store,
            batch,
            screen_lines(store, without_payments, keyed=True),
            partial(with_dimension_keys, store, without_payments),
        )
    initial_addresses = read_members(store, CUSTOMER).select(
        PERSON_KEY, F.struct(*ADDRESS_COLUMNS).alias("loaded")
    )
    warehouse.backfill_customers(extract)
    has_moved = (F.col("customer_key") > 0) & any_column_differs(
        ADDRESS_COLUMNS, [f"loaded.{name}" for name in ADDRESS_COLUMNS]
    )
    versions = lookup(store.read(CUSTOMER.table), initial_addresses, PERSON_KEY).select(
        "customer_key",
        PERSON_KEY,
        F.col("version").alias("customer_version"),
        *ADDRESS_COLUMNS,
        has_moved.alias("address_changed"),
    )
    return lookup(store.read(FACT_TABLE), versions, "customer_key").select(
        *FACT_KEY, *versions.columns, "price"
    )
