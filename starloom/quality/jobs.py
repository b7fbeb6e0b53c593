"""Data quality jobs that run on the tables in a source directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starloom.conform.customers import PERSON_KEY, get_feed_rows_after
from starloom.conform.dimensions import union_keys
from starloom.conform.orders import upsert_orders
from starloom.conform.star import ExtractStar
from starloom.plans.warehouse import Warehouse
from starloom.quality import drift, extracts, reconciliation
from starloom.quality.checks import check_warehouse, require_passed
from starloom.quality.fingerprint import changed_months
from starloom.quality.gate import key_gate
from starloom.sources.extract import Extract
from starloom.sources.layouts import ORDER_ITEMS, ORDERS, PAYMENTS
from starloom.sources.locations import RAW_DIR, LandedSource
from starloom.sources.store import TableStore
from starloom.sources.tables import FIRST_LOAD_AT, read_table

BUSINESS_KEYS = {
    "raw_order_items": ORDER_ITEMS.key,
    "raw_payments": PAYMENTS.key,
    "order_updates": ORDERS.key,
    "customer_feed": [PERSON_KEY],
}
# Ingestion metadata: these columns record when a row arrived and are not part of its content.
ARRIVAL_COLUMNS = ("update_id", "extracted_at", "feed_at")


def _delivered_records(spark: SparkSession, sf_dir: str) -> Extract:
    return LandedSource(sf_dir).delivery(spark).as_extract(keep_repeats=True)


def extract_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the extract."""
    return extracts.column_profile(Extract.from_parquet(spark, sf_dir))


def extract_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs in the extract that have no match in a related table."""
    return extracts.find_orphans(Extract.from_parquet(spark, sf_dir))


def duplicate_business_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate business keys in every merge source, distinguishing exact duplicates from conflicts."""
    duplicate_dfs = (
        extracts.find_duplicate_keys(
            read_table(spark, sf_dir, table).drop(*ARRIVAL_COLUMNS), table, key_columns
        )
        for table, key_columns in BUSINESS_KEYS.items()
    )
    return reduce(DataFrame.unionByName, duplicate_dfs)


def order_extract_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the changes that the order updates would make to the loaded extract."""
    return extracts.order_changes(
        read_table(spark, sf_dir, "raw_orders"),
        read_table(spark, sf_dir, "order_updates"),
    )


def extract_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the delivery's malformed lines and return the audit status of each file."""
    delivery = LandedSource(sf_dir).delivery(spark)
    TableStore.temporary(spark, "quarantine").replace(
        "broken_lines", delivery.broken_lines()
    )
    return delivery.file_audit()


def preload_key_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the delivery's unknown foreign keys. It may be loaded only if there are none."""
    loaded = Extract.from_parquet(spark, sf_dir)
    known_keys = union_keys(
        seller=loaded.sellers.select("seller_id"),
        product=loaded.products.select("product_id"),
    )
    return key_gate(known_keys, _delivered_records(spark, sf_dir)).findings


def delivery_drift_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a baseline profile from the extract and test the delivery for drift, returning one row per test."""
    profile = drift.extract_shape(Extract.from_parquet(spark, sf_dir))
    baseline = TableStore.temporary(spark, "drift").replace(
        drift.BASELINE_TABLE, profile
    )
    return drift.drift_gate(baseline, _delivered_records(spark, sf_dir)).findings


def source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the load outcome of all source order lines by month."""
    return reconciliation.line_outcomes(Extract.from_parquet(spark, sf_dir))


def payment_order_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose payments do not exactly match the amount charged."""
    return reconciliation.payment_mismatches(Extract.from_parquet(spark, sf_dir))


def unknown_member_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of each month's lines assigned to each dimension's unknown member."""
    return reconciliation.unknown_member_shares(ExtractStar.from_parquet(spark, sf_dir))


def warehouse_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the monthly fingerprints of builds with and without the order updates."""
    extract = Extract.from_parquet(spark, sf_dir)
    updated = extract.with_tables(
        orders=upsert_orders(extract.orders, read_table(spark, sf_dir, "order_updates"))
    )
    return changed_months(ExtractStar(extract), ExtractStar(updated))


def warehouse_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a warehouse with its change files and run the quality checks, raising if any fail."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    feed = read_table(spark, sf_dir, "customer_feed")
    warehouse.full_load(RAW_DIR, FIRST_LOAD_AT)
    warehouse.load_change_files(feed)
    extract = Extract.from_parquet(spark, sf_dir)
    return require_passed(
        check_warehouse(
            warehouse.store, extract, get_feed_rows_after(feed, FIRST_LOAD_AT)
        )
    )
