"""Analytics jobs that run on the tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import addresses, customers, orders, products, sellers
from starloom.conform.star import ExtractStar
from starloom.sources.extract import Extract
from starloom.sources.store import TableStore
from starloom.sources.tables import FIRST_LOAD_AT, read_table


def address_change_kinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count persons with multiple addresses by change type, first state and last state."""
    extract = Extract.from_parquet(spark, sf_dir)
    return addresses.count_address_changes_by_type(extract.customers, extract.orders)


def address_history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each person's address history from their purchases."""
    extract = Extract.from_parquet(spark, sf_dir)
    return addresses.backfill_address_history(extract.customers, extract.orders)


def customer_version_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each order update to the customer version in effect at extraction time."""
    extract = Extract.from_parquet(spark, sf_dir)
    history = ExtractStar(
        extract, read_table(spark, sf_dir, "customer_feed")
    ).customer_history()
    return addresses.join_versions_as_of_update(
        read_table(spark, sf_dir, "order_updates"), extract.customers, history
    )


def revenue_by_address_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute revenue per state by first-loaded, at-purchase and current address."""
    feed = read_table(spark, sf_dir, "customer_feed")
    return addresses.compute_revenue_by_address(
        Extract.from_parquet(spark, sf_dir), feed, FIRST_LOAD_AT
    )


def customer_value_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value (RFM)."""
    return customers.value_segments(ExtractStar.from_parquet(spark, sf_dir))


def cohort_lifetime_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cumulative revenue per person, by cohort month and first category."""
    return customers.lifetime_value(ExtractStar.from_parquet(spark, sf_dir))


def seller_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each seller's monthly revenue and rank."""
    return sellers.seller_trends(ExtractStar.from_parquet(spark, sf_dir))


def seller_delivery_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute delivery performance metrics for each seller."""
    return sellers.build_delivery_scorecard(ExtractStar.from_parquet(spark, sf_dir))


def product_revenue_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.revenue_classes(ExtractStar.from_parquet(spark, sf_dir))


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five products most often co-purchased with each product."""
    return products.find_top_copurchases(read_table(spark, sf_dir, "raw_order_items"))


def copurchase_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of products that are repeatedly bought together."""
    return products.find_copurchase_components(
        read_table(spark, sf_dir, "raw_order_items")
    )


def frequent_category_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sets of categories that frequently appear in the same order."""
    return products.frequent_category_sets(ExtractStar.from_parquet(spark, sf_dir))


def open_order_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count open and overdue orders per state and day."""
    extract = Extract.from_parquet(spark, sf_dir)
    return orders.compute_daily_backlog(extract.orders, extract.customers)


def payment_line_allocation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate payments to order lines, write the result and return the stored table."""
    extract = Extract.from_parquet(spark, sf_dir)
    allocations = orders.allocate_payments(ExtractStar(extract), extract.payments)
    return TableStore.temporary(spark, "payments").replace(
        "fact_payment_lines", allocations
    )
