"""Jobs that run approximate queries on the tables in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY
from starloom.conform.dimensions import union_keys
from starloom.conform.fact import DATE_ROLES
from starloom.conform.star import ExtractStar
from starloom.estimates.key_filter import KeyBloomFilter
from starloom.estimates.sales import (
    SUMMARY_TABLE,
    estimate_delivery_quantiles,
    sales_summaries,
    build_summary_cube,
)
from starloom.estimates.statistics import column_statistics, find_heavy_hitters
from starloom.functions.dates import date_key
from starloom.sources.extract import Extract
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table


def approx_table_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store column statistics for the fact table and return the stored table."""
    value_columns = [
        "order_id",
        "product_id",
        "seller_id",
        "order_status",
        "price",
        "freight_value",
    ]
    lines = ExtractStar.from_parquet(spark, sf_dir).lines(
        *value_columns, *DATE_ROLES.values()
    )
    fact = lines.select(
        *value_columns,
        *(date_key(date_col).alias(key) for key, date_col in DATE_ROLES.items()),
    )
    return TableStore.temporary(spark, "statistics").replace(
        "column_statistics", column_statistics(fact)
    )


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the product, seller and order ids that dominate the order lines and cause join skew."""
    key_columns = {"product": "product_id", "seller": "seller_id", "order": "order_id"}
    return find_heavy_hitters(read_table(spark, sf_dir, "raw_order_items"), key_columns)


def approx_distinct_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a summary per month and category, and return all subtotals estimated from those summaries."""
    summaries = sales_summaries(ExtractStar.from_parquet(spark, sf_dir))
    return build_summary_cube(
        TableStore.temporary(spark, "summaries").replace(SUMMARY_TABLE, summaries)
    )


def approx_delivery_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery time by state and year."""
    extract = Extract.from_parquet(spark, sf_dir)
    return estimate_delivery_quantiles(extract.orders, extract.customers)


def approx_key_precheck(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a Bloom filter of known ids and return membership results for the order line and feed ids."""
    extract = Extract.from_parquet(spark, sf_dir)
    store = TableStore.temporary(spark, "published")
    known_keys = union_keys(
        product=extract.products.select("product_id"),
        seller=extract.sellers.select("seller_id"),
        customer=extract.customers.select(PERSON_KEY),
    )
    KeyBloomFilter.of(known_keys).save(store)
    incoming_keys = union_keys(
        product=extract.order_items.select("product_id"),
        seller=extract.order_items.select("seller_id"),
        customer=read_table(spark, sf_dir, "customer_feed").select(PERSON_KEY),
    )
    key_counts = (
        incoming_keys.dropna()
        .groupBy(*incoming_keys.columns)
        .agg(F.count("*").alias("row_count"))
    )
    return KeyBloomFilter.stored_in(store).screen(key_counts)
