"""A small, deterministic extract for trial loads, sampled by person so that every order stays complete."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.parallel import run_concurrently
from starloom.sources.csv_files import write_quoted
from starloom.sources.extract import Extract
from starloom.sources.layouts import LAYOUTS
from starloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

SAMPLE_SHARE = 0.05


def sample_extract(extract: Extract, share: float = SAMPLE_SHARE) -> Extract:
    """Sample a ``share`` of persons, keeping their rows, the referenced products and sellers, and all translations.

    Sampling depends only on a hash of the person id, so a rerun or a later, larger extract selects the same persons.
    """
    normalized_hash = F.xxhash64(PERSON_KEY) / 2.0**64 + 0.5
    customers = extract.customers.filter(normalized_hash < share)
    orders = materialize(
        lookup(
            extract.orders, customers.select("customer_id"), "customer_id", "left_semi"
        )
    ).rows
    order_ids = orders.select("order_id")
    items = materialize(
        lookup(extract.order_items, order_ids, "order_id", "left_semi")
    ).rows
    return extract.with_tables(
        customers=customers,
        orders=orders,
        order_items=items,
        payments=lookup(extract.payments, order_ids, "order_id", "left_semi"),
        products=extract.products.join(
            items.select("product_id").distinct(), "product_id", "left_semi"
        ),
        sellers=extract.sellers.join(
            items.select("seller_id").distinct(), "seller_id", "left_semi"
        ),
    )


def write_extract(extract: Extract, folder: str) -> dict[str, int]:
    """Write the seven tables as ``<layout>.csv`` in the format ``CsvSource`` reads, and return their row counts."""
    write_tasks = [
        partial(write_quoted, extract.table(layout), f"{folder}/{layout}.csv")
        for layout in LAYOUTS
    ]
    row_counts = dict(
        zip(LAYOUTS, run_concurrently(extract.orders.sparkSession, write_tasks))
    )
    logger.info("%s: %s", folder, row_counts)
    return row_counts


def count_rows_per_customer(extract: Extract) -> DataFrame:
    """Count the order, line and payment rows associated with each customer row."""
    line_counts = extract.order_items.groupBy("order_id").agg(
        F.count("*").alias("lines")
    )
    payment_counts = extract.payments.groupBy("order_id").agg(
        F.count("*").alias("payments")
    )
    counts = (
        extract.orders.join(line_counts, "order_id", "left")
        .join(payment_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                order_rows=F.count("*"),
                line_rows=F.sum("lines"),
                payment_rows=F.sum("payments"),
            )
        )
    )
    return (
        extract.customers.select("customer_id", PERSON_KEY)
        .join(counts, "customer_id", "left")
        .fillna(0)
    )
