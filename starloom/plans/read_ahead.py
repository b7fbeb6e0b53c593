"""Prefetch the orders and customer history for all pending change files, scanning each table once.

Each file is still loaded in a separate run, which then reads only the rows relevant to the pending files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY
from starloom.conform.dimensions import CUSTOMER
from starloom.functions.digest import rows_digest
from starloom.operators.columns import alias_columns
from starloom.operators.joins import BROADCAST_KEYS, lookup, prefilter_for_join
from starloom.sources.scratch import materialize
from starloom.sources.store import TableSubset, TableStore


def ids_digest() -> Column:
    """Return an aggregate expression that hashes the customer and person ids in a change file."""
    return rows_digest(["customer_id", PERSON_KEY])


@dataclass(frozen=True)
class ReadAhead:
    """Subsets of ``all_orders`` and the customer dimension, prefetched for the change files with these ``digests``."""

    digests: frozenset[str]
    all_orders: DataFrame
    orders: DataFrame
    members: TableSubset | None

    def covers(self, digest: str, orders: DataFrame | None) -> bool:
        """Return False if the file is new or changed since the prefetch, or is dated using a different ``orders`` DataFrame."""
        return digest in self.digests and orders is self.all_orders


def read_ahead(store: TableStore, records: DataFrame, orders: DataFrame) -> ReadAhead:
    """Prefetch the orders and dimension members needed to load ``records`` one ``file_id`` at a time."""
    file_stats = (
        records.groupBy("file_id")
        .agg(*alias_columns(rows=F.count("*"), digest=ids_digest()))
        .collect()
    )
    row_count = sum(stats.rows for stats in file_stats)

    def filter_to_record_keys(join_key: str, df: DataFrame) -> DataFrame:
        if row_count > BROADCAST_KEYS:
            return lookup(
                df, records.select(join_key).distinct(), join_key, "left_semi"
            )
        return prefilter_for_join(df, records, join_key, row_count)

    order_dates = materialize(
        filter_to_record_keys(
            "customer_id", orders.select("customer_id", "order_purchase_timestamp")
        )
    ).rows
    members = store.excerpt(CUSTOMER.table, partial(filter_to_record_keys, PERSON_KEY))
    return ReadAhead(
        frozenset(stats.digest for stats in file_stats), orders, order_dates, members
    )
