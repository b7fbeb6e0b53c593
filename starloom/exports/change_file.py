"""Generate the address change file from a full extract.

A full load assigns each person the address of their first order. The change file contains the
delta: the latest customer row of everyone whose address has changed since.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.audit.log import FULL, SUCCESS
from starloom.conform.customers import (
    ADDRESS_COLUMNS,
    PERSON_KEY,
    get_order_addresses,
    get_purchase_sort_order,
    with_address,
)
from starloom.functions.logic import any_column_differs
from starloom.operators.columns import alias_columns
from starloom.operators.picks import first_of, last_of
from starloom.sources.csv_files import write_quoted_sorted
from starloom.sources.layouts import CUSTOMERS
from starloom.sources.locations import RAW_DIR

logger = logging.getLogger(__name__)


def last_full_load_was_clean(batches: DataFrame) -> bool:
    """Return whether the latest full load read from ``RAW_DIR`` without errors, so that staging can be trusted."""
    latest = (
        batches.filter(F.col("feed_name") == FULL)
        .agg(last_of(["batch_id"], ["source_dir", "status"]))
        .first()[0]
    )
    return latest is not None and tuple(latest) == (RAW_DIR, SUCCESS)


def find_moved_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the latest customer row, unmodified, for each person whose latest address differs from their first."""
    first_and_last = (
        get_order_addresses(customers, orders)
        .groupBy(PERSON_KEY)
        .agg(
            *alias_columns(
                first=first_of(get_purchase_sort_order(), ADDRESS_COLUMNS),
                last=last_of(get_purchase_sort_order(), CUSTOMERS.columns),
            )
        )
    )
    address_changed = any_column_differs(
        ADDRESS_COLUMNS, [f"first.{name}" for name in ADDRESS_COLUMNS]
    )
    return (
        with_address(first_and_last.select("first", "last.*"))
        .filter(address_changed)
        .select(*CUSTOMERS.columns)
    )


def write_change_file(customers: DataFrame, path: str) -> int:
    """Write customer rows, sorted by person, to a new folder of quoted CSV files and return the row count."""
    row_count = write_quoted_sorted(customers, path, [PERSON_KEY])
    logger.info("%s: %d row(s)", path, row_count)
    return row_count
