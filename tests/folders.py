"""Helpers for building small Parquet source folders from in-memory rows."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us"),
}


def to_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table with the source table's schema, padding missing trailing values with nulls."""
    schema = pa.schema(
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in SCHEMAS[table_name].split(", ")
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_source_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in {*SCHEMAS, *tables}:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def order(
    order_id: str,
    customer_id: str | None = None,
    bought: str | None = "2018-03-05 10:00:00",
    status: str | None = "delivered",
    delivered: str | None = None,
    estimated_delivery: str | None = None,
) -> tuple:
    """Build a row for the orders table."""
    return (
        order_id,
        customer_id,
        status,
        bought,
        None,
        None,
        delivered,
        estimated_delivery,
    )


def line(
    order_id: str,
    order_item_id: int | str = 1,
    price: str | None = "10.00",
    product: str | None = "p1",
    seller: str | None = "s1",
) -> tuple:
    """Build a row for the order items table."""
    return order_id, str(order_item_id), product, seller, None, price, "1.00"
