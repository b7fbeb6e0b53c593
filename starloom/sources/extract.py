"""A source extract: the seven string-typed tables that the source system delivers together."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import read_table


@dataclass(frozen=True)
class Extract:
    """Loads tables lazily by layout name, so a job reads only the files it needs.

    Customers, orders, products, sellers and categories have one row per key. Order items and
    payments may contain duplicates. ``refusals`` holds error rows for rejected files and records.
    """

    table: Callable[[str], DataFrame]
    refusals: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, source_dir: str) -> Extract:
        """Build an extract from the ``raw_<layout>.parquet`` tables in ``source_dir``."""
        return cls(lambda layout: read_table(spark, source_dir, f"raw_{layout}"))

    def with_tables(self, **tables: DataFrame) -> Extract:
        """Return a copy of this extract with the given tables replaced."""
        return replace(
            self,
            table=lambda layout: (
                tables[layout] if layout in tables else self.table(layout)
            ),
        )

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")
