"""Source locations for warehouse loads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol, runtime_checkable

from pyspark.sql import SparkSession

from starloom.sources.delivery import Delivery
from starloom.sources.extract import Extract
from starloom.sources.layouts import LAYOUTS
from starloom.sources.tables import read_table

# Source names recorded in the batch table for the raw extract, CSV deliveries and change files.
RAW_DIR = "RAW_DIR"
LANDING_DIR = "LANDING_DIR"
DELTA_DIR = "DELTA_DIR"


@runtime_checkable
class Source(Protocol):
    """A folder whose current contents can be read as an extract."""

    def open(self, spark: SparkSession) -> Extract: ...


@dataclass(frozen=True)
class ParquetSource:
    """A folder containing the seven ``raw_<layout>.parquet`` tables."""

    folder: str

    def open(self, spark: SparkSession) -> Extract:
        return Extract.from_parquet(spark, self.folder)


@dataclass(frozen=True)
class LandedSource:
    """A folder whose ``landing_lines.parquet`` stores CSV files as one row per line."""

    folder: str

    def delivery(self, spark: SparkSession) -> Delivery:
        return Delivery.of_lines(read_table(spark, self.folder, "landing_lines"))

    def open(self, spark: SparkSession) -> Extract:
        return self.delivery(spark).as_extract()


@dataclass(frozen=True)
class CsvSource:
    """A folder containing ``<layout>.csv`` for each layout, or the file name or glob given in ``files``.

    A malformed file fails the load unless ``skip_broken_files`` is set, in which case it is skipped.
    """

    folder: str
    files: Mapping[str, str] = field(default_factory=dict)
    skip_broken_files: bool = False

    def delivery(self, spark: SparkSession) -> Delivery:
        paths = {
            layout: f"{self.folder}/{self.files.get(layout, f'{layout}.csv')}"
            for layout in LAYOUTS
        }
        return Delivery.of_files(spark, paths)

    def open(self, spark: SparkSession) -> Extract:
        delivery = self.delivery(spark)
        if not self.skip_broken_files:
            delivery.require_intact()
        return delivery.as_extract()
