"""Sources of customer address change files.

Change files use the extract's customer layout. External files are parsed as strictly as the extract itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.csv_files import read_quoted
from starloom.sources.delivery import MalformedDeliveryError, Delivery
from starloom.sources.files import literal_path
from starloom.sources.layouts import CUSTOMERS
from starloom.sources.tables import read_table


@runtime_checkable
class ChangeSource(Protocol):
    """A directory of change files."""

    def changes(self, spark: SparkSession, file_name: str | None) -> DataFrame:
        """Read customer rows from ``file_name``, or all files if None. Raise ``MalformedDeliveryError`` if invalid."""


@runtime_checkable
class ExternalChangeSource(ChangeSource, Protocol):
    """A directory of external change files that can also be parsed without raising on malformed content."""

    def delivery(self, spark: SparkSession, file_name: str | None) -> Delivery:
        """Return the parsed lines of ``file_name``, or of all files if None."""


def _require_valid_records(delivery: Delivery) -> DataFrame:
    """Return the delivery's records, raising if any line is malformed or has a null ``customer_unique_id``."""
    delivery.require_intact()
    records = delivery.records(CUSTOMERS.name)
    if (
        invalid_record := records.filter("customer_unique_id IS NULL")
        .orderBy("line_id")
        .first()
    ):
        raise MalformedDeliveryError(
            str(invalid_record.file_id), "File refused: a record names no person"
        )
    return records.drop("file_id")


@dataclass(frozen=True)
class CsvChanges:
    """A directory in which each change file is a single CSV file or a directory of CSV files."""

    folder: str

    def delivery(self, spark: SparkSession, file_name: str | None) -> Delivery:
        path = f"{literal_path(self.folder)}/{'[!_.]*' if file_name is None else literal_path(file_name)}"
        return Delivery.of_files(spark, {CUSTOMERS.name: path})

    def changes(self, spark: SparkSession, file_name: str | None) -> DataFrame:
        return _require_valid_records(self.delivery(spark, file_name))


@dataclass(frozen=True)
class LandedChangeSource:
    """A directory whose ``landing_lines.parquet`` stores one row per line. Files are named by ``file_id``."""

    folder: str

    def delivery(self, spark: SparkSession, file_name: str | None) -> Delivery:
        predicate = (
            F.col("layout") == CUSTOMERS.name
            if file_name is None
            else F.col("file_id") == int(file_name)
        )
        return Delivery.of_lines(
            read_table(spark, self.folder, "landing_lines").filter(predicate)
        )

    def changes(self, spark: SparkSession, file_name: str | None) -> DataFrame:
        return _require_valid_records(self.delivery(spark, file_name))


@dataclass(frozen=True)
class GeneratedChangeSource:
    """A directory written only by ``write_change_file``. Values round-trip unchanged, including empty strings."""

    folder: str

    def changes(self, spark: SparkSession, file_name: str | None) -> DataFrame:
        return read_quoted(spark, f"{self.folder}/{file_name or '*'}", CUSTOMERS)
