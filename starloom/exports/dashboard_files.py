"""Export the two CSV files that feed the dashboards.

Each report has at most one row per month or pair of months, so it fits in a single file regardless of
warehouse size. Files are staged and validated in the scratch area before they are published.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.conform.star import Star
from starloom.functions.digest import rows_digest
from starloom.functions.money import money_sum
from starloom.operators.parallel import run_concurrently
from starloom.quality.checks import CheckFailed
from starloom.reports.customers import cohort_retention
from starloom.reports.revenue import monthly_revenue
from starloom.sources.files import Folder
from starloom.sources.scratch import observed, scratch_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportedFile:
    """A published file's path and line count, excluding the header."""

    path: str
    data_lines: int

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the file into ``line_no`` (1-based) and ``line`` columns."""
        text = spark.read.text(self.path, wholetext=True)
        lines = text.select(F.posexplode(F.split(F.rtrim("value", F.lit("\n")), "\n")))
        return lines.selectExpr("pos + 1 AS line_no", "col AS line")


class _StagedReport:
    """A report staged as a single sorted CSV file, validated by reading it back and comparing digests."""

    def __init__(self, report: DataFrame, order: Sequence[str]) -> None:
        self._spark = report.sparkSession
        self._folder = Folder(
            self._spark, f"{scratch_folder(self._spark, 'export')}/csv"
        )
        digest = rows_digest(report.columns)
        observed_df, observation = observed(
            report.repartition(1).sortWithinPartitions(*order), digest=digest
        )
        observed_df.write.csv(self._folder.path, header=True, lineSep="\n")
        self.rows = self._spark.read.schema(report.schema).csv(
            self._folder.path, header=True
        )
        self._data_lines = observation.get["row_count"]
        if self.rows.agg(digest).first()[0] != observation.get["digest"]:
            raise CheckFailed(
                f"{self._folder.path} does not hold the rows of its report"
            )

    def publish(self, folder: str, name: str) -> ExportedFile:
        (part_file,) = (
            entry for entry in self._folder.names() if entry.startswith("part-")
        )
        path = self._folder.copy_file(part_file, Folder(self._spark, folder), name)
        logger.info("%s: %d data line(s)", path, self._data_lines)
        return ExportedFile(path, self._data_lines)


def export_revenue_trend(star: Star, folder: str) -> ExportedFile:
    """Write ``revenue_trend.csv``, provided that its revenue adds up to the price of all sales."""
    sales = star.sales("price")
    staged, expected_revenue = run_concurrently(
        sales.sparkSession,
        [
            lambda: _StagedReport(monthly_revenue(star), ["month_start"]),
            lambda: sales.agg(money_sum("price")).first()[0],
        ],
    )
    if (
        exported_revenue := staged.rows.agg(money_sum("revenue")).first()[0]
    ) != expected_revenue:
        raise CheckFailed(
            f"the exported revenue is {exported_revenue}, but the sales add up to {expected_revenue}"
        )
    return staged.publish(folder, "revenue_trend.csv")


def export_cohort_retention(star: Star, folder: str) -> ExportedFile:
    """Write ``cohort_retention.csv``."""
    staged = _StagedReport(
        cohort_retention(star), ["cohort_month", "months_since_first"]
    )
    return staged.publish(folder, "cohort_retention.csv")
