"""Export jobs. Each writes to the shared scratch area and returns what it wrote."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.conform.star import ExtractStar
from starloom.exports import dashboard_files
from starloom.exports.change_file import (
    last_full_load_was_clean,
    find_moved_customers,
    write_change_file,
)
from starloom.exports.sample import (
    count_rows_per_customer,
    sample_extract,
    write_extract,
)
from starloom.exports.wide_sales import export_wide_sales, wide_sales
from starloom.sources.csv_files import read_quoted
from starloom.sources.extract import Extract
from starloom.sources.layouts import CUSTOMERS
from starloom.sources.scratch import create_empty_df, scratch_folder
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table

logger = logging.getLogger(__name__)


def export_revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the revenue dashboard's CSV file and return its lines."""
    star = ExtractStar.from_parquet(spark, sf_dir)
    return dashboard_files.export_revenue_trend(
        star, scratch_folder(spark, "dashboards")
    ).lines(spark)


def export_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the retention dashboard's CSV file and return its lines."""
    star = ExtractStar.from_parquet(spark, sf_dir)
    return dashboard_files.export_cohort_retention(
        star, scratch_folder(spark, "dashboards")
    ).lines(spark)


def customer_delta_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the address change file and return its rows.

    Unless the last full load was clean, no file is written and the result is empty.
    """
    if not last_full_load_was_clean(read_table(spark, sf_dir, "etl_batch")):
        logger.warning(
            "no change file written: the latest full load was not a clean load of the real extract"
        )
        return create_empty_df(spark, CUSTOMERS.schema)
    extract = Extract.from_parquet(spark, sf_dir)
    path = f"{scratch_folder(spark, 'change-file')}/customer_delta.csv"
    write_change_file(find_moved_customers(extract.customers, extract.orders), path)
    return read_quoted(spark, path, CUSTOMERS)


def sales_star_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the wide sales table, partitioned by month, and return it."""
    sales = wide_sales(ExtractStar.from_parquet(spark, sf_dir))
    return export_wide_sales(sales, TableStore.temporary(spark, "analysts"))


def trial_extract_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a 5% sample extract for trial loads and return row counts for each sampled customer row."""
    sample = sample_extract(Extract.from_parquet(spark, sf_dir))
    write_extract(sample, scratch_folder(spark, "trial-extract"))
    return count_rows_per_customer(sample)
