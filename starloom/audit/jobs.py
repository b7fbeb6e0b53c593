"""Audit jobs that run on the ``etl_batch`` and ``etl_error_log`` tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.audit import analysis
from starloom.audit.log import BATCH_TABLE, ERROR_TABLE, AuditLog
from starloom.sources.store import TableStore
from starloom.sources.tables import FIRST_LOAD_AT, read_table


def _read_audit_tables(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, BATCH_TABLE), read_table(
        spark, source_dir, ERROR_TABLE
    )


def abandoned_batch_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark batches left RUNNING by killed loads as FAILED, and return the stored batch table."""
    batches, errors = _read_audit_tables(spark, sf_dir)
    audit = AuditLog(TableStore.temporary(spark, "audit"))
    audit.adopt(batches, errors)
    audit.fail_abandoned(FIRST_LOAD_AT)
    before = batches.selectExpr("batch_id", "status AS status_before")
    after = audit.batches().join(before, "batch_id")
    return after.withColumn("repaired", F.col("status") != F.col("status_before")).drop(
        "source_dir", "status_before"
    )


def batch_error_tally(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each batch's errors by type, alongside the error count of the feed's previous batch."""
    return analysis.count_errors_by_batch(*_read_audit_tables(spark, sf_dir))


def rejected_key_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each batch's rejected keys for the owners of the source system."""
    return analysis.build_rejected_key_lists(read_table(spark, sf_dir, ERROR_TABLE))


def rejected_key_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paginate the rejected keys, for batches with too many to fit in a single string."""
    return analysis.paginate_rejected_keys(read_table(spark, sf_dir, ERROR_TABLE))


def recurring_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order lines rejected by two or more full loads."""
    return analysis.find_recurring_rejects(*_read_audit_tables(spark, sf_dir))
