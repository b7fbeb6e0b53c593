"""Helpers for reading and preparing document tables, shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.scratch import Materialized, materialize

# Broadcast tables have only a few numeric columns, so this limit keeps them within tens of megabytes.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which can be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns."""
    return docs_df.select(F.col("doc_id").cast("bigint"), sanitize_text(), *extra_cols)


def compute_task_count(rows: DataFrame, total_work: int, work_per_task: int) -> int:
    """Return the number of tasks needed for ``total_work``, with the session's shuffle partition count as a minimum."""
    return max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        -(-total_work // work_per_task),
    )


def checkpointed(rows: DataFrame, **metrics: Column) -> Materialized:
    """Write the DataFrame to the shared checkpoint directory and clean up its upstream shuffle files.

    Spark would otherwise retain those files until garbage collection runs, so a multi-step job
    would need disk space for all of its shuffles at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(table: Materialized, columns: str = "*") -> DataFrame:
    """Select ``columns``, adding a broadcast hint if the table has at most ``BROADCAST_ROWS`` rows.

    The selected columns should be narrow. Larger tables fall back to a shuffle join.
    """
    df = table.rows.select(columns)
    return F.broadcast(df) if table.row_count <= BROADCAST_ROWS else df


def exclude_docs(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
    excluded_ids = checkpointed(excluded_df.select("doc_id"))
    return docs_df.join(
        broadcast_if_small(excluded_ids),
        docs_df["doc_id"] == excluded_ids.rows["doc_id"],
        "left_anti",
    )


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ID cannot be referenced and are dropped. Among rows with the same ID, the one whose
    text sorts last is kept. Text is shuffled only for rows with duplicate IDs.
    """
    docs_df = docs_df.filter("doc_id IS NOT NULL")
    duplicate_ids = checkpointed(
        docs_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.row_count:
        return docs_df
    ids_df = broadcast_if_small(duplicate_ids)
    join_condition = docs_df["doc_id"] == duplicate_ids.rows["doc_id"]
    duplicates_df = docs_df.join(ids_df, join_condition, "left_semi").select(
        F.struct("*").alias("row")
    )
    deduplicated_df = duplicates_df.groupBy("row.doc_id").agg(
        F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    )
    return docs_df.join(ids_df, join_condition, "left_anti").union(
        deduplicated_df.select("row.*")
    )
