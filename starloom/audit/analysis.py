"""Load health analysis based on the audit tables.

The batch table has one row per load, so it grows with time but not with data volume, and windows over
it are small. The error log grows with data volume and can be heavily skewed toward a single bad load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import error_codes
from starloom.audit.log import FULL
from starloom.conform.fact import FACT_STEP
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.ordered import OrderedRows

KEYS_PER_PAGE = 10_000


def count_errors_by_batch(batches: DataFrame, errors: DataFrame) -> DataFrame:
    """Return each batch's error counts by type, its duration, and the error count of the feed's previous batch."""
    count_exprs = {
        "error_count": F.count("*"),
        "conversion_errors": F.count_if(
            F.col("error_code") == error_codes.UNREADABLE_VALUE
        ),
        "foreign_key_errors": F.count_if(
            F.col("error_code") == error_codes.OUTSIDE_CALENDAR
        ),
        "distinct_keys": F.count_distinct("source_key"),
    }
    error_counts = errors.groupBy("batch_id").agg(*alias_columns(**count_exprs))
    return (
        batches.drop("error_count")
        .join(error_counts, "batch_id", "left")
        .fillna(0, list(count_exprs))
        .select(
            "batch_id",
            "feed_name",
            "status",
            "error_count",
            "conversion_errors",
            "foreign_key_errors",
            *alias_columns(
                other_errors=F.expr(
                    "error_count - conversion_errors - foreign_key_errors"
                ),
                distinct_keys="distinct_keys",
                previous_error_count=F.lag("error_count").over(
                    Window.partitionBy("feed_name").orderBy("batch_id")
                ),
                duration_seconds=F.unix_seconds("finished_at")
                - F.unix_seconds("started_at"),
            ),
        )
    )


def paginate_rejected_keys(
    errors: DataFrame, keys_per_page: int = KEYS_PER_PAGE
) -> DataFrame:
    """Split each batch's sorted rejected keys into numbered, comma-separated pages of at most ``keys_per_page``.

    Prefer this for batches with very many errors: no task processes more than a slice of a batch.
    """
    keys = errors.filter("source_key IS NOT NULL").select(
        "batch_id", "source_key", "error_id"
    )
    numbered = OrderedRows(keys, ["batch_id"], ["source_key", "error_id"]).scan()
    page = F.expr(f"(position - 1) div {keys_per_page} + 1")
    return numbered.groupBy("batch_id", page.alias("page")).agg(
        *alias_columns(
            key_count=F.count("*"),
            source_keys=F.array_join(F.sort_array(F.collect_list("source_key")), ","),
        )
    )


def build_rejected_key_lists(
    errors: DataFrame, keys_per_page: int = KEYS_PER_PAGE
) -> DataFrame:
    """Concatenate each batch's pages into one string. The key sort is distributed; only the result is in one row."""
    pages = F.sort_array(F.collect_list(F.struct("page", "source_keys")))
    return (
        paginate_rejected_keys(errors, keys_per_page)
        .groupBy("batch_id")
        .agg(
            *alias_columns(
                key_count=F.sum("key_count"),
                source_keys=F.array_join(pages["source_keys"], ","),
            )
        )
    )


def find_recurring_rejects(batches: DataFrame, errors: DataFrame) -> DataFrame:
    """Find order lines rejected by two or more full loads, with their longest run of consecutive rejections."""
    full_loads = batches.filter(F.col("feed_name") == FULL).select(
        "batch_id",
        F.row_number()
        .over(Window.partitionBy("feed_name").orderBy("batch_id"))
        .alias("load_number"),
    )
    rejects_per_load = (
        errors.filter((F.col("step_name") == FACT_STEP) & F.isnotnull("source_key"))
        .groupBy("source_key", "batch_id")
        .agg(F.max(F.struct("logged_at", "error_id", "error_code")).alias("latest"))
    )
    # Gaps and islands: load_number minus the key's row number is constant across consecutive loads.
    island_id = F.col("load_number") - F.row_number().over(
        Window.partitionBy("source_key").orderBy("load_number")
    )
    islands = (
        lookup(rejects_per_load, full_loads, "batch_id", "inner")
        .withColumn("run", island_id)
        .groupBy("source_key", "run")
        .agg(
            *alias_columns(
                loads=F.count("*"),
                first=F.min("batch_id"),
                last=F.max("batch_id"),
                latest=F.max("latest"),
            )
        )
    )
    rejects_per_key = islands.groupBy("source_key").agg(
        *alias_columns(
            load_count=F.sum("loads"),
            first_batch_id=F.min("first"),
            last_batch_id=F.max("last"),
            longest_run=F.max("loads"),
            latest_error_code=F.max("latest")["error_code"],
        )
    )
    return rejects_per_key.filter("load_count >= 2")
