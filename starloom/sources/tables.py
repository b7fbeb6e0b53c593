"""Read the Parquet tables in a source folder with explicit schemas.

Source timestamps have no time zone and are interpreted as UTC.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import literal_path
from starloom.sources.layouts import CUSTOMERS, LAYOUTS, ORDERS

# Initial load time of the folder's raw_ tables. Its feeds, updates and deliveries arrive later.
FIRST_LOAD_AT = datetime(2019, 7, 1, 2, tzinfo=UTC)

SCHEMAS = {
    **{f"raw_{name}": layout.schema for name, layout in LAYOUTS.items()},
    "customer_feed": f"feed_at timestamp, {CUSTOMERS.schema}",
    "order_updates": f"update_id bigint, extracted_at timestamp, {ORDERS.schema}",
    "landing_lines": "line_id bigint, file_id bigint, layout string, line_no int, line string",
    "etl_batch": (
        "batch_id bigint, feed_name string, source_dir string, started_at timestamp, "
        "finished_at timestamp, status string"
    ),
    "etl_error_log": (
        "error_id bigint, batch_id bigint, logged_at timestamp, step_name string, "
        "source_key string, error_code int, error_message string"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: object
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream that processes each file once, as it arrives.

    Each large micro-batch requires a scan of the stored tables, so a backlog is processed as a single
    micro-batch unless the file source ``options`` set ``maxBytesPerTrigger``.
    """
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    pattern = literal_path(folder) + f"/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)
