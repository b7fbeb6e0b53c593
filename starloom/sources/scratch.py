"""Intermediate tables, stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Rows per Parquet page in sorted files. A point lookup reads one page.
SORTED_PAGE_ROWS = 2000
# Most stored data is high-cardinality text, such as IDs and timestamps, which Snappy barely compresses.
COMPRESSION = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so long-running applications don't leak them."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder shared by all executors, retained until its scope or the application ends."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.gettempdir()
    folder = TemporaryFolder(spark, shared_dir, f"starloom-{label}")
    if (cleanup := _scope.get()) is not None:
        cleanup.callback(folder.discard)
    return folder.path


def observed(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``row_count`` and the given aggregates during the next action."""
    observation = Observation()
    aggregates = (
        metric.alias(name)
        for name, metric in {"row_count": F.count("*"), **metrics}.items()
    )
    return rows.observe(observation, *aggregates), observation


def write_with_metrics(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    keep: Column | None = None,
    partition_by: str | None = None,
    is_sorted: bool = False,
) -> dict[str, Any]:
    """Write Parquet to a new folder and return ``row_count`` and the ``metrics`` observed during the write."""
    observed_df, observation = observed(rows, **metrics)
    options = {"parquet.page.row.count.limit": SORTED_PAGE_ROWS} if is_sorted else {}
    output_df = observed_df if keep is None else observed_df.filter(keep)
    output_df.write.options(**options).parquet(
        path, partitionBy=partition_by, compression=COMPRESSION
    )
    return observation.get


@dataclass(frozen=True)
class Materialized:
    """A DataFrame read back from storage, with the metrics collected while writing it."""

    rows: DataFrame
    metrics: Mapping[str, Any]

    @property
    def row_count(self) -> int:
        return self.metrics["row_count"]


def materialize(
    rows: DataFrame, keep: Column | None = None, **metrics: Column
) -> Materialized:
    """Write a DataFrame to scratch storage for reuse, truncating its lineage.

    Metrics cover all input rows. If the ``keep`` predicate is given, only matching rows are written.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'rows')}/data"
    metric_values = write_with_metrics(rows, path, metrics, keep)
    return Materialized(spark.read.schema(rows.schema).parquet(path), metric_values)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.simpleString()
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS {row_type}) AS nothing) LIMIT 0"
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame that is embedded in the query plan and needs no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], names=struct_type.names),
        struct_type,
    )
