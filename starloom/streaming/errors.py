"""Sessionize the error log into bursts of closely spaced errors with the same step and error code."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.columns import alias_columns
from starloom.sources.store import Change, TableStore
from starloom.streaming.increments import MicroBatch, Subscription

BURST_TABLE = "error_bursts"
MAX_BURST_GAP = timedelta(minutes=5)

_ERROR_GROUP_KEY = ["step_name", "error_code"]
_SCHEMA = (
    "step_name string, error_code int, burst_start timestamp, burst_end timestamp, "
    "error_count bigint, first_batch_id bigint"
)


def error_bursts(store: TableStore) -> DataFrame:
    """Return all stored bursts, including those that are still open."""
    return store.read(BURST_TABLE, or_empty=_SCHEMA)


def _merge_bursts(bursts_df: DataFrame, group_id: Column) -> DataFrame:
    aggregates = alias_columns(
        burst_start=F.min("burst_start"),
        burst_end=F.max("burst_end"),
        error_count=F.sum("error_count"),
        first_batch_id=F.min("first_batch_id"),
    )
    return (
        bursts_df.withColumn("label", group_id)
        .groupBy(*_ERROR_GROUP_KEY, "label")
        .agg(*aggregates)
        .drop("label")
    )


def update_bursts(
    bursts_df: DataFrame, errors_df: DataFrame, max_gap: timedelta = MAX_BURST_GAP
) -> DataFrame:
    """Return the bursts updated with new errors, which may start, extend or merge bursts.

    Errors in the same tumbling window of length ``max_gap`` always share a burst, so they are pre-aggregated
    before the shuffle. The sort per error group then scales with the log's time span, not its row count.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    single_error_bursts_df = errors_df.selectExpr(
        *_ERROR_GROUP_KEY, "logged_at", "logged_at", "1L", "batch_id"
    ).toDF(*bursts_df.columns)
    preaggregated_df = _merge_bursts(
        single_error_bursts_df,
        F.expr(
            f"unix_micros(burst_start) - pmod(unix_micros(burst_start), {gap_micros})"
        ),
    )
    window = Window.partitionBy(*_ERROR_GROUP_KEY).orderBy("burst_start")
    max_previous_end = F.max(F.unix_micros("burst_end")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bursts_df.unionByName(preaggregated_df).withColumn(
        "after_pause", F.unix_micros("burst_start") - max_previous_end > gap_micros
    )
    return _merge_bursts(flagged_df, F.count_if("after_pause").over(window))


def subscribe_to_errors(
    errors_df: DataFrame, store: TableStore, max_gap: timedelta = MAX_BURST_GAP
) -> Subscription:
    """Create a subscription that updates the burst table from the error log."""

    def prepare_changes(micro_batch: MicroBatch) -> list[Change]:
        return [
            store.prepare(
                BURST_TABLE,
                update_bursts(error_bursts(store), micro_batch.rows, max_gap),
            )
        ]

    return Subscription(
        "error_bursts",
        errors_df.select(*_ERROR_GROUP_KEY, "logged_at", "batch_id"),
        store,
        prepare_changes,
    )
