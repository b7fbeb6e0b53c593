"""Slowly changing dimensions (SCD): compute the inserts and updates from a source to a target dimension.

Both operators return changed rows only. New rows have a null surrogate key, which is assigned
on write. An unchanged source produces no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.logic import any_column_differs, yes_no_flag

END_OF_TIME = datetime(9999, 12, 31, tzinfo=UTC)


def scd1_changes(
    target: DataFrame, source: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return SCD Type 1 upserts: ``source`` rows that are new or differ from their ``target`` row in any column."""
    attributes = [name for name in source.columns if name != natural_key]
    existing = target.select(
        natural_key, surrogate_key, F.struct(*attributes).alias("_stored")
    )
    is_changed = F.isnull(surrogate_key)
    if attributes:
        is_changed |= any_column_differs(
            attributes, [f"_stored.{name}" for name in attributes]
        )
    return source.join(existing, natural_key, "left").filter(is_changed).drop("_stored")


def build_versions(
    snapshots: DataFrame,
    natural_key: str,
    tracked_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Convert each natural key's snapshots into versions with contiguous half-open validity intervals.

    A snapshot has ``effective_from`` and the ``tracked_cols``. It opens a version if it is the first for
    its key or differs from the previous one. A key has at most one snapshot per load, so window partitions
    are bounded by the number of loads, regardless of how many source rows the key has.
    """
    window = Window.partitionBy(natural_key).orderBy(*order_by)
    tracked_values = F.struct(*tracked_cols)
    flagged = snapshots.withColumn(
        "_opens", ~F.lag(tracked_values).over(window).eqNullSafe(tracked_values)
    )
    next_effective_from = F.lead("effective_from").over(window)
    return flagged.filter("_opens").select(
        natural_key,
        F.row_number().over(window).alias("version"),
        *(
            name
            for name in snapshots.columns
            if name not in (natural_key, "effective_from")
        ),
        "effective_from",
        F.coalesce(next_effective_from, F.lit(END_OF_TIME)).alias("effective_to"),
        yes_no_flag(next_effective_from.isNull()).alias("is_current"),
    )


def scd2_initial_versions(snapshots: DataFrame, surrogate_key: str) -> DataFrame:
    """Return SCD Type 2 versions for a single load into an empty dimension, which needs no sort or comparison."""
    initial_values = {
        surrogate_key: None,
        "version": 1,
        "effective_to": END_OF_TIME,
        "is_current": "Y",
    }
    return snapshots.withColumns(
        {name: F.lit(value) for name, value in initial_values.items()}
    )


def scd2_changes(
    current: DataFrame,
    snapshots: DataFrame,
    natural_key: str,
    surrogate_key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return SCD Type 2 changes: the ``current`` versions closed by later snapshots, and the new versions.

    ``snapshots`` may span several loads, identified by ``load_batch_id``; all are applied in one
    shuffle. A row's ``load_batch_id`` is set to the load that last opened or closed it.
    """
    existing = current.select(
        surrogate_key, *snapshots.columns, F.col("version").alias("_stored_version")
    )
    window = Window.partitionBy(natural_key).orderBy("load_batch_id")
    versions = build_versions(
        existing.unionByName(snapshots, allowMissingColumns=True),
        natural_key,
        tracked_cols,
        ["load_batch_id"],
    )
    version_offset = F.coalesce(F.first("_stored_version").over(window) - 1, F.lit(0))
    return (
        versions.withColumns(
            {
                "version": F.col("version") + version_offset,
                "load_batch_id": F.coalesce(
                    F.lead("load_batch_id").over(window), "load_batch_id"
                ),
            }
        )
        .filter("_stored_version IS NULL OR is_current = 'N'")
        .drop("_stored_version")
    )
