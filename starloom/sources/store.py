"""Parquet tables with atomic commits.

Spark writes each change to a new folder. It becomes visible when a numbered JSON manifest listing
every table's folders is created under ``_commits``. A commit can span multiple tables, a job that
fails before committing changes none of them, and readers keep the snapshot they started with.
Files are never overwritten or deleted; ``unused_folders`` lists what a retention job can remove.

Updates are merge-on-read: they are appended to a side table, ``<table>_recent``, which overrides the base
table. Write cost therefore scales with the rows changed, and ``tidy`` compacts the side table once it is large.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.tallies import find_heavy_hitters
from starloom.sources.files import Folder
from starloom.sources.scratch import (
    materialize,
    create_empty_df,
    scratch_folder,
    write_with_metrics,
)

# Broadcast a side table's keys up to this many rows (about 80 MB) to avoid shuffling the base table on read.
RECENT_ROWS = 1_000_000
# Compacting an unpartitioned table requires a full rewrite, so its side table may grow to this fraction of it.
COMPACTION_THRESHOLD = 0.25
# Number of appended segments in one generation that are merged into a single segment of the next.
MERGE_FAN_IN = 16

_RECENT_SUFFIX = "_recent"


class ConcurrentWriteError(RuntimeError):
    """Another process committed to the store since this one last read its state."""


@dataclass(frozen=True)
class Change:
    """A staged change to one table: written, but not visible until committed.

    The new state consists of the ``kept`` and ``written`` folders. ``kept_rows`` is None if unknown.
    When ``appends`` is False, the change also supersedes the updates in the side table.
    """

    table: str
    schema: StructType
    partition_by: str | None
    kept: tuple[str, ...]
    kept_rows: int | None
    written: tuple[str, ...]
    metrics: Mapping[str, Any]
    appends: bool = True
    sorted_by: str | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        return self.metrics["row_count"]

    @property
    def written_partitions(self) -> list[str]:
        return [path.rpartition("=")[2] for path in self.written]

    def noting(self, notes: Mapping[str, Any]) -> Change:
        """Return a copy of this change that also sets the given metadata in the same commit."""
        return replace(self, notes={**self.notes, **notes})

    def replacing_partitions(self, partition_values: Collection[object]) -> Change:
        """Return this append as an overwrite of the given partitions."""
        dropped_partitions = {
            f"{self.partition_by}={value}" for value in partition_values
        }
        kept_folders = tuple(
            path
            for path in self.kept
            if path.rpartition("/")[2] not in dropped_partitions
        )
        return (
            self
            if kept_folders == self.kept
            else replace(self, kept=kept_folders, kept_rows=None)
        )


@dataclass(frozen=True)
class TableSubset:
    """A materialized subset of one table ``folder``, for readers that need none of its other rows."""

    folder: str
    rows: DataFrame


def recent_table(table: str) -> str:
    """Return the name of the side table that holds a table's recent updates."""
    return table + _RECENT_SUFFIX


def _commit_file(number: int) -> str:
    return f"{number:012d}.json"


class TableStore:
    """Manages the tables under a root folder and small JSON metadata (notes), such as the last assigned key."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._committing = Lock()
        self._state = {"number": 0, "tables": {}, "notes": {}}
        self.refresh()

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in shared scratch storage."""
        return cls(spark, scratch_folder(spark, label))

    def refresh(self) -> None:
        """Load the latest commit using exponential search, since streams create too many commits to list."""
        with self._committing:
            latest, stride = self.commit_number, 1
            while stride:
                found = self._commits.holds(_commit_file(latest + stride))
                latest, stride = (
                    (latest + stride, stride * 2) if found else (latest, stride // 2)
                )
            if latest > self.commit_number:
                self._state = json.loads(self._commits.read_text(_commit_file(latest)))

    @property
    def commit_number(self) -> int:
        return self._state["number"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def note(self, name: str, default: Any = None) -> Any:
        """Return the committed value of a metadata entry."""
        return self._state["notes"].get(name, default)

    def folders(self, table: str) -> tuple[str, ...]:
        """Return the table's current data folders, relative to ``<root>/<table>``."""
        return tuple(self._state["tables"].get(table, {}).get("folders", ()))

    def row_count(self, table: str) -> int:
        """Return the base table's row count, excluding its side table. Uses commit metadata when available."""
        recorded_count = self._recorded_rows(table)
        return self._stored(table).count() if recorded_count is None else recorded_count

    def read(
        self,
        table: str,
        or_empty: StructType | str | None = None,
        excerpt: TableSubset | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot. If ``or_empty`` provides a schema, a missing table reads as empty.

        An ``excerpt`` replaces its folder while the table still references it. Later appends and updates still apply.
        """
        if table not in self._state["tables"]:
            if or_empty is None:
                raise KeyError(f"no table {table} in {self.root}")
            return create_empty_df(self.spark, or_empty)
        folders = self.folders(table)
        side_table = recent_table(table)
        if excerpt and excerpt.folder in folders:
            rows = self._stored(
                table, [path for path in folders if path != excerpt.folder]
            ).unionByName(excerpt.rows)
        else:
            rows = self._stored(table)
        if not self.folders(side_table):
            return rows
        key = self.note(f"key:{table}")
        updates_df = self._stored(side_table)
        keys_df = updates_df.select(*key)
        unchanged_df = rows.join(
            (
                F.broadcast(keys_df)
                if self.row_count(side_table) <= RECENT_ROWS
                else keys_df
            ),
            key,
            "left_anti",
        )
        versioned_df = updates_df.withColumn(
            "_latest", F.max("_commit").over(Window.partitionBy(*key))
        )
        return unchanged_df.selectExpr(*rows.columns).union(
            versioned_df.filter("_commit = _latest").selectExpr(*rows.columns)
        )

    def excerpt(
        self, table: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> TableSubset | None:
        """Filter and materialize the table's first folder, which holds its initial load or latest rewrite."""
        base_folders = self.folders(table)[:1]
        return (
            TableSubset(
                base_folders[0],
                materialize(filter_fn(self._stored(table, base_folders))).rows,
            )
            if base_folders
            else None
        )

    def written_rows(self, change: Change) -> DataFrame:
        """Read the rows written by a staged change, for validation before the commit."""
        return self._scan(change.table, change.schema, change.written)

    def preview(self, *changes: Change) -> TableStore:
        """Return a view of the store with the changes applied, to validate full tables before the commit."""
        preview_store = copy(self)
        preview_store._state = self._after(changes, {})
        return preview_store

    def prepare(
        self,
        table: str,
        rows: DataFrame,
        append: bool = False,
        partition_by: str | None = None,
        sorted_by: str | None = None,
        generation: int = 0,
        rebalance: bool = True,
        **metrics: Column,
    ) -> Change:
        """Stage an overwrite or append, collecting ``metrics`` during the write.

        Sorting files on the ``sorted_by`` column lets lookups on that column skip most Parquet pages.
        """
        segment = f"segment=s{generation}-{uuid4().hex}"
        path = f"{self.root}/{table}/{segment}"
        if partition_by is None:
            rows = rows.orderBy(sorted_by) if sorted_by else rows
            metric_values = write_with_metrics(
                rows, path, metrics, is_sorted=bool(sorted_by)
            )
            written_folders = (segment,) if metric_values["row_count"] else ()
        else:
            # Rebalancing produces well-sized files per partition and splits skewed partitions across tasks.
            rows = rows.hint("rebalance", partition_by) if rebalance else rows
            rows = (
                rows.sortWithinPartitions(partition_by, sorted_by)
                if sorted_by
                else rows
            )
            metric_values = write_with_metrics(
                rows,
                path,
                metrics,
                partition_by=partition_by,
                is_sorted=bool(sorted_by),
            )
            written_folders = tuple(
                f"{segment}/{name}"
                for name in Folder(self.spark, path).names()
                if "=" in name
            )
        kept_folders, kept_rows = (
            (self.folders(table), self._recorded_rows(table)) if append else ((), 0)
        )
        return Change(
            table,
            rows.schema,
            partition_by,
            kept_folders,
            kept_rows,
            written_folders,
            metric_values,
            append,
            sorted_by,
        )

    def prepare_update(self, table: str, rows: DataFrame, key: Sequence[str]) -> Change:
        """Stage an upsert that replaces all existing rows with the same ``key`` and partition."""
        table_meta = self._state["tables"][table]
        columns = StructType.fromJson(table_meta["schema"]).names
        versioned_df = rows.selectExpr(*columns, f"{self.commit_number}L AS _commit")
        change = self.prepare(
            recent_table(table),
            versioned_df,
            True,
            table_meta["partition_by"],
            table_meta.get("sorted_by"),
        )
        # Include the partition column in the key so partition pruning also applies to the side table.
        return change.noting(
            {f"key:{table}": [*filter(None, [table_meta["partition_by"]]), *key]}
        )

    def prepare_rewrite(self, table: str, parts: Sequence[DataFrame]) -> Change:
        """Stage a full rewrite, writing ``parts`` sequentially. They come from the table, so rebalancing is skipped."""
        table_meta = self._state["tables"][table]
        layout = table_meta["partition_by"], table_meta.get("sorted_by")
        changes = [
            self.prepare(table, rows, False, *layout, rebalance=False) for rows in parts
        ]
        written_folders = tuple(path for change in changes for path in change.written)
        return replace(
            changes[0],
            written=written_folders,
            metrics={"row_count": sum(change.row_count for change in changes)},
        )

    def commit(self, *changes: Change, notes: Mapping[str, Any] | None = None) -> None:
        """Commit the changes and metadata atomically."""
        with self._committing:
            state = self._after(changes, notes or {})
            if not self._commits.create_text(
                _commit_file(state["number"]), json.dumps(state)
            ):
                raise ConcurrentWriteError(
                    f"commit {state['number']} of {self.root} was made by another process"
                )
            self._state = state

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        sorted_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed table."""
        self.commit(self.prepare(table, rows, False, partition_by, sorted_by))
        return self.read(table)

    def compact(self, table: str) -> None:
        """Rewrite a table into well-sized files, merging in its recent updates."""
        table_meta = self._state["tables"][table]
        self.replace(
            table,
            self._regrouped(table, self.read(table)),
            table_meta["partition_by"],
            table_meta.get("sorted_by"),
        )

    def tidy(self, table: str) -> None:
        """Compact a frequently appended table as needed to keep reads fast. Usually a no-op.

        A large side table is merged into its base table. Segments after the first use tiered compaction
        by generation, which keeps both the segment count and write amplification logarithmic.
        """
        if table.endswith(_RECENT_SUFFIX) and self.row_count(table) > RECENT_ROWS:
            self._fold(table.removesuffix(_RECENT_SUFFIX))
        segments_by_generation = defaultdict(list)
        for segment in list(
            dict.fromkeys(path.partition("/")[0] for path in self.folders(table))
        )[1:]:
            segments_by_generation[
                int(segment.removeprefix("segment=s").rpartition("-")[0] or 0)
            ].append(segment)
        for generation, segments in segments_by_generation.items():
            if len(segments) >= MERGE_FAN_IN:
                self._merge(table, segments, generation + 1)

    def unused_folders(self, table: str) -> list[str]:
        """List the table's segments that the latest commit does not reference (superseded or never committed)."""
        active_segments = {path.partition("/")[0] for path in self.folders(table)}
        folder = Folder(self.spark, f"{self.root}/{table}")
        return [
            f"{folder.path}/{name}"
            for name in folder.names()
            if name not in active_segments
        ]

    def _after(
        self, changes: Sequence[Change], notes: Mapping[str, Any]
    ) -> dict[str, Any]:
        tables = dict(self._state["tables"])
        all_notes = {**self._state["notes"], **notes}
        for change in changes:
            all_notes.update(change.notes)
            tables[change.table] = {
                "schema": change.schema.jsonValue(),
                "partition_by": change.partition_by,
                "sorted_by": change.sorted_by,
                "folders": [*change.kept, *change.written],
                "rows": (
                    None
                    if change.kept_rows is None
                    else change.kept_rows + change.row_count
                ),
            }
            if (
                not change.appends
                and (side_table := recent_table(change.table)) in tables
            ):
                tables[side_table] = {**tables[side_table], "folders": [], "rows": 0}
        return {"number": self.commit_number + 1, "tables": tables, "notes": all_notes}

    def _regrouped(self, table: str, rows: DataFrame) -> DataFrame:
        """Rebalance rows across tasks, unless writing them to the table already requires a shuffle."""
        table_meta = self._state["tables"][table]
        return (
            rows
            if table_meta["partition_by"] or table_meta.get("sorted_by")
            else rows.hint("rebalance")
        )

    def _prepare_like(self, table: str, rows: DataFrame, generation: int = 0) -> Change:
        table_meta = self._state["tables"][table]
        layout = table_meta["partition_by"], table_meta.get("sorted_by")
        return self.prepare(
            table, self._regrouped(table, rows), True, *layout, generation
        )

    def _merge(self, table: str, segments: Collection[str], generation: int) -> None:
        merged_folders = {
            path for path in self.folders(table) if path.partition("/")[0] in segments
        }
        change = self._prepare_like(
            table, self._stored(table, merged_folders), generation
        )
        kept_rows = (
            None if change.kept_rows is None else change.kept_rows - change.row_count
        )
        kept_folders = tuple(path for path in change.kept if path not in merged_folders)
        self.commit(replace(change, kept=kept_folders, kept_rows=kept_rows))

    def _fold(self, table: str) -> None:
        """Compact the partitions with the most updates, until few updates remain in the side table."""
        side_table = recent_table(table)
        partition_by = self._state["tables"][table]["partition_by"]
        if partition_by is None:
            if self.row_count(side_table) > COMPACTION_THRESHOLD * self.row_count(
                table
            ):
                self.compact(table)
            return
        hot_partitions, remaining_count = find_heavy_hitters(
            self._stored(side_table), partition_by, RECENT_ROWS // 2
        )
        base_change = self._prepare_like(
            table, self.read(table).filter(F.col(partition_by).isin(hot_partitions))
        )
        side_change = self._prepare_like(
            side_table, self._stored(side_table, ())
        ).replacing_partitions(hot_partitions)
        self.commit(
            base_change.replacing_partitions(hot_partitions),
            replace(side_change, kept_rows=remaining_count),
        )

    def _stored(self, table: str, folders: Collection[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        return self._scan(
            table, schema, self.folders(table) if folders is None else folders
        )

    def _recorded_rows(self, table: str) -> int | None:
        return self._state["tables"].get(table, {}).get("rows", 0)

    def _scan(
        self, table: str, schema: StructType, folders: Collection[str]
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        base_path = f"{self.root}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{path}" for path in folders)).selectExpr(
            *schema.names
        )
