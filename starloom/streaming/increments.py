"""Apply streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.joins import prefilter_for_join, filter_by_keys
from starloom.plans.lease import require_no_active_load
from starloom.sources.scratch import scratch_scope
from starloom.sources.store import Change, TableStore

logger = logging.getLogger(__name__)

# Micro-batches with up to this many rows use key lookups instead of a full scan of the stored files.
KEY_LOOKUP_MAX_ROWS = 1000


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: TableStore,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on new rows every ``interval`` (e.g. '1 minute') or, if it is None, until caught up.

    The checkpoint is stored alongside the store's tables, so restarting with the same name resumes the stream.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.root}/_streams/{name}").start()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch."""

    rows: DataFrame
    row_count: int
    _keys: dict[str, list] = field(default_factory=dict)

    def narrow(self, table_df: DataFrame, join_key: str) -> DataFrame:
        """Prefilter a large table to rows that may match this micro-batch, to avoid shuffling the whole table.

        If the table is sorted by ``join_key``, a small micro-batch reads only the pages that contain its keys.
        """
        if self.row_count > KEY_LOOKUP_MAX_ROWS:
            return prefilter_for_join(table_df, self.rows, join_key, self.row_count)
        if join_key not in self._keys:
            self._keys[join_key] = sorted(
                {row[0] for row in self.rows.select(join_key).dropna().collect()}
            )
        return filter_by_keys(table_df, join_key, self._keys[join_key])


@dataclass(frozen=True)
class Subscription:
    """Connects a ``stream`` to a ``store`` through a ``prepare`` callback that stages each micro-batch's changes."""

    name: str
    stream: DataFrame
    store: TableStore
    prepare: Callable[[MicroBatch], Sequence[Change]]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new rows every ``interval``. If it is None, process the available data and stop."""
        return start_stream(self.stream, self.apply, self.store, self.name, interval)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes with its ID, since Spark replays batches not checkpointed as complete."""
        note_key = f"increment:{self.name}"
        require_no_active_load(self.store)
        last_batch_id = self.store.note(note_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.name} lost its position: it is at increment {batch_id}, its tables at {last_batch_id}"
            )
        if batch_id == last_batch_id:
            return
        micro_batch = MicroBatch(batch_df, batch_df.count())
        with scratch_scope():
            changes = self.prepare(micro_batch) if micro_batch.row_count else ()
            self.store.commit(*changes, notes={note_key: batch_id})
        for change in changes:
            self.store.tidy(change.table)
        logger.info(
            "%s: increment %d applied, %d row(s)",
            self.name,
            batch_id,
            micro_batch.row_count,
        )
