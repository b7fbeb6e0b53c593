"""The warehouse's batch table and error log.

A batch is committed as RUNNING before its load modifies any data, and its final status is committed
separately from the data, so a failure is recorded even though the failed step's changes are discarded.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.logic import map_code
from starloom.operators.columns import alias_columns
from starloom.operators.keys import generate_surrogate_key
from starloom.operators.parallel import run_concurrently
from starloom.sources.scratch import create_literal_df
from starloom.sources.store import Change, TableStore
from starloom.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

BATCH_TABLE = "etl_batch"
ERROR_TABLE = "etl_error_log"
BATCH_SCHEMA = f"{SCHEMAS[BATCH_TABLE]}, error_count bigint"

FULL, CUSTOMER_DELTA = "FULL", "CUSTOMER_DELTA"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
SUCCESS_WITH_ERRORS = "SUCCESS_WITH_ERRORS"
FAILED = "FAILED"
MAX_KEY_LENGTH = 200
MAX_MESSAGE_LENGTH = 4000
REPAIR_STEP = "BATCH_REPAIR"
REPAIR_MESSAGE = "Closed as failed: the load stopped without recording how it ended."


class StepFailed(RuntimeError):
    """Raised when a load step fails, with the original exception as its cause."""

    def __init__(
        self,
        step_name: str,
        source_key: str | None,
        error_code: int | None,
        cause: Exception,
    ) -> None:
        super().__init__(
            f"{step_name} failed{f' on {source_key}' if source_key else ''}: {cause}"
        )
        self.step_name = step_name
        self.source_key = source_key
        self.error_code = error_code


@contextmanager
def step(
    name: str, source_key: str | None = None, error_code: int | None = None
) -> Iterator[None]:
    """Wrap exceptions in ``StepFailed`` so the error log can identify the failing step.

    An exception's own ``source_key`` attribute takes precedence over the argument.
    """
    try:
        yield
    except StepFailed:
        raise
    except Exception as error:
        raise StepFailed(
            name, getattr(error, "source_key", source_key), error_code, error
        ) from error


@dataclass
class Batch:
    """A single load. ``started_at`` is the effective-from timestamp of the versions it creates."""

    batch_id: int
    started_at: datetime
    status: str = RUNNING
    _clock_start: float = field(default_factory=time.monotonic, repr=False)

    def now(self) -> datetime:
        """Return ``started_at`` plus the elapsed time. The result is in the past when replaying history."""
        return self.started_at + timedelta(
            seconds=int(time.monotonic() - self._clock_start)
        )


def with_error_counts(batches: DataFrame, errors: DataFrame) -> DataFrame:
    """Add a ``logged`` column with each batch's row count in ``errors``."""
    counts = errors.groupBy("batch_id").agg(F.count("*").alias("logged"))
    return batches.join(counts, "batch_id", "left").fillna(0, "logged")


class AuditLog:
    """Reads and writes the two audit tables of a store."""

    def __init__(self, store: TableStore) -> None:
        self._store = store

    def batches(self) -> DataFrame:
        """Read the batch table, which has one row per load."""
        return self._store.read(BATCH_TABLE, or_empty=BATCH_SCHEMA)

    def errors(self) -> DataFrame:
        """Read the error log, which has one row per rejected line, rejected file or failed step."""
        return self._store.read(ERROR_TABLE, or_empty=SCHEMAS[ERROR_TABLE])

    def adopt(self, batches: DataFrame, errors: DataFrame) -> None:
        """Import the audit history of earlier loads. New ids continue after the highest imported ids."""
        store = self._store
        batches_with_counts = with_error_counts(batches, errors).withColumnRenamed(
            "logged", "error_count"
        )
        batch_change, error_change = run_concurrently(
            store.spark,
            [
                lambda: store.prepare(
                    BATCH_TABLE, batches_with_counts, last=F.max("batch_id")
                ),
                lambda: store.prepare(ERROR_TABLE, errors, last=F.max("error_id")),
            ],
        )
        metadata = {
            "last_batch_id": batch_change.metrics["last"] or 0,
            "last_error_id": error_change.metrics["last"] or 0,
            "batches_open": True,
        }
        store.commit(batch_change, error_change, notes=metadata)

    @contextmanager
    def batch(
        self, feed_name: str, source_dir: str | None, started_at: datetime | None = None
    ) -> Iterator[Batch]:
        """Track the enclosed block as one batch, from RUNNING to its final status and error count."""
        with self.batch_series(
            feed_name, source_dir, [started_at or datetime.now(UTC)]
        ) as (batch,):
            yield batch

    @contextmanager
    def batch_series(
        self, feed_name: str, source_dir: str | None, start_times: Sequence[datetime]
    ) -> Iterator[list[Batch]]:
        """Track the enclosed block as one batch per start time. The batches succeed or fail together."""
        batches, batch_change = self.prepare_batches(
            feed_name, source_dir, start_times, RUNNING
        )
        self._store.commit(
            batch_change.noting({"batches_open": True, "open_errors": {}})
        )
        try:
            yield batches
        except Exception as error:
            self._close(batches, self._prepare_failure(batches, error))
            raise
        self._close(batches)

    def prepare_batches(
        self,
        feed_name: str,
        source_dir: str | None,
        start_times: Sequence[datetime],
        status: str,
    ) -> tuple[list[Batch], Change]:
        """Assign batch ids and write the new batch rows for the caller to commit."""
        first_id = self._store.note("last_batch_id", 0) + 1
        batches = [
            Batch(batch_id, started_at, status)
            for batch_id, started_at in enumerate(start_times, first_id)
        ]
        rows = [
            (
                b.batch_id,
                feed_name,
                source_dir,
                b.started_at,
                None if status == RUNNING else b.now(),
                status,
                0,
            )
            for b in batches
        ]
        change = self._store.prepare(
            BATCH_TABLE,
            create_literal_df(self._store.spark, rows, BATCH_SCHEMA),
            append=True,
        )
        return batches, change.noting({"last_batch_id": batches[-1].batch_id})

    def prepare_errors(self, batch: Batch, step_name: str, errors: DataFrame) -> Change:
        """Write error rows (``source_key``, ``error_code``, ``error_message``) for the caller to commit."""
        audit_columns = {
            "batch_id": F.lit(batch.batch_id),
            "logged_at": F.lit(batch.now()),
            "step_name": F.lit(step_name),
        }
        change = self._prepare_log_rows(errors.withColumns(audit_columns))
        logged_counts = Counter(self._store.note("open_errors")) + Counter(
            {str(batch.batch_id): change.row_count}
        )
        return change.noting({"open_errors": logged_counts})

    def fail_abandoned(self, failed_at: datetime) -> None:
        """Mark batches that are still RUNNING as FAILED, and add an error log entry for each.

        The caller must hold the load lease, which guarantees that none of these batches is still active.
        """
        if not self._store.note("batches_open"):
            return
        is_abandoned = F.col("status") == RUNNING
        error_columns = alias_columns(
            logged_at=F.lit(failed_at),
            step_name=F.lit(REPAIR_STEP),
            source_key=F.lit(None).cast("string"),
            error_code=F.lit(None),
            error_message=F.lit(REPAIR_MESSAGE),
        )
        error_change = self._prepare_log_rows(
            self.batches().filter(is_abandoned).select("batch_id", *error_columns)
        )
        errors = self.errors().unionByName(self._store.written_rows(error_change))
        repaired = with_error_counts(self.batches(), errors).withColumns(
            {
                "finished_at": F.when(is_abandoned, F.lit(failed_at)).otherwise(
                    F.col("finished_at")
                ),
                "status": F.when(is_abandoned, FAILED).otherwise(F.col("status")),
                "error_count": F.col("logged"),
            }
        )
        batch_change = self._store.prepare(BATCH_TABLE, repaired.drop("logged"))
        self._store.commit(error_change, batch_change, notes={"batches_open": False})
        logger.info("%d abandoned batch(es) marked as failed", error_change.row_count)

    def _prepare_log_rows(self, errors: DataFrame) -> Change:
        last_id = self._store.note("last_error_id", 0)
        log_entries = errors.select(
            *alias_columns(
                error_id=generate_surrogate_key(["batch_id", "source_key"], last_id),
                batch_id=F.col("batch_id").cast("bigint"),
                logged_at="logged_at",
                step_name="step_name",
                source_key=F.substring("source_key", 1, MAX_KEY_LENGTH),
                error_code=F.col("error_code").cast("int"),
                error_message=F.substring("error_message", 1, MAX_MESSAGE_LENGTH),
            )
        )
        change = self._store.prepare(
            ERROR_TABLE, log_entries, append=True, last=F.max("error_id")
        )
        return change.noting({"last_error_id": change.metrics["last"] or last_id})

    def _prepare_failure(self, batches: Sequence[Batch], error: Exception) -> Change:
        failure = (
            error
            if isinstance(error, StepFailed)
            else StepFailed("LOAD", None, None, error)
        )
        rows = [
            (
                None,
                b.batch_id,
                b.now(),
                failure.step_name,
                failure.source_key,
                failure.error_code,
                str(failure),
            )
            for b in batches
        ]
        return self._prepare_log_rows(
            create_literal_df(self._store.spark, rows, SCHEMAS[ERROR_TABLE])
        )

    def _close(self, batches: Sequence[Batch], failure: Change | None = None) -> None:
        """Commit each batch's final status. Errors were counted as they were committed, so the log is not scanned."""
        logged_counts = self._store.note("open_errors")
        error_counts = {
            b.batch_id: logged_counts.get(str(b.batch_id), 0) + bool(failure)
            for b in batches
        }
        for batch in batches:
            batch.status = (
                FAILED
                if failure
                else SUCCESS_WITH_ERRORS if error_counts[batch.batch_id] else SUCCESS
            )
            logger.info("batch %d ended as %s", batch.batch_id, batch.status)
        final_values = {
            "finished_at": {batch.batch_id: batch.now() for batch in batches},
            "status": {batch.batch_id: batch.status for batch in batches},
            "error_count": error_counts,
        }
        column_updates = {
            name: F.coalesce(map_code("batch_id", values), name)
            for name, values in final_values.items()
        }
        # The table has only one row per load, so coalesce it to a single file.
        batch_change = self._store.prepare(
            BATCH_TABLE, self.batches().withColumns(column_updates).coalesce(1)
        )
        self._store.commit(
            *filter(None, [failure, batch_change]), notes={"batches_open": False}
        )
