"""Orchestration of warehouse loads.

Every step commits independently and is idempotent, so any failure can be recovered by rerunning the
load: completed steps are no-ops and the incomplete step restarts from the beginning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import error_codes
from starloom.audit.log import (
    CUSTOMER_DELTA,
    FULL,
    SUCCESS_WITH_ERRORS,
    AuditLog,
    Batch,
    step,
)
from starloom.conform.calendar import DATE_TABLE, STANDARD_CALENDAR, Calendar
from starloom.conform.customers import get_feed_rows_after
from starloom.conform.dimensions import CUSTOMER, PRODUCT, SELLER, union_keys
from starloom.conform.fact import FACT_STEP, FACT_TABLE
from starloom.conform.fulfilment import ORDER_FACT_TABLE
from starloom.conform.star import StoredStar
from starloom.operators.parallel import run_concurrently
from starloom.plans.backfill import backfill_customers
from starloom.plans.dimensions import (
    DIMENSION_STEPS,
    MemberCounts,
    current_keys,
    customers_loaded_at,
    extend_calendar,
    merge_change_files,
)
from starloom.plans.fact import (
    LineCounts,
    merge_sales,
    rekey_late_members,
    screen_lines,
    with_dimension_keys,
)
from starloom.plans.fulfilment import merge_orders
from starloom.plans.lease import LeaseSettings, load_lease
from starloom.plans.read_ahead import ReadAhead, ids_digest, read_ahead
from starloom.plans.staging import (
    STAGE_STEP,
    StagedExtract,
    commit_staged,
    copy_changes,
    copy_extract,
    read_staged_extract,
)
from starloom.quality.gate import LoadRejectedError, GateResult
from starloom.sources.change_sources import ChangeSource, ExternalChangeSource
from starloom.sources.extract import Extract
from starloom.sources.layouts import CUSTOMERS
from starloom.sources.locations import (
    DELTA_DIR,
    LANDING_DIR,
    RAW_DIR,
    LandedSource,
    ParquetSource,
    Source,
)
from starloom.sources.scratch import create_literal_df, scratch_scope
from starloom.sources.store import TableSubset, TableStore

STAR_TABLES = (FACT_TABLE, DATE_TABLE, *DIMENSION_STEPS)
STATISTICS_TABLE = "table_statistics"

QualityGate = Callable[[Extract], GateResult]


class UnknownSourceError(ValueError):
    """Raised when a load requests a location outside the warehouse's configured sources."""


@dataclass(frozen=True)
class LoadResult:
    """Summary of a completed load. A failed load raises instead, after its batch is marked FAILED."""

    batches: list[Batch]
    members: Mapping[str, MemberCounts] = field(default_factory=dict)
    lines: LineCounts | None = None

    @property
    def code(self) -> int:
        """Exit code: 0 for a clean load, 2 if any lines or files were rejected."""
        return (
            2
            if any(batch.status == SUCCESS_WITH_ERRORS for batch in self.batches)
            else 0
        )


class Warehouse:
    """A star schema persisted in ``store`` and loaded only from the configured ``sources``."""

    def __init__(
        self,
        store: TableStore,
        sources: Mapping[str, Source | ChangeSource],
        calendar: Calendar = STANDARD_CALENDAR,
        lease_terms: LeaseSettings = LeaseSettings(),
    ) -> None:
        self.store = store
        self.sources = sources
        self.calendar = calendar
        self.lease_terms = lease_terms
        self.audit = AuditLog(store)

    @classmethod
    def temporary(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Create an empty warehouse in the shared scratch area, with a folder's extract and delivery as its sources."""
        sources = {RAW_DIR: ParquetSource(folder), LANDING_DIR: LandedSource(folder)}
        return cls(TableStore.temporary(spark, "warehouse"), sources)

    def star(self) -> StoredStar:
        """Return the current state of the star schema for reporting."""
        return StoredStar(self.store)

    def known_keys(self) -> DataFrame:
        """Return the seller, product and customer natural keys, without attributes, for validating new extracts."""
        dimensions = {"seller": SELLER, "product": PRODUCT, "customer": CUSTOMER}
        return union_keys(
            **{
                name: current_keys(self.store, dim).select(dim.natural_key)
                for name, dim in dimensions.items()
            }
        )

    def full_load(
        self,
        source: str = RAW_DIR,
        started_at: datetime | None = None,
        gate: QualityGate | None = None,
    ) -> LoadResult:
        """Run the nightly load as one audited batch: stage the extract, merge the dimensions, then merge the fact table.

        If the extract fails the ``gate``, ``LoadRejectedError`` is raised, with no batch opened and no table changed.
        """
        extract_source = self._source(source, Source)

        def stage_input() -> StagedExtract:
            return copy_extract(self.store, extract_source.open(self.store.spark))

        with self._admitted(FULL, source, started_at, stage_input, gate) as (
            batch,
            staged,
        ):
            member_counts = self._load_dimensions(
                [*DIMENSION_STEPS, DATE_TABLE], batch, staged.extract
            )
            line_counts = self._load_fact(batch, staged)
            with step(STATISTICS_TABLE.upper()):
                self._refresh_statistics(batch)
        return LoadResult([batch], member_counts, line_counts)

    def load_dimensions(
        self,
        tables: Sequence[str],
        extract: Extract,
        source: str = RAW_DIR,
        started_at: datetime | None = None,
    ) -> LoadResult:
        """Merge only the named dimensions from an extract, as a batch between full loads."""
        with self._batch("DIMENSIONS", source, started_at) as batch:
            if extract.refusals is not None:
                self.store.commit(
                    self.audit.prepare_errors(batch, STAGE_STEP, extract.refusals)
                )
            member_counts = self._load_dimensions(tables, batch, extract)
        return LoadResult([batch], member_counts)

    def read_ahead(self, source: str, orders: DataFrame) -> ReadAhead:
        """Scan ``orders`` and the customer history once for all pending files in a change source. No table is modified."""
        delivery = self._source(source, ExternalChangeSource).delivery(
            self.store.spark, None
        )
        return read_ahead(self.store, delivery.records(CUSTOMERS.name), orders)

    def load_changes(
        self,
        source: str = DELTA_DIR,
        file: str | None = None,
        started_at: datetime | None = None,
        gate: QualityGate | None = None,
        orders: DataFrame | None = None,
        ahead: ReadAhead | None = None,
    ) -> LoadResult:
        """Apply one ``file`` from a change source, or all of its files, as a single batch, even if there are no rows.

        A malformed file fails the batch without changing any version. The ``gate`` receives a customers-only extract.
        Rows are dated using ``orders``, which defaults to those of the last full load. Passing data prefetched for the
        same orders as ``ahead`` avoids rescanning the orders and customer history, and never changes the result.
        """
        change_source = self._source(source, ChangeSource)
        if file is not None and not {"", ".."}.isdisjoint(file.split("/")):
            raise UnknownSourceError(f"{file!r} is not within {source}")

        def stage_input() -> StagedExtract:
            return copy_changes(
                self.store,
                change_source.changes(self.store.spark, file),
                ids=ids_digest(),
            )

        with self._admitted(CUSTOMER_DELTA, source, started_at, stage_input, gate) as (
            batch,
            staged,
        ):
            feed = staged.extract.customers.withColumn(
                "feed_at", F.lit(batch.started_at)
            )
            if ahead and ahead.covers(
                staged.changes["customers"].metrics["ids"], orders
            ):
                return self._merge_changes(
                    [batch], feed, staged, ahead.orders, ahead.members
                )
            return self._merge_changes([batch], feed, staged, orders)

    def record_empty_changes(self, source: str = DELTA_DIR) -> LoadResult:
        """Record an audit batch for a known zero-byte change file."""
        self._source(source, ChangeSource)
        with self._batch(CUSTOMER_DELTA, source, None) as batch:
            return LoadResult([batch])

    def load_change_files(
        self, feed: DataFrame, orders: DataFrame | None = None
    ) -> LoadResult:
        """Apply a backlog of parsed change files, given as customer rows with their file's effective time in ``feed_at``.

        Each file is one batch. Files that are not newer than the customer history are skipped, so a feed can be
        replayed safely. Rows are dated as in ``load_changes``.
        """
        with load_lease(self.store, self.lease_terms):
            self.audit.fail_abandoned(datetime.now(UTC))
            with self._failure_on_record(CUSTOMER_DELTA, DELTA_DIR, None):
                pending = get_feed_rows_after(feed, customers_loaded_at(self.store))
                staged = copy_changes(
                    self.store, pending, files=F.collect_set("feed_at")
                )
            if not (
                start_times := sorted(
                    feed_at.astimezone(UTC)
                    for feed_at in staged.changes["customers"].metrics["files"]
                )
            ):
                return LoadResult([])
            with self.audit.batch_series(
                CUSTOMER_DELTA, DELTA_DIR, start_times
            ) as batches:
                commit_staged(self.store, batches[0], staged)
                return self._merge_changes(
                    batches, staged.extract.customers, staged, orders
                )

    def rekey_late_members(self) -> DataFrame:
        """Re-key the fact lines that reference late-arriving products or sellers and return the corrections."""
        with self._batch("REKEY", None, None), step(FACT_STEP):
            return rekey_late_members(self.store)

    def load_orders(self) -> LoadResult:
        """Update the order fact table from the orders and lines of the last full load."""
        with self._batch("ORDERS", None, None) as batch, scratch_scope(), step(
            ORDER_FACT_TABLE.upper()
        ):
            counts = merge_orders(
                self.store,
                batch.batch_id,
                read_staged_extract(self.store).orders,
                self.calendar,
            )
        return LoadResult([batch], {ORDER_FACT_TABLE: counts})

    def backfill_customers(self, extract: Extract | None = None) -> int:
        """Backfill customer history from an extract's purchase dates (the staged one by default) and re-key the fact table."""
        with self._batch("BACKFILL", None, None) as batch, scratch_scope(), step(
            CUSTOMER.table.upper()
        ):
            return backfill_customers(
                self.store, batch.batch_id, extract or read_staged_extract(self.store)
            )

    def _source(self, name: str, source_type: type) -> Source | ChangeSource:
        allowed = sorted(
            source_name
            for source_name, source in self.sources.items()
            if isinstance(source, source_type)
        )
        if name not in allowed:
            raise UnknownSourceError(f"unknown source {name!r}; allowed are {allowed}")
        return self.sources[name]

    @contextmanager
    def _next_batch(
        self, feed_name: str, source: str | None, started_at: datetime | None
    ) -> Iterator[Batch]:
        """Mark batches abandoned by killed loads as failed, then open a new batch. The caller must hold the lease."""
        started_at = started_at or datetime.now(UTC)
        self.audit.fail_abandoned(started_at)
        with self.audit.batch(feed_name, source, started_at) as batch:
            yield batch

    @contextmanager
    def _batch(
        self, feed_name: str, source: str | None, started_at: datetime | None
    ) -> Iterator[Batch]:
        with load_lease(self.store, self.lease_terms), self._next_batch(
            feed_name, source, started_at
        ) as batch:
            yield batch

    @contextmanager
    def _failure_on_record(
        self, feed_name: str, source: str, started_at: datetime | None
    ) -> Iterator[None]:
        """Record a failed batch if reading the input fails before its batch has been opened."""
        try:
            yield
        except Exception:
            with self._next_batch(feed_name, source, started_at), step(
                STAGE_STEP, source, error_codes.UNREADABLE_FILE
            ):
                raise

    @contextmanager
    def _admitted(
        self,
        feed_name: str,
        source: str,
        started_at: datetime | None,
        stage_input: Callable[[], StagedExtract],
        gate: QualityGate | None,
    ) -> Iterator[tuple[Batch, StagedExtract]]:
        """Acquire the lease, stage the input and open its batch. Any ``gate`` first validates the same copy that is loaded."""
        staged, caller_context = None, copy_context()
        with load_lease(self.store, self.lease_terms), scratch_scope():
            if gate is not None:
                with self._failure_on_record(feed_name, source, started_at):
                    staged = stage_input()
                # Run the gate in the caller's context, as its findings are read after the load's scratch tables are dropped.
                if not (gate_result := caller_context.run(gate, staged.extract)).passed:
                    raise LoadRejectedError(gate_result)
            with self._next_batch(feed_name, source, started_at) as batch:
                with step(STAGE_STEP, source, error_codes.UNREADABLE_FILE):
                    staged = staged or stage_input()
                    commit_staged(self.store, batch, staged)
                yield batch, staged

    def _merge_changes(
        self,
        batches: list[Batch],
        feed: DataFrame,
        staged: StagedExtract,
        orders: DataFrame | None,
        prefetched_members: TableSubset | None = None,
    ) -> LoadResult:
        orders = read_staged_extract(self.store).orders if orders is None else orders
        feed_row_count = staged.changes["customers"].row_count
        with step(CUSTOMER.table.upper()):
            counts = merge_change_files(
                self.store, batches, feed, feed_row_count, orders, prefetched_members
            )
        return LoadResult(batches, {CUSTOMER.table: counts})

    def _load_dimension(
        self, table: str, batch: Batch, extract: Extract
    ) -> MemberCounts:
        with step(table.upper()):
            if table == DATE_TABLE:
                return extend_calendar(self.store, self.calendar)
            return DIMENSION_STEPS[table](self.store, batch, extract)

    def _load_dimensions(
        self, tables: Sequence[str], batch: Batch, extract: Extract
    ) -> dict[str, MemberCounts]:
        merges = [
            partial(self._load_dimension, table, batch, extract) for table in tables
        ]
        return dict(zip(tables, run_concurrently(self.store.spark, merges)))

    def _load_fact(self, batch: Batch, staged: StagedExtract) -> LineCounts:
        """Validate and merge the lines. Validation runs after the dimensions commit, as a restart cannot reuse its results."""
        with step(FACT_STEP):
            extract = staged.extract
            item_count = staged.changes["order_items"].row_count
            lines = screen_lines(
                self.store, extract, self.calendar, item_count, keyed=True
            )
            merge_sales(
                self.store,
                batch,
                lines,
                partial(with_dimension_keys, self.store, extract),
            )
        return lines.counts

    def _refresh_statistics(self, batch: Batch) -> None:
        table_stats = [
            (table, self.store.row_count(table), batch.batch_id)
            for table in STAR_TABLES
        ]
        stats_df = create_literal_df(
            self.store.spark,
            table_stats,
            "table_name string, row_count bigint, batch_id bigint",
        )
        self.store.commit(self.store.prepare(STATISTICS_TABLE, stats_df.coalesce(1)))
