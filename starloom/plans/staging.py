"""Stage a private copy of the extract, with all columns as strings, so that a load reads an immutable snapshot."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from starloom import error_codes
from starloom.audit.log import AuditLog, Batch, step
from starloom.operators.parallel import run_concurrently
from starloom.sources.extract import Extract
from starloom.sources.layouts import CUSTOMERS, LAYOUTS
from starloom.sources.scratch import create_empty_df
from starloom.sources.store import Change, TableStore

logger = logging.getLogger(__name__)

STAGE_STEP = "STAGE"


@dataclass(frozen=True)
class StagedExtract:
    """A copy of an extract written to storage, which can be validated before its ``changes`` are committed."""

    extract: Extract
    changes: dict[str, Change]


def staging_table(layout: str) -> str:
    """Return the staging table name for a layout."""
    return f"stg_{layout}"


def read_staged_extract(store: TableStore) -> Extract:
    """Return the extract staged by the latest full load."""
    return Extract(
        lambda layout: store.read(
            staging_table(layout), or_empty=LAYOUTS[layout].schema
        )
    )


def copy_extract(store: TableStore, extract: Extract) -> StagedExtract:
    """Write replacement data for all seven staging tables without committing it."""

    def read_source_table(layout: str) -> DataFrame:
        with step(STAGE_STEP, layout, error_codes.UNREADABLE_FILE):
            return extract.table(layout).select(*LAYOUTS[layout].columns)

    def write_staging_table(layout: str, df: DataFrame) -> Change:
        with step(STAGE_STEP, layout, error_codes.UNREADABLE_FILE):
            return store.prepare(staging_table(layout), df)

    # Open every table first so that a missing file fails the load before anything is copied.
    writes = [
        partial(write_staging_table, layout, read_source_table(layout))
        for layout in LAYOUTS
    ]
    changes = dict(zip(LAYOUTS, run_concurrently(store.spark, writes)))
    return StagedExtract(
        Extract(lambda layout: store.written_rows(changes[layout]), extract.refusals),
        changes,
    )


def copy_changes(store: TableStore, df: DataFrame, **metrics: Column) -> StagedExtract:
    """Write uncommitted replacement data for the staged change files. The returned extract contains only customers."""
    change = store.prepare(staging_table("customer_feed"), df, **metrics)
    empty_extract = Extract(
        lambda layout: create_empty_df(store.spark, LAYOUTS[layout].schema)
    )
    return StagedExtract(
        empty_extract.with_tables(customers=store.written_rows(change)),
        {CUSTOMERS.name: change},
    )


def commit_staged(store: TableStore, batch: Batch, staged: StagedExtract) -> None:
    """Replace the staging tables and log the rejected files in one commit."""
    changes = list(staged.changes.values())
    if staged.extract.refusals is not None:
        changes.append(
            AuditLog(store).prepare_errors(batch, STAGE_STEP, staged.extract.refusals)
        )
    store.commit(*changes)
    logger.info(
        "rows staged: %s",
        {layout: change.row_count for layout, change in staged.changes.items()},
    )
