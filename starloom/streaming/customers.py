"""Maintain the SCD Type 2 address history from a stream of change file rows.

A late row may belong to a file that was applied long ago, so it can affect any later version. The
top-ranked row per person and file is therefore retained, and history is rebuilt only for the persons
in each micro-batch.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.audit.log import CUSTOMER_DELTA, SUCCESS, AuditLog
from starloom.conform.customers import (
    ADDRESS_COLUMNS,
    PERSON_KEY,
    build_address_history,
    get_purchase_sort_order,
    with_purchase_text,
)
from starloom.operators.changes import build_versions
from starloom.operators.parallel import run_concurrently
from starloom.operators.picks import first_row
from starloom.sources.extract import Extract
from starloom.sources.locations import DELTA_DIR
from starloom.sources.store import Change, TableStore
from starloom.streaming.increments import MicroBatch, Subscription

HISTORY_TABLE = "customer_history"
OBSERVATIONS_TABLE = "customer_sightings"

_OBSERVATION_KEY = [PERSON_KEY, "effective_from"]


def customer_history(store: TableStore) -> DataFrame:
    """Return all address versions for every person."""
    return store.read(HISTORY_TABLE)


def read_streamed_persons(store: TableStore) -> DataFrame:
    """Return the person keys seen in the stream, with one row per person, file and micro-batch."""
    return store.read(OBSERVATIONS_TABLE, or_empty=f"{PERSON_KEY} string").select(
        PERSON_KEY
    )


def subscribe_to_address_changes(
    feed_df: DataFrame, store: TableStore, extract: Extract, loaded_at: datetime
) -> Subscription:
    """Initialize the history from ``extract`` as of ``loaded_at`` and subscribe to later changes in ``feed_df``."""
    if HISTORY_TABLE not in store.tables:
        initial_versions_df = build_address_history(
            extract.customers, extract.orders, None, loaded_at
        )
        store.replace(HISTORY_TABLE, initial_versions_df, sorted_by=PERSON_KEY)

    def prepare_history(micro_batch: MicroBatch) -> list[Change]:
        updates_df = micro_batch.rows.withColumnRenamed("feed_at", "effective_from")
        enriched_df = with_purchase_text(
            updates_df, micro_batch.narrow(extract.orders, "customer_id")
        )
        deduped_df = first_row(
            enriched_df,
            _OBSERVATION_KEY,
            get_purchase_sort_order(),
            ["purchase_text", "customer_id", *ADDRESS_COLUMNS],
        )
        observations_change = store.prepare(
            OBSERVATIONS_TABLE, deduped_df, append=True, sorted_by=PERSON_KEY
        )
        new_df = store.written_rows(observations_change)
        is_initial_load = F.col("effective_from") == F.lit(loaded_at)
        initial_df = (
            customer_history(store)
            .filter(is_initial_load)
            .select(*_OBSERVATION_KEY, *ADDRESS_COLUMNS)
        )
        existing_df = store.read(
            OBSERVATIONS_TABLE, or_empty=new_df.schema
        ).unionByName(initial_df, allowMissingColumns=True)
        affected_df = (
            micro_batch.narrow(existing_df, PERSON_KEY)
            .join(new_df, PERSON_KEY, "left_semi")
            .unionByName(new_df)
        )
        observations_df = first_row(
            affected_df, _OBSERVATION_KEY, get_purchase_sort_order(), ADDRESS_COLUMNS
        )
        rebuilt_history_df = build_versions(
            observations_df, PERSON_KEY, ADDRESS_COLUMNS, ["effective_from"]
        )
        return [
            observations_change,
            store.prepare_update(HISTORY_TABLE, rebuilt_history_df, [PERSON_KEY]),
        ]

    def prepare_changes(micro_batch: MicroBatch) -> list[Change]:
        history_changes, (_, audit_change) = run_concurrently(
            store.spark,
            [
                lambda: prepare_history(micro_batch),
                lambda: AuditLog(store).prepare_batches(
                    CUSTOMER_DELTA, DELTA_DIR, [datetime.now(UTC)], SUCCESS
                ),
            ],
        )
        return [*history_changes, audit_change]

    return Subscription(
        "address_changes",
        feed_df.filter(F.col("feed_at") > F.lit(loaded_at)),
        store,
        prepare_changes,
    )
