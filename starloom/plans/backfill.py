"""Backfill customer effective dates from purchase times, and re-key fact rows to the version valid at purchase.

A regular load only records when an address was first ingested. The orders show when it was first used.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.analytics.addresses import purchase_versions
from starloom.conform.customers import PERSON_KEY
from starloom.conform.dimensions import CUSTOMER
from starloom.conform.fact import FACT_KEY, FACT_PARTITION, FACT_TABLE
from starloom.functions.digest import rows_digest
from starloom.functions.logic import any_column_differs
from starloom.operators.joins import lookup
from starloom.operators.parallel import run_concurrently
from starloom.plans.dimensions import read_members, assign_surrogate_keys
from starloom.plans.fact import read_lines_for_orders
from starloom.quality.checks import CheckFailed
from starloom.sources.extract import Extract
from starloom.sources.scratch import Materialized, materialize
from starloom.sources.store import RECENT_ROWS, Change, TableStore, recent_table

logger = logging.getLogger(__name__)

# Maximum number of orders whose new keys are sent in one broadcast (about 50 MB).
BROADCAST_ORDERS = 500_000

_KEY = CUSTOMER.surrogate_key
_VERSION = [PERSON_KEY, "version"]


def _prepare_history(store: TableStore, batch_id: int, rebuilt_df: DataFrame) -> Change:
    """Stage the rebuilt dimension. Existing versions keep their surrogate keys, so most lines need no re-keying."""
    existing_df = read_members(store, CUSTOMER)
    value_columns = [name for name in rebuilt_df.columns if name not in _VERSION]
    joined_df = rebuilt_df.join(
        existing_df.select(*_VERSION, _KEY, F.struct("*").alias("old")),
        _VERSION,
        "left",
    )
    is_changed = any_column_differs(
        value_columns, [f"old.{name}" for name in value_columns]
    )
    versions_df = joined_df.withColumn(
        "load_batch_id",
        F.when(is_changed, batch_id).otherwise(F.col("old.load_batch_id")),
    )
    no_purchases_df = existing_df.join(
        rebuilt_df.select(PERSON_KEY).distinct(), PERSON_KEY, "left_anti"
    )
    history_df = assign_surrogate_keys(
        store, CUSTOMER, versions_df, _VERSION
    ).unionByName(no_purchases_df)
    metadata_key = f"last_key:{CUSTOMER.table}"
    change = store.prepare(
        CUSTOMER.table,
        history_df.unionByName(CUSTOMER.unknown_member(store.spark)),
        changed=F.count_if(F.col("load_batch_id") == batch_id),
        last_key=F.greatest(F.max(_KEY), F.lit(store.note(metadata_key, 0))),
    )
    return change.noting({metadata_key: change.metrics["last_key"]})


def _rekey_lines(lines: DataFrame, corrections_df: DataFrame, how: str) -> DataFrame:
    joined_df = lines.withColumnRenamed(_KEY, "held").join(
        corrections_df, ["order_id", FACT_PARTITION, "held"], how
    )
    return joined_df.withColumn(_KEY, F.coalesce(_KEY, "held")).select(*lines.columns)


def _prepare_lines(store: TableStore, corrections: Materialized) -> Change:
    """Stage re-keyed lines in the side table, or rewrite the fact table if they would force immediate compaction.

    A rewrite processes a few months at a time and broadcasts their corrected keys. Only months that exceed
    the broadcast limit are shuffled.
    """
    if corrections.metrics["lines"] <= RECENT_ROWS:
        lines = read_lines_for_orders(store, corrections.rows, corrections.row_count)
        return store.prepare_update(
            FACT_TABLE, _rekey_lines(lines, corrections.rows, "inner"), FACT_KEY
        )
    counts_by_month = dict(corrections.rows.groupBy(FACT_PARTITION).count().collect())
    periods = []
    for month, count in sorted(counts_by_month.items()):
        if not periods or sum(periods[-1].values()) + count > BROADCAST_ORDERS:
            periods.append({})
        periods[-1][month] = count
    fact_df = store.read(FACT_TABLE)
    output_dfs = [fact_df.filter(~F.col(FACT_PARTITION).isin(*counts_by_month))]
    for period in periods:
        in_period = F.col(FACT_PARTITION).isin(*period)
        keys_df = corrections.rows.filter(in_period)
        can_broadcast = sum(period.values()) <= BROADCAST_ORDERS
        output_dfs.append(
            _rekey_lines(
                fact_df.filter(in_period),
                F.broadcast(keys_df) if can_broadcast else keys_df,
                "left",
            )
        )
    return store.prepare_rewrite(FACT_TABLE, output_dfs)


def _verify_backfill(before: TableStore, after: TableStore) -> None:
    """Raise if the fact table changed in anything but its customer keys, or if any customer key is orphaned."""

    def compute_digest(store: TableStore) -> str:
        lines = store.read(FACT_TABLE).drop(_KEY)
        return lines.agg(rows_digest(lines.columns)).first()[0]

    orphans_df = (
        after.read(FACT_TABLE)
        .select(_KEY)
        .distinct()
        .join(after.read(CUSTOMER.table), _KEY, "left_anti")
    )
    old, new, orphan_count = run_concurrently(
        before.spark,
        [
            partial(compute_digest, before),
            partial(compute_digest, after),
            orphans_df.count,
        ],
    )
    if old != new or orphan_count:
        raise CheckFailed(
            f"the backfill would turn lines {old} into {new}, with {orphan_count} unknown customer key(s)"
        )


def backfill_customers(store: TableStore, batch_id: int, extract: Extract) -> int:
    """Rebuild the customer history and re-key the fact table in one validated commit.

    Returns the number of re-keyed lines.

    ``extract`` must contain the full order history. Customers without a dated purchase keep their versions. The
    others lose any address that came only from a change file, so reload the latest change file afterwards.
    """
    rebuilt_df, order_versions_df = purchase_versions(extract.customers, extract.orders)
    history_change = _prepare_history(store, batch_id, rebuilt_df)

    expected_df = lookup(
        order_versions_df,
        store.written_rows(history_change).select(*_VERSION, _KEY),
        _VERSION,
        "inner",
        F.col(_KEY) > 0,
    )
    # Repartition by order so the aggregation and the join share one shuffle.
    lines = store.read(FACT_TABLE).repartition("order_id")
    actual_df = lines.groupBy(
        "order_id", FACT_PARTITION, F.col(_KEY).alias("held")
    ).count()
    mismatched_df = (
        expected_df.select("order_id", _KEY)
        .join(actual_df, "order_id")
        .filter(f"{_KEY} <> held")
    )
    corrections = materialize(mismatched_df, lines=F.sum("count"))

    changes = (
        [history_change, _prepare_lines(store, corrections)]
        if corrections.row_count
        else [history_change]
    )
    if corrections.row_count or history_change.metrics["changed"]:
        _verify_backfill(store, store.preview(*changes))
        store.commit(*changes)
        store.tidy(recent_table(FACT_TABLE))
    rekeyed_count = corrections.metrics["lines"] or 0
    logger.info(
        "%d version(s) re-dated, %d line(s) re-keyed",
        history_change.metrics["changed"],
        rekeyed_count,
    )
    return rekeyed_count
