"""Tests that streaming matches batch results regardless of batching, row order, duplicates and restarts."""

from __future__ import annotations

import os
import time
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.audit.log import AuditLog
from starloom.conform.fact import FACT_TABLE
from starloom.crosscheck import get_job_sql
from starloom.plans.fact import with_dimension_keys
from starloom.plans.lease import LoadInProgressError, load_lease
from starloom.plans.staging import read_staged_extract
from starloom.plans.warehouse import Warehouse
from starloom.sources.change_sources import CsvChanges
from starloom.sources.extract import Extract
from starloom.sources.layouts import CUSTOMERS, LAYOUTS, ORDER_ITEMS, ORDERS
from starloom.sources.scratch import create_empty_df
from starloom.sources.store import TableStore
from starloom.sources.tables import FIRST_LOAD_AT, read_table, stream_table
from starloom.streaming import customers, errors, handovers, jobs, orders, sales
from starloom.streaming.change_files import ChangeFileLoader
from tests.comparison import assert_tables_equal, run_sql, tuples
from tests.effort import collect_stage_metrics
from tests.folders import to_arrow_table, line, order, write_source_tables
from tests.messy import generate_messy_tables

NUM_MICRO_BATCHES = 3


def write_micro_batch(
    folder: Path, table: str, batch_id: int, rows: list[tuple]
) -> None:
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows), folder / f"{table}.parquet" / f"{batch_id}.parquet"
    )


def simulate_crash_before_checkpoint_commit(store: TableStore) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the store commits but before Spark does."""
    [commits_dir] = Path(store.root).glob("_streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (jobs.stream_customer_delta, ["customer_feed"]),
        (jobs.stream_order_upsert, ["order_updates"]),
        (jobs.stream_fact_load, ["raw_order_items"]),
        (jobs.stream_daily_revenue, ["raw_order_items"]),
        (jobs.stream_error_bursts, ["etl_error_log"]),
        (jobs.stream_late_handover, ["raw_orders", "raw_order_items"]),
    ],
)
def test_restarts_and_arrival_order_do_not_change_the_result(
    spark, tmp_path, job, streamed
):
    source = tmp_path / "source"
    root = str(tmp_path / "store")
    tables = generate_messy_tables(seed=2)
    for table, rows in tables.items():
        Random(5).shuffle(rows)
        if table not in streamed:
            write_micro_batch(source, table, 0, rows)
    for batch_id in range(NUM_MICRO_BATCHES):
        for table in streamed:
            write_micro_batch(
                source, table, batch_id, tables[table][batch_id::NUM_MICRO_BATCHES]
            )
        store = TableStore(spark, root)
        result = job(spark, str(source), store)
        simulate_crash_before_checkpoint_commit(store)
    assert_tables_equal(result, run_sql(str(source), get_job_sql(job)))
    if job is jobs.stream_customer_delta:
        assert AuditLog(store).batches().count() == NUM_MICRO_BATCHES


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    error_rows = generate_messy_tables(seed=3)["etl_error_log"]
    for batch_id in range(NUM_MICRO_BATCHES):
        write_micro_batch(
            tmp_path, "etl_error_log", batch_id, error_rows[batch_id::NUM_MICRO_BATCHES]
        )
    store = TableStore(spark, str(tmp_path / "store"))
    errors.subscribe_to_errors(
        stream_table(spark, str(tmp_path), "etl_error_log", maxBytesPerTrigger=1), store
    ).catch_up()
    assert store.commit_number == NUM_MICRO_BATCHES
    assert errors.error_bursts(store).groupBy().sum("error_count").first()[0] == len(
        error_rows
    )


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, messy, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    errors_df = read_table(spark, messy, "etl_error_log")
    subscription = errors.subscribe_to_errors(
        stream_table(spark, messy, "etl_error_log"), store
    )
    subscription.apply(errors_df, 7)
    with pytest.raises(StreamingQueryException, match="lost its position"):
        subscription.catch_up()


def test_streamed_lines_merge_into_warehouse_unless_load_is_active(spark, tmp_path):
    initial_tables = {
        "raw_orders": [order("o1")],
        "raw_order_items": [line("o1")],
        "raw_products": [("p1", "casa")],
    }
    warehouse = Warehouse.temporary(
        spark, write_source_tables(tmp_path / "night", **initial_tables)
    )
    warehouse.full_load()
    store = warehouse.store
    stream_dir = write_source_tables(
        tmp_path / "day", raw_order_items=[line("o1"), line("o1", 2)]
    )
    items_df = stream_table(spark, stream_dir, "raw_order_items")
    subscription = sales.stream_order_lines(
        items_df, store, read_staged_extract(store), partial(with_dimension_keys, store)
    )
    with load_lease(TableStore(spark, store.root)), pytest.raises(LoadInProgressError):
        subscription.apply(read_table(spark, stream_dir, "raw_order_items"), 0)
    assert store.read(FACT_TABLE).count() == 1
    subscription.catch_up()
    assert tuples(warehouse.star().sales("order_item_id", "category")) == [
        (1, "casa"),
        (2, "casa"),
    ]


def test_change_files_are_applied_in_order_exactly_once(spark, tmp_path):
    warehouse = Warehouse(
        TableStore.temporary(spark, "warehouse"),
        {"DELTA_DIR": CsvChanges(str(tmp_path))},
    )
    for age_minutes, city in enumerate(["santos", "rio"], 1):
        (tmp_path / f"{age_minutes}.csv").write_text(
            f'header\n"c1","p1","1","{city}","SP"\n'
        )
        os.utime(tmp_path / f"{age_minutes}.csv", (0, time.time() - 60 * age_minutes))
    for _ in range(2):
        ChangeFileLoader(warehouse).catch_up()
        simulate_crash_before_checkpoint_commit(warehouse.store)
    history_df = warehouse.store.read("dim_customer").filter("customer_key > 0")
    assert tuples(history_df.select("version", "city", "is_current")) == [
        (1, "rio", "N"),
        (2, "santos", "Y"),
    ]


@pytest.mark.parametrize(
    "stream", ["orders", "addresses", "lines", "revenue", "handovers"]
)
def test_small_micro_batch_scans_fraction_of_large_state(spark, tmp_path, stream):
    # At this size the updates are still in the side tables, so those must be scanned as well.
    store = TableStore(spark, str(tmp_path))
    num_rows = 800_000
    default_exprs = {
        **dict.fromkeys(
            ["order_id", "customer_id", "customer_unique_id"], "hex(xxhash64(id))"
        ),
        **dict.fromkeys([*ORDERS.columns[3:], "shipping_limit_date"], "'2018-01-05'"),
        **dict.fromkeys(
            ["feed_at", "extracted_at", "handed_over"], "timestamp'2019-08-01'"
        ),
        **{"update_id": "id", "shipping_limit": "timestamp'2018-01-05'"},
    }

    def generate_df(columns, step=1, **overrides):
        exprs = default_exprs | overrides
        return spark.range(0, num_rows, step).selectExpr(
            *(f"{exprs.get(name, repr('1'))} AS {name}" for name in columns)
        )

    static_extract = Extract(
        lambda layout: create_empty_df(spark, LAYOUTS[layout].schema)
    ).with_tables(
        orders=store.replace(
            "orders", generate_df(ORDERS.columns), sorted_by="order_id"
        ),
        customers=generate_df(CUSTOMERS.columns),
    )
    columns = {
        "orders": ["update_id", "extracted_at", *ORDERS.columns],
        "addresses": ["feed_at", *CUSTOMERS.columns],
        "handovers": [*ORDER_ITEMS.key, "seller_id", "shipping_limit", "handed_over"],
    }.get(stream, ORDER_ITEMS.columns)
    history_df = generate_df(columns)
    subscription = {
        "orders": lambda: orders.stream_order_updates(
            history_df, store, static_extract.orders
        ),
        "addresses": lambda: customers.subscribe_to_address_changes(
            history_df, store, static_extract, FIRST_LOAD_AT
        ),
        "lines": lambda: sales.stream_order_lines(history_df, store, static_extract),
        "revenue": lambda: sales.follow_daily_revenue(
            history_df, store, static_extract
        ),
        "handovers": lambda: handovers.subscribe_to_handovers(
            static_extract.orders, generate_df(ORDER_ITEMS.columns), store
        ),
    }[stream]()
    subscription.apply(history_df, 0)
    initial_folder_count = sum(len(store.folders(table)) for table in store.tables)

    small_batch_df = generate_df(
        columns, num_rows // 10, order_item_id="'2'", update_id=f"id + {num_rows}"
    )
    assert (
        0
        < collect_stage_metrics(
            spark, lambda: subscription.apply(small_batch_df, 1)
        ).scanned
        < num_rows / 5
    )
    assert (
        sum(len(store.folders(table)) for table in store.tables) > initial_folder_count
    )
