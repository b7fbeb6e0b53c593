"""Tests that merges write only changed rows and that the side tables holding those updates stay small."""

from __future__ import annotations

import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.audit.log import FULL
from starloom.conform.fact import FACT_TABLE
from starloom.conform.orders import upsert_orders
from starloom.plans import fact
from starloom.plans.fact import (
    read_lines_for_orders,
    merge_sales,
    screen_lines,
    with_dimension_keys,
)
from starloom.plans.staging import read_staged_extract
from starloom.plans.warehouse import Warehouse
from starloom.quality.checks import check_invariants, require_passed
from starloom.reports.revenue import category_quarter_pivot
from starloom.sources import store as stores
from starloom.sources.locations import RAW_DIR, LandedSource
from starloom.sources.scratch import create_literal_df
from starloom.sources.store import TableStore, recent_table
from starloom.sources.tables import FIRST_LOAD_AT, SCHEMAS, read_table
from tests.comparison import tuples
from tests.test_query_plans import get_explain_output


def count_rows_on_disk(store: TableStore, table: str) -> int:
    """Count all rows written for a table, including its side table and uncommitted writes."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(store.root).glob(f"{table}*/**/part-*.parquet")
    )


@pytest.fixture(scope="module")
def loaded(spark, large_sample) -> Warehouse:
    warehouse = Warehouse.temporary(spark, large_sample)
    warehouse.full_load(RAW_DIR, FIRST_LOAD_AT)
    return warehouse


def test_merge_and_rekey_write_only_changed_lines(spark, spread, loaded, large_sample):
    store = loaded.store
    extract = read_staged_extract(loaded.store)
    updated_extract = extract.with_tables(
        orders=upsert_orders(
            extract.orders, read_table(spark, large_sample, "order_updates")
        )
    )
    initial_count = count_rows_on_disk(store, FACT_TABLE)
    with loaded.audit.batch(FULL, RAW_DIR) as batch:
        lines = screen_lines(store, updated_extract)
        merge_sales(
            store,
            batch,
            lines,
            lambda df: with_dimension_keys(store, updated_extract, df),
        )
    merged_count = count_rows_on_disk(store, FACT_TABLE)
    assert (
        0
        < lines.counts.updated
        < merged_count - initial_count
        == lines.counts.inserted + lines.counts.updated
        < initial_count / 15
    )

    loaded.load_dimensions(
        ["dim_product", "dim_seller"], LandedSource(large_sample).open(spark)
    )
    rekeyed_count = (
        loaded.rekey_late_members()
        .select("order_id", "order_item_id")
        .distinct()
        .count()
    )
    assert count_rows_on_disk(store, FACT_TABLE) - merged_count == rekeyed_count > 0
    require_passed(check_invariants(store))

    star = Warehouse(TableStore(spread, store.root), {}).star()
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[.*year\(order_month",
                get_explain_output(category_quarter_pivot(star)),
            )
        )
        == 3
    )
    assert "BroadcastHashJoin LeftAnti" in get_explain_output(star.lines("price"))


def test_single_row_change_file_writes_at_most_four_rows(spark, loaded):
    customer_unique_id = (
        loaded.store.read("dim_customer")
        .filter("customer_key > 0")
        .first()
        .customer_unique_id
    )
    feed_df = create_literal_df(
        spark,
        [(FIRST_LOAD_AT + timedelta(1), "c", customer_unique_id, "1", "new", "XX")],
        SCHEMAS["customer_feed"],
    )
    initial_count = count_rows_on_disk(loaded.store, "dim_customer")
    loaded.load_change_files(feed_df)
    assert count_rows_on_disk(loaded.store, "dim_customer") - initial_count <= 4
    versions_df = loaded.store.read("dim_customer").filter(
        f"customer_unique_id = '{customer_unique_id}'"
    )
    assert tuples(versions_df.select("version", "is_current")) == [(1, "N"), (2, "Y")]


def test_delivery_above_broadcast_limit_returns_only_high_volume_months_in_full(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fact, "BROADCAST_KEYS", 20)
    store = TableStore(spark, str(tmp_path))
    lines_df = spark.range(1200).selectExpr(
        "string(id) AS order_id", "make_date(2018, id div 100 + 1, 1) AS order_month"
    )
    store.replace(FACT_TABLE, lines_df, "order_month")
    incoming_df = (
        spark.range(5000)
        .filter("id >= 1150 OR id % 100 = 0")
        .selectExpr("string(id) AS order_id")
    )
    monthly_counts = dict(
        tuples(
            read_lines_for_orders(store, incoming_df, incoming_df.count())
            .groupBy("order_month")
            .count()
        )
    )
    assert monthly_counts == {
        date(2018, month, 1): 100 if month == 12 else 1 for month in range(1, 13)
    }


def test_small_updates_do_not_rewrite_base_table_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "RECENT_ROWS", 1)
    store = TableStore(spark, str(tmp_path))
    store.replace("things", spark.range(12).selectExpr("id", "'old' AS value"))
    expected = {key: [(key, "old")] for key in range(12)}
    base_folders = store.folders("things")
    for rows, should_compact in (
        ([(1, "a"), (1, "b")], False),
        ([(1, "c")], False),
        ([(20, "d")], True),
        ([(1, "e")], False),
    ):
        store.commit(
            store.prepare_update(
                "things",
                create_literal_df(spark, rows, "id bigint, value string"),
                ["id"],
            )
        )
        store.tidy(recent_table("things"))
        expected[rows[0][0]] = rows
        assert tuples(store.read("things")) == [
            row for group in expected.values() for row in group
        ]
        assert (store.folders("things") != base_folders) == should_compact
        base_folders = store.folders("things")


def test_compacts_only_partitions_with_most_updates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "RECENT_ROWS", 6)
    store = TableStore(spark, str(tmp_path))
    df = spark.range(30).selectExpr("id", "'old' value", "id div 10 part")
    store.replace("things", df, "part")
    folders_before = set(store.folders("things"))
    updated_ids = [0, 10, *range(22, 30)]
    updates_df = df.filter(df.id.isin(updated_ids)).selectExpr(
        "id", "'new' value", "part"
    )
    store.commit(store.prepare_update("things", updates_df, ["id"]))
    store.tidy(recent_table("things"))
    [rewritten_folder] = folders_before - set(store.folders("things"))
    assert rewritten_folder.endswith("part=2") and (
        store.row_count("things"),
        store.row_count("things_recent"),
    ) == (30, 2)
    assert tuples(store.read("things")) == [
        (n, "new" if n in updated_ids else "old", n // 10) for n in range(30)
    ]


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MERGE_FAN_IN", 3)
    store = TableStore(spark, str(tmp_path))
    for number in range(12):
        store.commit(
            store.prepare(
                "log", spark.range(number, number + 1, numPartitions=1), append=True
            )
        )
        store.tidy("log")
    assert [folder[:10] for folder in store.folders("log")] == [
        "segment=s0",
        "segment=s0",
        "segment=s2",
        "segment=s0",
    ]
    assert (
        tuples(store.read("log")) == [(n,) for n in range(12)]
        and store.row_count("log") == 12
    )
