"""Check that loads avoid unnecessary scans, shuffles and writes, using a synthetic shop dataset."""

from __future__ import annotations

import shutil
from functools import partial
from pathlib import Path

import pytest

from starloom.analytics import addresses
from starloom.conform import star
from starloom.conform.fact import FACT_TABLE
from starloom.operators import joins
from starloom.plans import backfill, fact
from starloom.plans.dimensions import MemberCounts
from starloom.plans.fact import screen_lines
from starloom.plans.warehouse import Warehouse
from starloom.quality.checks import check_invariants, require_passed
from starloom.reports.catalog import publish_reports
from starloom.sources.change_sources import CsvChanges
from starloom.sources.extract import Extract
from starloom.sources.locations import DELTA_DIR, RAW_DIR, ParquetSource
from starloom.sources.store import TableStore, recent_table
from starloom.sources.tables import FIRST_LOAD_AT
from tests.comparison import tuples
from tests.effort import collect_stage_metrics
from tests.folders import line, order, write_source_tables

PERSONS, ORDERS, LINES = 1000, 2000, 40_000


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write source tables where each customer orders in January, then from another city in February or March."""
    months = [1 if n < PERSONS else 2 + n % 2 for n in range(ORDERS)]
    return write_source_tables(
        tmp_path_factory.mktemp("shop"),
        raw_customers=[
            (f"c{n}", f"p{n % PERSONS}", "1", f"town {months[n]}", "RJ")
            for n in range(ORDERS)
        ],
        raw_orders=[
            order(f"o{n}", f"c{n}", f"2018-0{months[n]}-05 10:00:00")
            for n in range(ORDERS)
        ],
        raw_order_items=[line(f"o{n % ORDERS}", n // ORDERS) for n in range(LINES)],
        raw_products=[("p1", "casa")],
        raw_sellers=[("s1", "1", "rio", "RJ")],
    )


@pytest.fixture(scope="module")
def first_night(spark, shop, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("store"))
    Warehouse(TableStore(spark, root), {RAW_DIR: ParquetSource(shop)}).full_load(
        RAW_DIR, FIRST_LOAD_AT
    )
    return root


@pytest.fixture
def warehouse(spread, shop, first_night, tmp_path) -> Warehouse:
    """Return an isolated copy of the warehouse after its initial load."""
    shutil.copytree(first_night, tmp_path / "store")
    (tmp_path / "changes").mkdir()
    sources = {
        RAW_DIR: ParquetSource(shop),
        DELTA_DIR: CsvChanges(str(tmp_path / "changes")),
    }
    return Warehouse(TableStore(spread, str(tmp_path / "store")), sources)


def test_prefetched_change_files_avoid_scanning_orders_and_history(
    spread, warehouse, shop, tmp_path
):
    (tmp_path / "changes" / "a.csv").write_text(
        "header\nc1001,p1,1,later,SP\nc1,p1,1,santos,SP\n"
    )
    (tmp_path / "changes" / "b.csv").write_text("header\nc1,p1,1,natal,RN\n")
    orders_df = Extract.from_parquet(spread, shop).orders
    load = partial(
        warehouse.load_changes,
        DELTA_DIR,
        orders=orders_df,
        ahead=warehouse.read_ahead(DELTA_DIR, orders_df),
    )
    for filename in ("a.csv", "b.csv"):
        assert (
            collect_stage_metrics(spread, partial(load, filename)).scanned < PERSONS / 2
        )

    (tmp_path / "changes" / "b.csv").write_text("header\nc2,p2,1,belem,PA\n")
    assert load("b.csv").members["dim_customer"] == MemberCounts(inserted=1, updated=1)
    versions_df = warehouse.store.read("dim_customer").filter(
        "customer_unique_id = 'p1'"
    )
    expected = [(1, "town 1", "N"), (2, "santos", "N"), (3, "natal", "Y")]
    assert tuples(versions_df.select("version", "city", "is_current")) == expected


def test_purchase_versioning_shuffles_once_by_customer(spread, shop):
    extract = Extract.from_parquet(spread, shop)
    metrics = collect_stage_metrics(
        spread, partial(addresses.purchase_versions, extract.customers, extract.orders)
    )
    assert metrics.shuffled <= 4 * ORDERS


def test_windowed_and_sliced_strategies_produce_same_versions(
    spread, messy, monkeypatch
):
    extract = Extract.from_parquet(spread, messy)
    history, versioned = map(
        tuples, addresses.purchase_versions(extract.customers, extract.orders)
    )
    assert history == tuples(
        addresses.backfill_address_history(extract.customers, extract.orders).drop(
            "order_count"
        )
    )
    monkeypatch.setattr(addresses, "WINDOW_ROWS", 2)
    assert list(
        map(tuples, addresses.purchase_versions(extract.customers, extract.orders))
    ) == [history, versioned]


def test_large_backfill_rewrites_fact_once_without_recent_table(warehouse, monkeypatch):
    monkeypatch.setattr(backfill, "RECENT_ROWS", 10)
    monkeypatch.setattr(backfill, "BROADCAST_ORDERS", PERSONS // 2)
    assert warehouse.backfill_customers() == LINES / 2
    assert (
        not warehouse.store.folders(recent_table(FACT_TABLE))
        and warehouse.store.row_count(FACT_TABLE) == LINES
    )
    cities_df = (
        warehouse.star()
        .lines("order_month", "customer_city")
        .selectExpr("month(order_month)", "customer_city")
    )
    assert tuples(cities_df.distinct()) == [
        (month, f"town {month}") for month in (1, 2, 3)
    ]


def test_order_lines_are_not_shuffled_before_fact_load(spark, shop, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    def load():
        with pytest.raises(InterruptedError):
            Warehouse.temporary(spark, shop).full_load()

    monkeypatch.setattr(Warehouse, "_load_fact", interrupt)
    assert collect_stage_metrics(spark, load).shuffled < LINES / 2


def test_screen_lines_shuffles_incoming_lines_stored_lines_and_orders_once(
    spread, warehouse, shop
):
    screen = partial(
        screen_lines,
        warehouse.store,
        Extract.from_parquet(spread, shop),
        item_count=LINES,
    )
    assert collect_stage_metrics(spread, screen).shuffled == 2 * LINES + ORDERS


def test_published_reports_join_customer_and_product_dimensions_once(
    spark, first_night, monkeypatch
):
    join_keys, lookup = [], star.lookup
    monkeypatch.setattr(
        star,
        "lookup",
        lambda df, dim_df, key: join_keys.append(key) or lookup(df, dim_df, key),
    )
    publish_reports(
        star.StoredStar(TableStore(spark, first_night)),
        TableStore.temporary(spark, "published"),
    )
    assert join_keys.count("customer_key") == join_keys.count("product_key") == 1


def test_stored_ids_are_compressed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(
        "ids", spark.range(LINES, numPartitions=1).selectExpr("md5(string(id)) AS id")
    )
    assert (
        sum(path.stat().st_size for path in Path(store.root).rglob("part-*.parquet"))
        < 0.7 * 32 * LINES
    )


def test_orders_above_broadcast_limit_join_line_totals_in_one_shuffle(
    spread, warehouse, monkeypatch
):
    for module in (fact, joins):
        monkeypatch.setattr(module, "BROADCAST_KEYS", 20)
    assert collect_stage_metrics(spread, warehouse.load_orders).shuffled < 2.5 * ORDERS


def test_initial_load_shuffles_lines_only_by_order_seller_product_and_month(
    spread, shop
):
    assert (
        collect_stage_metrics(
            spread, Warehouse.temporary(spread, shop).full_load
        ).shuffled
        < 5 * LINES
    )


def test_invariant_checks_on_valid_warehouse_shuffle_lines_once(spread, warehouse):
    assert (
        collect_stage_metrics(
            spread, lambda: require_passed(check_invariants(warehouse.store))
        ).shuffled
        < 2 * LINES
    )
