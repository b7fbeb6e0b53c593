"""Warehouse lifecycle tests on a three-order dataset: loads, reruns, invalid input, failures and recovery."""

from __future__ import annotations

import shutil
import time
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.audit.log import StepFailed
from starloom.conform.fact import FACT_KEY, FACT_TABLE
from starloom.plans import fact
from starloom.plans.dimensions import NULLED_MEASURES_TABLE, MemberCounts
from starloom.plans.lease import (
    LeaseSettings,
    LoadInProgressError,
    load_lease,
    require_no_active_load,
    revoke_lease,
)
from starloom.plans.warehouse import (
    STAR_TABLES,
    STATISTICS_TABLE,
    UnknownSourceError,
    Warehouse,
)
from starloom.quality.checks import (
    CheckFailed,
    check_invariants,
    check_warehouse,
    require_passed,
)
from starloom.quality.gate import LoadRejectedError, key_gate
from starloom.reports.refresh import refresh_monthly_revenue
from starloom.reports.revenue import monthly_revenue
from starloom.sources.csv_files import read_quoted
from starloom.sources.extract import Extract
from starloom.sources.layouts import CUSTOMERS
from starloom.sources.locations import RAW_DIR, ParquetSource
from starloom.sources.scratch import create_literal_df
from starloom.sources.store import ConcurrentWriteError, TableStore, recent_table
from starloom.sources.tables import FIRST_LOAD_AT, SCHEMAS
from tests.comparison import tuples
from tests.folders import line, order, write_source_tables

SOURCE_TABLES = {
    "raw_customers": [
        ("c1", "p1", "123", "rio", "RJ"),
        ("c2", "p1", "456", "santos", "SP"),
        ("c3", "p2", "789", None, "MG"),
    ],
    "raw_orders": [
        order("o1", "c1", "2018-01-05 10:00:00", delivered="2018-01-09 10:00:00"),
        order("o2", "c2", "2018-02-05 10:00:00", status="shipped"),
        order("o3", "c3", "2018-03-05 10:00:00", status="shipped"),
    ],
    "raw_order_items": [
        line("o1"),
        line("o1"),
        line("o1", 2, product="late"),
        line("o2"),
        line("o3", seller=None),
    ],
    "raw_payments": [
        ("o1", "1", "voucher", "1", "9.50"),
        ("o1", "2", "boleto", "1", "10"),
    ],
    "raw_products": [("p1", "casa", "1", "1", "1", "heavy")],
    "raw_sellers": [("s1", "1", "rio", "RJ")],
}
NEXT_LOAD_AT = FIRST_LOAD_AT + timedelta(days=1)
SHORT_LEASE = LeaseSettings(term=timedelta(seconds=3), renewal=timedelta(seconds=0.1))


class SimulatedKill(BaseException):
    """Simulate a process kill by bypassing ``except Exception`` handlers."""


def create_warehouse(spark, folder: Path) -> Warehouse:
    return Warehouse(
        TableStore(spark, str(folder / "store")),
        {RAW_DIR: ParquetSource(str(folder / "source"))},
    )


@pytest.fixture(scope="module")
def first_night(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    write_source_tables(folder / "source", **SOURCE_TABLES)
    return folder, create_warehouse(spark, folder).full_load(RAW_DIR, FIRST_LOAD_AT)


@pytest.fixture
def warehouse(spark, first_night, tmp_path) -> Warehouse:
    """Return an isolated copy of the warehouse after its initial load."""
    shutil.copytree(first_night[0], tmp_path, dirs_exist_ok=True)
    return create_warehouse(spark, tmp_path)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a function that rewrites the source tables with the given overrides."""
    return lambda **overrides: write_source_tables(
        tmp_path / "source", **{**SOURCE_TABLES, **overrides}
    )


def get_star_table_folders(warehouse: Warehouse) -> dict:
    return {
        name: warehouse.store.folders(name)
        for table in STAR_TABLES
        for name in (table, recent_table(table))
    }


def batches(warehouse: Warehouse) -> list[tuple]:
    return tuples(warehouse.audit.batches().select("batch_id", "status", "error_count"))


def create_customer_feed(spark, *rows):
    timestamped_rows = [
        (FIRST_LOAD_AT + timedelta(days=day_offset), *rest)
        for day_offset, *rest in rows
    ]
    return create_literal_df(spark, timestamped_rows, SCHEMAS["customer_feed"])


def test_initial_load_writes_star_schema_and_reports_metrics(first_night, warehouse):
    result = first_night[1]
    assert (
        result.code,
        result.lines.read,
        result.lines.inserted,
        result.lines.rejected,
    ) == (0, 4, 4, 0)
    assert result.members["dim_customer"] == MemberCounts(inserted=2, updated=0)
    assert batches(warehouse) == [(1, "SUCCESS", 0)]
    assert tuples(
        warehouse.star().lines(
            *FACT_KEY, "customer_state", "category", "seller_state", "payment_type"
        )
    ) == [
        ("o1", 1, "RJ", "casa", "RJ", "boleto"),
        ("o1", 2, "RJ", "unknown", "RJ", "boleto"),
        ("o2", 1, "RJ", "casa", "RJ", "unknown"),
        ("o3", 1, "MG", "casa", None, "unknown"),
    ]
    assert dict(
        tuples(warehouse.store.read(STATISTICS_TABLE).select("table_name", "row_count"))
    ) == {
        **{"fact_sales": 4, "dim_date": 1461, "dim_customer": 3},
        **{"dim_product": 2, "dim_seller": 2, "dim_payment_type": 3},
    }
    assert tuples(warehouse.store.read(NULLED_MEASURES_TABLE)) == [
        ("p1", "product_weight_g", "heavy", 1)
    ]
    known_keys = tuples(warehouse.known_keys())
    assert known_keys == [
        ("customer", "p1"),
        ("customer", "p2"),
        ("product", "p1"),
        ("seller", "s1"),
    ]


def test_rerun_leaves_star_files_unchanged_and_overwrites_staging(warehouse):
    folders_before = get_star_table_folders(warehouse)
    result = warehouse.full_load(RAW_DIR, NEXT_LOAD_AT)
    assert get_star_table_folders(warehouse) == folders_before
    assert set(result.members.values()) == {MemberCounts(0, 0)}
    assert warehouse.store.read("stg_order_items").count() == 5


def test_later_extract_upserts_order_lines_without_rewriting_files(warehouse, deliver):
    deliver(
        raw_customers=[("c2", "p1", "456", "santos", "SP")],
        raw_orders=[
            order("o2", "c2", "2018-06-01 10:00:00", delivered="2018-06-09 10:00:00")
        ],
        raw_order_items=[line("o2", 1, price="99.00"), line("o2", 2, price="5.00")],
    )
    folders_before = set(warehouse.store.folders(FACT_TABLE))
    warehouse.full_load(RAW_DIR, NEXT_LOAD_AT)
    columns = [
        "order_date_key",
        "delivered_date_key",
        "order_status",
        "price",
        "customer_state",
        "load_batch_id",
    ]
    assert tuples(
        warehouse.star().lines(*FACT_KEY, *columns).filter("order_id = 'o2'")
    ) == [
        ("o2", 1, 20180205, 20180609, "delivered", Decimal(10), "RJ", 2),
        ("o2", 2, 20180601, 20180609, "delivered", Decimal(5), "SP", 2),
    ]
    assert folders_before < set(warehouse.store.folders(FACT_TABLE))
    [updated_folder] = warehouse.store.folders(recent_table(FACT_TABLE))
    assert updated_folder.endswith("2018-02-01")


def test_invalid_lines_are_logged_by_key_and_leave_fact_table_unchanged(
    warehouse, deliver
):
    # These rows are intentionally invalid.
    deliver(
        raw_orders=[
            SOURCE_TABLES["raw_orders"][0],
            order("o2", delivered="2031-01-01"),
            order("o3", status=None),
        ],
        raw_order_items=[
            *(
                line("o1", 1, "abc"),
                line("o1", 3, "-1"),
                line("o1", 4, "1"),
                line("o1", 4, "2"),
            ),
            *(line("o2"), line("o3"), line("o4")),
        ],
    )
    folders_before = get_star_table_folders(warehouse)
    assert warehouse.full_load(RAW_DIR, NEXT_LOAD_AT).code == 2
    assert tuples(warehouse.audit.errors().select("source_key", "error_code")) == [
        *(("o1|1", -6502), ("o1|3", -2290), ("o1|4", -1)),
        *(("o2|1", -2291), ("o3|1", -1407), ("o4|1", -1400)),
    ]
    assert (
        "price=abc"
        in warehouse.audit.errors().filter("error_code = -6502").first().error_message
    )
    assert (
        batches(warehouse)[-1] == (2, "SUCCESS_WITH_ERRORS", 6)
        and get_star_table_folders(warehouse) == folders_before
    )


def test_missing_file_fails_batch_and_next_run_recovers(warehouse, deliver, tmp_path):
    (tmp_path / "source" / "raw_customers.parquet").unlink()
    folders_before = get_star_table_folders(warehouse), warehouse.store.folders(
        "stg_orders"
    )
    with pytest.raises(StepFailed):
        warehouse.full_load(RAW_DIR, NEXT_LOAD_AT)
    [error] = warehouse.audit.errors().collect()
    assert (error.step_name, error.source_key) == ("STAGE", "customers")
    assert "raw_customers.parquet" in error.error_message
    assert (
        get_star_table_folders(warehouse),
        warehouse.store.folders("stg_orders"),
    ) == folders_before
    deliver()
    warehouse.full_load(RAW_DIR, NEXT_LOAD_AT)
    assert batches(warehouse)[1:] == [(2, "FAILED", 1), (3, "SUCCESS", 0)]


def test_killed_load_keeps_committed_steps_and_is_marked_failed_by_next_run(
    spark, warehouse, deliver, tmp_path
):
    deliver(
        raw_sellers=[("s2",)],
        raw_order_items=[line("o1", 3, seller="s2"), line("o1", 4, price=None)],
    )
    prepare_inserts = fact.prepare_inserts

    def prepare_inserts_then_crash(*args):
        prepare_inserts(*args)
        # Disable commits: a killed process can neither renew nor release its lease.
        warehouse.store.commit = lambda *changes, notes=None: None
        raise SimulatedKill

    warehouse.lease_terms = SHORT_LEASE
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(fact, "prepare_inserts", prepare_inserts_then_crash)
        warehouse.full_load(RAW_DIR, NEXT_LOAD_AT)
    restarted = create_warehouse(spark, tmp_path)
    assert restarted.store.note("lease")
    assert (
        batches(restarted)[-1] == (2, "RUNNING", 0)
        and restarted.audit.errors().isEmpty()
    )
    assert (
        restarted.store.read("dim_seller").count(),
        restarted.store.read(FACT_TABLE).count(),
    ) == (3, 4)

    restarted.full_load(RAW_DIR, NEXT_LOAD_AT)
    assert batches(restarted)[1:] == [(2, "FAILED", 1), (3, "SUCCESS_WITH_ERRORS", 1)]
    assert restarted.store.read(FACT_TABLE).count() == 5
    assert restarted.audit.errors().select("error_id").distinct().count() == 2


def test_duplicate_source_key_fails_before_dimension_is_modified(warehouse, deliver):
    deliver(raw_sellers=[("s2", "1"), ("s2", "2")])
    folders_before = get_star_table_folders(warehouse)
    with pytest.raises(StepFailed, match="DIM_SELLER.*repeated key"):
        warehouse.full_load(RAW_DIR, NEXT_LOAD_AT)
    assert get_star_table_folders(warehouse) == folders_before


def test_rejected_loads_leave_tables_unchanged_and_release_lease(warehouse):
    folders_before = {
        table: warehouse.store.folders(table) for table in warehouse.store.tables
    }
    with pytest.raises(UnknownSourceError):
        warehouse.full_load("ELSEWHERE")
    with pytest.raises(LoadRejectedError, match="2 unknown id") as exc_info:
        warehouse.full_load(
            RAW_DIR, NEXT_LOAD_AT, partial(key_gate, warehouse.known_keys())
        )
    unknown_keys_df = exc_info.value.verdict.findings.select("key_type", "key_value")
    assert tuples(unknown_keys_df) == [("product", "late"), ("seller", None)]
    reader = TableStore(warehouse.store.spark, warehouse.store.root)
    assert {
        table: reader.folders(table) for table in reader.tables
    } == folders_before and not reader.note("lease")


def test_gate_runs_under_lease_on_same_snapshot_as_load(spark, warehouse, deliver):
    def validate_then_modify_source(extract):
        with pytest.raises(LoadInProgressError):
            require_no_active_load(TableStore(spark, warehouse.store.root))
        gate_result = key_gate(warehouse.known_keys(), extract)
        deliver(raw_order_items=[line("o3", 3, seller="stranger")])
        return gate_result

    deliver(raw_order_items=[line("o3", 2)])
    warehouse.full_load(RAW_DIR, NEXT_LOAD_AT, validate_then_modify_source)
    assert tuples(warehouse.star().lines(*FACT_KEY).filter("order_id = 'o3'")) == [
        ("o3", 1),
        ("o3", 2),
    ]


def test_gate_accepts_keys_present_only_in_warehouse(warehouse, deliver):
    deliver(raw_products=[], raw_sellers=[], raw_order_items=[line("o3", 2)])
    assert (
        warehouse.full_load(
            RAW_DIR, NEXT_LOAD_AT, partial(key_gate, warehouse.known_keys())
        ).lines.inserted
        == 1
    )


def test_active_load_renews_lease_past_initial_expiry(spark, warehouse):
    holder = TableStore(spark, warehouse.store.root)
    with load_lease(holder, SHORT_LEASE):
        time.sleep(SHORT_LEASE.term.total_seconds() + 0.5)
        with pytest.raises(LoadInProgressError):
            warehouse.full_load(RAW_DIR, NEXT_LOAD_AT)
    with load_lease(holder):
        revoke_lease(warehouse.store)
        with pytest.raises(ConcurrentWriteError):
            holder.commit()


def test_expired_lease_is_taken_over_and_previous_holder_cannot_commit(
    spark, warehouse
):
    holder = TableStore(spark, warehouse.store.root)
    with load_lease(
        holder, LeaseSettings(term=timedelta(seconds=2), renewal=timedelta(hours=1))
    ):
        with pytest.raises(LoadInProgressError):
            require_no_active_load(warehouse.store)
        assert warehouse.full_load(RAW_DIR, NEXT_LOAD_AT).code == 0
        with pytest.raises(ConcurrentWriteError):
            holder.commit()


def test_change_files_load_as_separate_batches_exactly_once(spark, warehouse):
    feed_df = create_customer_feed(
        spark,
        (1, "c2", "p1", "456", "santos", "SP"),
        (2, "c1", "p1", "00123", "rio", "RJ"),
    )
    initial_key = (
        warehouse.store.read("dim_customer")
        .filter("customer_unique_id = 'p1'")
        .first()
        .customer_key
    )
    assert warehouse.load_change_files(feed_df).members["dim_customer"] == MemberCounts(
        inserted=2, updated=1
    )
    history_df = warehouse.store.read("dim_customer").filter(
        "customer_unique_id = 'p1'"
    )
    has_initial_key = F.col("customer_key") == initial_key
    assert tuples(
        history_df.select(
            "version", "city", "is_current", "load_batch_id", has_initial_key
        )
    ) == [
        (1, "rio", "N", 2, True),
        (2, "santos", "N", 3, False),
        (3, "rio", "Y", 3, False),
    ]
    folders_before = get_star_table_folders(warehouse)
    assert (
        not warehouse.load_change_files(feed_df).batches
        and get_star_table_folders(warehouse) == folders_before
    )
    assert batches(warehouse) == [(n, "SUCCESS", 0) for n in (1, 2, 3)]
    require_passed(check_invariants(warehouse.store))


def test_malformed_change_file_is_logged_as_failed_batch(spark, warehouse, tmp_path):
    (tmp_path / "changes.csv").write_text("header\nc1,p1,1,rio,RJ,one field too many\n")
    changes_df = read_quoted(spark, str(tmp_path / "changes.csv"), CUSTOMERS)
    folders_before = get_star_table_folders(warehouse)
    with pytest.raises(StepFailed):
        warehouse.load_change_files(
            changes_df.withColumn("feed_at", F.lit(NEXT_LOAD_AT))
        )
    assert (
        batches(warehouse)[-1] == (2, "FAILED", 1)
        and get_star_table_folders(warehouse) == folders_before
    )
    assert "changes.csv" in warehouse.audit.errors().first().error_message


def test_rekey_late_members_updates_only_their_keys_and_is_idempotent(
    spark, warehouse, deliver
):
    late_extract = Extract.from_parquet(spark, deliver(raw_products=[("late", "moda")]))
    warehouse.load_dimensions(["dim_product"], late_extract)
    before_df = warehouse.store.read(FACT_TABLE).drop(
        "product_key", "unlisted_product_id"
    )
    assert tuples(warehouse.rekey_late_members().select(*FACT_KEY, "member_id")) == [
        ("o1", 2, "late")
    ]
    assert tuples(warehouse.store.read(FACT_TABLE).select(before_df.columns)) == tuples(
        before_df
    )
    assert ("late", "moda") in tuples(warehouse.star().lines("product_id", "category"))
    rekeyed_folders = get_star_table_folders(warehouse)
    assert (
        warehouse.rekey_late_members().isEmpty()
        and get_star_table_folders(warehouse) == rekeyed_folders
    )


def test_backfill_assigns_address_at_purchase_time_and_is_idempotent(warehouse):
    assert warehouse.backfill_customers() == 1
    states = tuples(warehouse.star().orders("customer_state"))
    assert states == [("o1", "RJ"), ("o2", "SP"), ("o3", "MG")]
    require_passed(check_invariants(warehouse.store))
    backfilled_folders = get_star_table_folders(warehouse)
    assert (
        warehouse.backfill_customers() == 0
        and get_star_table_folders(warehouse) == backfilled_folders
    )


def test_backfill_aborts_if_it_would_orphan_lines(spark, warehouse, deliver):
    warehouse.backfill_customers()
    folders_before = get_star_table_folders(warehouse)
    partial_history_dir = deliver(raw_orders=SOURCE_TABLES["raw_orders"][:1])
    with pytest.raises(StepFailed, match="1 unknown customer key"):
        warehouse.backfill_customers(Extract.from_parquet(spark, partial_history_dir))
    assert get_star_table_folders(warehouse) == folders_before


def test_order_fact_upserts_only_new_and_changed_orders(warehouse, deliver):
    def merge_orders() -> MemberCounts:
        return warehouse.load_orders().members["fact_orders"]

    assert (merge_orders(), merge_orders()) == (MemberCounts(3, 0), MemberCounts(0, 0))
    deliver(
        raw_orders=[
            *SOURCE_TABLES["raw_orders"][:2],
            order("o3", status=None),
            order("o4"),
        ]
    )
    warehouse.full_load(RAW_DIR, NEXT_LOAD_AT)
    assert (merge_orders(), merge_orders()) == (MemberCounts(1, 1), MemberCounts(0, 0))
    orders_df = warehouse.store.read("fact_orders").select(
        "order_id", "order_status", "line_count", "load_batch_id"
    )
    assert tuples(orders_df)[1:] == [
        ("o2", "shipped", 1, 2),
        ("o3", None, 1, 5),
        ("o4", "delivered", 0, 5),
    ]


def test_refresh_recomputes_only_modified_months_and_matches_full_rebuild(
    spark, warehouse, deliver
):
    target = TableStore.temporary(spark, "published")
    assert len(refresh_monthly_revenue(warehouse.store, target)) == 3
    deliver(
        raw_orders=[order("o1", status="canceled"), *SOURCE_TABLES["raw_orders"][1:]]
    )
    warehouse.full_load(RAW_DIR, NEXT_LOAD_AT)
    assert refresh_monthly_revenue(warehouse.store, target) == {date(2018, 1, 1): 2}
    assert tuples(target.read("monthly_revenue")) == tuples(
        monthly_revenue(warehouse.star())
    )
    assert (
        not refresh_monthly_revenue(warehouse.store, target)
        and target.commit_number == 2
    )


def test_checks_detect_each_type_of_corruption(spark, warehouse, tmp_path):
    store = warehouse.store
    extract = Extract.from_parquet(spark, str(tmp_path / "source"))
    lines_df = store.read(FACT_TABLE)
    customers_df = store.read("dim_customer")
    misdated_duplicate_df = lines_df.filter("order_id = 'o2'").withColumn(
        "delivered_date_key", F.lit(20310101)
    )
    store.replace(FACT_TABLE, lines_df.union(misdated_duplicate_df))
    store.replace(
        "dim_customer",
        customers_df.union(
            customers_df.filter("state = 'MG'").withColumn("version", F.lit(2))
        ),
    )
    store.replace("dim_seller", store.read("dim_seller").filter("seller_key > 0"))
    checks_df = check_warehouse(
        store,
        extract,
        create_customer_feed(spark, (1, "c2", "p1", "456", "santos", "SP")),
    )
    assert dict(
        tuples(
            checks_df.filter("NOT passed").selectExpr("check_name", "actual - expected")
        )
    ) == {
        **{
            "fact_rows": 1,
            "price_total": 10,
            "duplicate_fact_keys": 1,
            "orphan_references": 2,
        },
        **{
            "unknown_members": -1,
            "double_current": 1,
            "history_gaps": 1,
            "feed_mismatches": 1,
        },
    }
    with pytest.raises(CheckFailed, match="double_current is 1"):
        require_passed(checks_df)
