"""Operate a warehouse from a shell or a scheduler."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.estimates.statistics import column_statistics
from starloom.exports.change_file import (
    last_full_load_was_clean,
    find_moved_customers,
    write_change_file,
)
from starloom.exports.dashboard_files import (
    export_cohort_retention,
    export_revenue_trend,
)
from starloom.plans.lease import load_lease, revoke_lease
from starloom.plans.outcomes import BadArguments, Exit, run_unattended
from starloom.plans.staging import read_staged_extract
from starloom.plans.warehouse import QualityGate, Warehouse
from starloom.quality.checks import CheckFailed, check_invariants, require_passed
from starloom.quality.drift import BASELINE_TABLE, drift_gate, extract_shape
from starloom.quality.gate import key_gate, person_gate
from starloom.reports.catalog import KEYS_TABLE, publish_reports, register_views
from starloom.reports.refresh import refresh_monthly_revenue
from starloom.session import build_session
from starloom.sources.change_sources import CsvChanges
from starloom.sources.layouts import CUSTOMERS
from starloom.sources.locations import (
    DELTA_DIR,
    RAW_DIR,
    CsvSource,
    LandedSource,
    ParquetSource,
)
from starloom.sources.store import TableStore
from starloom.streaming.change_files import ChangeFileLoader

SOURCE_FORMATS = {
    "csv": CsvSource,
    "parquet": ParquetSource,
    "landed": LandedSource,
    "changes": CsvChanges,
}


class _RaisingArgumentParser(ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Raise instead of exiting with 2, which here means that a load had rejects."""
        raise BadArguments(f"{message}\n{self.format_usage()}")


def open_warehouse(spark: SparkSession, settings_file: str) -> Warehouse:
    """The warehouse that a JSON file describes by its ``root``, its ``sources`` and optionally its ``calendar``."""
    try:
        settings = json.loads(Path(settings_file).read_text())
        root = settings["root"]
        sources = {
            name: SOURCE_FORMATS[entry.pop("format")](**entry)
            for name, entry in settings["sources"].items()
        }
        span = settings.get("calendar")
        calendar = (
            Calendar(*map(date.fromisoformat, span)) if span else STANDARD_CALENDAR
        )
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise BadArguments(f"{settings_file}: {error!r}") from error
    return Warehouse(TableStore(spark, root), sources, calendar)


def _profile_staged_extract(warehouse: Warehouse) -> DataFrame:
    return extract_shape(read_staged_extract(warehouse.store), warehouse.calendar)


def _gate(
    warehouse: Warehouse, kind: str | None, for_changes: bool = False
) -> QualityGate | None:
    """The gate reads the warehouse only when it is called, which is under the lease."""

    def baseline() -> DataFrame:
        store = warehouse.store
        shape = (
            store.read(BASELINE_TABLE)
            if BASELINE_TABLE in store.tables
            else _profile_staged_extract(warehouse)
        )
        return shape.filter(shape.layout == CUSTOMERS.name) if for_changes else shape

    gates = {
        "keys": lambda extract: (person_gate if for_changes else key_gate)(
            warehouse.known_keys(), extract
        ),
        "drift": lambda extract: drift_gate(baseline(), extract, warehouse.calendar),
    }
    return gates.get(kind)


def load(warehouse: Warehouse, options: Namespace) -> int:
    """Run the nightly load from one of the configured sources."""
    return warehouse.full_load(options.source, gate=_gate(warehouse, options.gate)).code


def learn_shape(warehouse: Warehouse, _: Namespace) -> None:
    """Keep the shape of the staged extract as the drift gate's baseline, until it is learned again."""
    with load_lease(warehouse.store):
        warehouse.store.replace(BASELINE_TABLE, _profile_staged_extract(warehouse))


def cut_changes(warehouse: Warehouse, options: Namespace) -> None:
    """Write the address change file of the staged extract to a new folder."""
    if not last_full_load_was_clean(warehouse.audit.batches()):
        raise CheckFailed(f"the latest full load was not a clean load from {RAW_DIR}")
    staged = read_staged_extract(warehouse.store)
    write_change_file(
        find_moved_customers(staged.customers, staged.orders), options.path
    )


def load_changes(warehouse: Warehouse, options: Namespace) -> int:
    """Apply address changes from one of the configured sources to the customer history, as of now."""
    gate = _gate(warehouse, options.gate, for_changes=True)
    return warehouse.load_changes(options.source, options.file, gate=gate).code


def follow_changes(warehouse: Warehouse, options: Namespace) -> int:
    """Apply the change files that have appeared in a configured source since the last call."""
    follower = ChangeFileLoader(
        warehouse, options.source, _gate(warehouse, options.gate, for_changes=True)
    )
    follower.catch_up()
    return Exit.FAILED if follower.broken else Exit.DONE


def rekey(warehouse: Warehouse, _: Namespace) -> None:
    """Point lines with an unknown product or seller at members that have arrived since."""
    warehouse.rekey_late_members()


def load_orders(warehouse: Warehouse, _: Namespace) -> None:
    """Bring the order fact, with each order's milestones, up to date with the last full load."""
    warehouse.load_orders()


def backfill(warehouse: Warehouse, _: Namespace) -> None:
    """Date the customer history by the staged orders, and point each line at the version valid at its purchase."""
    warehouse.backfill_customers()


def check(warehouse: Warehouse, _: Namespace) -> None:
    """Verify the keys and the address history."""
    results = check_invariants(warehouse.store, warehouse.calendar)
    results.show(truncate=False)
    require_passed(results)


def sql(warehouse: Warehouse, options: Namespace) -> None:
    """Print the result of a query on the tables and reports."""
    store = warehouse.store
    for table in store.tables:
        store.read(table).createOrReplaceTempView(table)
    register_views(warehouse.star())
    store.spark.sql(options.query).show(options.rows, truncate=False)


def publish(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the twelve reports and the key list to the readers' folder."""
    target = TableStore(warehouse.store.spark, options.path)
    publish_reports(warehouse.star(), target).show(truncate=False)
    target.replace(KEYS_TABLE, warehouse.known_keys())


def refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Update the published monthly revenue from only the months in which lines were written since."""
    refresh_monthly_revenue(
        warehouse.store, TableStore(warehouse.store.spark, options.path)
    )


def export(warehouse: Warehouse, options: Namespace) -> None:
    """Write the two dashboard files to a folder."""
    star = warehouse.star()
    export_revenue_trend(star, options.path)
    export_cohort_retention(star, options.path)


def statistics(warehouse: Warehouse, options: Namespace) -> None:
    """Print the null counts, extremes and estimated distinct counts of a table's columns."""
    rows = warehouse.store.read(options.table)
    column_statistics(rows).show(len(rows.columns), truncate=False)


def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite a table with its recent updates folded in, in files of a good size."""
    with load_lease(warehouse.store):
        warehouse.store.compact(options.table)


def unused(warehouse: Warehouse, _: Namespace) -> None:
    """List the folders that a retention job may remove once no load or reader is using them."""
    for table in warehouse.store.tables:
        for folder in warehouse.store.unused_folders(table):
            print(folder)


def unlock(warehouse: Warehouse, _: Namespace) -> None:
    """Take the lease from a load that is stuck. That of a killed load runs out by itself."""
    revoke_lease(warehouse.store)


def _build_parser() -> ArgumentParser:
    parser = _RaisingArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "settings", help="JSON file that names the warehouse's root and its sources"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[Warehouse, Namespace], int | None]) -> ArgumentParser:
        arguments = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        arguments.set_defaults(action=action)
        return arguments

    for action in (load, load_changes, follow_changes):
        loading = command(action)
        loading.add_argument(
            "--source", default=RAW_DIR if action is load else DELTA_DIR
        )
        loading.add_argument(
            "--gate", choices=("keys", "drift"), help="check the input first"
        )
        if action is load_changes:
            loading.add_argument(
                "--file",
                help="a file or folder within the source, instead of all of it",
            )
    querying = command(sql)
    querying.add_argument("query")
    querying.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )
    for action in (statistics, compact):
        command(action).add_argument("table")
    for action in (cut_changes, publish, refresh, export):
        command(action).add_argument("path")
    for action in (learn_shape, load_orders, backfill, rekey, check, unused, unlock):
        command(action)
    return parser


def main(arguments: Sequence[str], spark: SparkSession | None = None) -> Exit:
    """Run one command and return its exit code."""

    def run() -> int | None:
        options = _build_parser().parse_args(arguments)
        return options.action(
            open_warehouse(spark or build_session(), options.settings), options
        )

    return run_unattended(run)
