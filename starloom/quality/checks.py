"""Data quality checks on a loaded warehouse: source totals, key uniqueness, foreign keys and address history."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.conform.calendar import DATE_TABLE, STANDARD_CALENDAR, Calendar
from starloom.conform.customers import ADDRESS_COLUMNS, PERSON_KEY, with_address
from starloom.conform.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    SELLER,
    UNKNOWN_ID,
    UNKNOWN_KEY,
)
from starloom.conform.fact import DATE_ROLES, FACT_KEY, FACT_TABLE
from starloom.conform.star import ExtractStar
from starloom.functions.money import MONEY_TYPE, to_money
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.parallel import run_concurrently
from starloom.sources.extract import Extract
from starloom.sources.scratch import create_literal_df, materialize
from starloom.sources.store import TableStore

CHECK_SCHEMA = (
    f"check_name string, expected {MONEY_TYPE}, actual {MONEY_TYPE}, passed boolean"
)


class CheckFailed(AssertionError):
    """Raised when stored or exported data fails a quality check."""


def _aggregate_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    return df.agg(
        *(
            to_money(F.coalesce(value, F.lit(0))).alias(name)
            for name, value in aggregates.items()
        )
    )


def _collect_metrics(figures: list[DataFrame]) -> Counter:
    """Collect single-row aggregates concurrently and sum the metrics by name."""
    totals = Counter()
    for row in run_concurrently(figures[0].sparkSession, [df.first for df in figures]):
        totals.update(row.asDict())
    return totals


def _missing_keys(fact: DataFrame, dim_keys: DataFrame, key: str) -> DataFrame:
    # Avoid an anti join: Spark would push it below the distinct and shuffle every fact row.
    known_keys = dim_keys.toDF(key).withColumn("found", F.lit(True))
    return (
        fact.select(key)
        .dropna()
        .distinct()
        .join(known_keys, key, "left")
        .filter("found IS NULL")
        .select(key)
    )


def _orphaned_lines(store: TableStore) -> DataFrame:
    """Return fact rows with a foreign key missing from its dimension, checking each date role separately.

    Only distinct keys are joined to the dimensions. Fact rows are then joined to the missing keys (usually none).
    """
    keys_by_column = {
        role: store.read(DATE_TABLE).select("date_key") for role in DATE_ROLES
    }
    keys_by_column.update(
        {
            d.surrogate_key: store.read(d.table).select(d.surrogate_key)
            for d in DIMENSIONS
        }
    )
    fact = store.read(FACT_TABLE).select(*keys_by_column)
    tasks = [
        partial(materialize, _missing_keys(fact, dim_keys, key))
        for key, dim_keys in keys_by_column.items()
    ]
    lines = fact.withColumn("orphaned", F.lit(False))
    for key, missing in zip(keys_by_column, run_concurrently(store.spark, tasks)):
        if missing.row_count:
            lines = lookup(lines, missing.rows.withColumn("missing", F.lit(True)), key)
            lines = lines.withColumn(
                "orphaned", F.expr("orphaned OR missing IS NOT NULL")
            ).drop(key, "missing")
    return lines.filter("orphaned")


def _feed_mismatches(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Return persons in the feed whose current address matches none of their rows in their latest change file."""
    joined = lookup(
        with_address(feed),
        current.select(PERSON_KEY, F.struct(*ADDRESS_COLUMNS).alias("current")),
        PERSON_KEY,
    )
    matches = F.struct(*ADDRESS_COLUMNS).eqNullSafe(F.col("current")).alias("matches")
    return (
        joined.groupBy(PERSON_KEY)
        .agg(F.max(F.struct("feed_at", matches)).alias("latest"))
        .filter("NOT latest.matches")
    )


def _warehouse_metrics(store: TableStore) -> list[DataFrame]:
    row_count = F.count("*")
    # An order's lines are stored contiguously. Partitioning by order_id preserves that, so the shuffle compresses well.
    fact = store.read(FACT_TABLE).repartition("order_id")
    per_key = fact.groupBy(*FACT_KEY).agg(
        *alias_columns(lines=row_count, price=F.sum("price"))
    )
    history = CUSTOMER.listed(store.read(CUSTOMER.table))
    next_start = F.lead("effective_from").over(
        Window.partitionBy(PERSON_KEY).orderBy("version")
    )
    per_person = (
        history.withColumn("gap", next_start != F.col("effective_to"))
        .groupBy(PERSON_KEY)
        .agg(
            *alias_columns(
                current=F.count_if(F.col("is_current") == "Y"), gaps=F.count_if("gap")
            )
        )
    )
    return [
        _aggregate_metrics(
            per_key,
            fact_rows=F.sum("lines"),
            price_total=F.sum("price"),
            duplicate_fact_keys=F.expr("count_if(lines > 1)"),
        ),
        _aggregate_metrics(
            per_person,
            current_persons=F.expr("count_if(current > 0)"),
            double_current=F.expr("count_if(current > 1)"),
            history_gaps=F.sum("gaps"),
        ),
        _aggregate_metrics(
            PRODUCT.listed(store.read(PRODUCT.table)), products=row_count
        ),
        _aggregate_metrics(SELLER.listed(store.read(SELLER.table)), sellers=row_count),
        _aggregate_metrics(store.read(DATE_TABLE), calendar_days=row_count),
        *(
            _aggregate_metrics(
                store.read(d.table).filter(F.col(d.surrogate_key) == UNKNOWN_KEY),
                unknown_members=row_count,
            )
            for d in DIMENSIONS
        ),
        _aggregate_metrics(_orphaned_lines(store), orphan_references=row_count),
    ]


def _source_metrics(
    extract: Extract, feed: DataFrame, calendar: Calendar
) -> list[DataFrame]:
    row_count = F.count("*")
    persons = extract.customers.select(PERSON_KEY).unionByName(feed.select(PERSON_KEY))
    return [
        _aggregate_metrics(
            ExtractStar(extract, calendar=calendar).lines("price"),
            fact_rows=row_count,
            price_total=F.sum("price"),
        ),
        _aggregate_metrics(persons, current_persons=F.count_distinct(PERSON_KEY)),
        _aggregate_metrics(
            extract.products, products=F.count_if(F.col("product_id") != UNKNOWN_ID)
        ),
        _aggregate_metrics(
            extract.sellers, sellers=F.count_if(F.col("seller_id") != UNKNOWN_ID)
        ),
    ]


def _invariants(calendar: Calendar) -> dict[str, int]:
    violations = (
        "duplicate_fact_keys",
        "orphan_references",
        "double_current",
        "history_gaps",
    )
    return {
        "calendar_days": calendar.day_count,
        "unknown_members": len(DIMENSIONS),
        **dict.fromkeys(violations, 0),
    }


def _compared(
    store: TableStore, expected: Mapping[str, Decimal | int], actual: Counter
) -> DataFrame:
    results = [
        (name, Decimal(value), actual[name], actual[name] == value)
        for name, value in expected.items()
    ]
    return create_literal_df(store.spark, results, CHECK_SCHEMA)


def check_invariants(
    store: TableStore, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Check the invariants that must hold regardless of load history, returning one row per check."""
    return _compared(
        store, _invariants(calendar), _collect_metrics(_warehouse_metrics(store))
    )


def check_warehouse(
    store: TableStore,
    extract: Extract,
    feed: DataFrame,
    calendar: Calendar = STANDARD_CALENDAR,
) -> DataFrame:
    """Check the invariants and totals of a warehouse loaded only from ``extract`` and the change files in ``feed``."""
    mismatches = _feed_mismatches(CUSTOMER.current(store.read(CUSTOMER.table)), feed)
    stored_metrics = [
        *_warehouse_metrics(store),
        _aggregate_metrics(mismatches, feed_mismatches=F.count("*")),
    ]
    tasks = [
        partial(_collect_metrics, metrics)
        for metrics in (_source_metrics(extract, feed, calendar), stored_metrics)
    ]
    source_totals, actual = run_concurrently(store.spark, tasks)
    return _compared(
        store, {**source_totals, **_invariants(calendar), "feed_mismatches": 0}, actual
    )


def require_passed(checks: DataFrame) -> DataFrame:
    """Return the check results, or raise ``CheckFailed`` listing the failed checks."""
    if failed := checks.filter("NOT passed").collect():
        raise CheckFailed(
            "; ".join(
                f"{row.check_name} is {row.actual}, not {row.expected}"
                for row in failed
            )
        )
    return checks
