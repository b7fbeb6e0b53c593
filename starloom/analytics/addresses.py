"""Customer address history (SCD Type 2) and revenue attribution by address version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.conform.customers import (
    ADDRESS_COLUMNS,
    PERSON_KEY,
    union_customers_with_feed,
    get_order_addresses,
    get_purchase_sort_order,
    with_address,
    with_purchase_text,
)
from starloom.conform.star import ExtractStar
from starloom.functions.logic import yes_no_flag
from starloom.functions.money import money_sum
from starloom.functions.text import as_instant
from starloom.operators.changes import END_OF_TIME
from starloom.operators.columns import with_columns_evaluated_once, alias_columns
from starloom.operators.joins import lookup
from starloom.operators.ordered import OrderedRows
from starloom.operators.picks import first_of
from starloom.sources.extract import Extract
from starloom.sources.scratch import materialize

# Maximum purchases per person to sort in a single task. Larger groups are sorted in slices.
WINDOW_ROWS = 500_000

_CHANGE_TYPE_SQL = """CASE
    WHEN first.state IS DISTINCT FROM last.state THEN 'state'
    WHEN first.city IS DISTINCT FROM last.city THEN 'city'
    WHEN first.zip_code_prefix IS DISTINCT FROM last.zip_code_prefix THEN 'zip'
    ELSE 'returned'
END"""


def count_address_changes_by_type(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count persons with multiple addresses, grouped by how their last address differs from their first."""
    address_record = F.struct(*get_purchase_sort_order(), *ADDRESS_COLUMNS)
    persons = (
        get_order_addresses(customers, orders)
        .groupBy(PERSON_KEY, *ADDRESS_COLUMNS)
        .agg(*alias_columns(first=F.min(address_record), last=F.max(address_record)))
        .groupBy(PERSON_KEY)
        .agg(
            *alias_columns(
                first=F.min("first"), last=F.max("last"), addresses=F.count("*")
            )
        )
    )
    return (
        persons.filter("addresses >= 2")
        .groupBy(
            *alias_columns(
                change_kind=F.expr(_CHANGE_TYPE_SQL),
                from_state="first.state",
                to_state="last.state",
            )
        )
        .agg(
            *alias_columns(person_count=F.count("*"), max_addresses=F.max("addresses"))
        )
    )


def _get_timestamped_purchases(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join orders that have a valid purchase timestamp (``moment``) to their customer row and address."""
    valid_orders = with_columns_evaluated_once(
        orders, moment=as_instant("order_purchase_timestamp")
    ).filter("moment IS NOT NULL")
    return with_address(lookup(valid_orders, customers, "customer_id", "inner"))


def _group_purchases_by_timestamp(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by person and timestamp, flagging rows where the ``address`` changes with ``opens``."""
    purchase_events = purchases.groupBy(PERSON_KEY, "moment").agg(
        *alias_columns(
            orders=F.count("*"),
            address=F.max_by(F.struct(*ADDRESS_COLUMNS), "customer_id"),
        )
    )
    return (
        OrderedRows(purchase_events, [PERSON_KEY], ["moment"])
        .scan(sums=["orders"], neighbours=["address"])
        .selectExpr(
            PERSON_KEY,
            "moment",
            "address",
            "int(address IS DISTINCT FROM previous_address) AS opens",
            "total_orders - running_orders + orders AS orders_to_come",
        )
    )


def _build_validity_columns() -> list[Column]:
    """Build the SCD Type 2 validity columns from ``moment`` and ``next_moment`` (null for the current version)."""
    return alias_columns(
        effective_from="moment",
        effective_to=F.coalesce("next_moment", F.lit(END_OF_TIME)),
        is_current=yes_no_flag(F.isnull("next_moment")),
    )


def _assign_versions_windowed(purchases: DataFrame) -> DataFrame:
    """Assign each order a ``version``. The order that starts a version carries its attributes in ``opening``."""
    person_window = Window.partitionBy(PERSON_KEY).orderBy(
        "moment", F.desc("customer_id")
    )
    preceding_window, running_window = (
        person_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.currentRow)
    )
    later_versions_window = (
        Window.partitionBy(PERSON_KEY)
        .orderBy(F.desc("version"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_first_at_timestamp = (
        ~F.lag("moment").over(person_window).eqNullSafe(F.col("moment"))
    )
    return (
        purchases.withColumn(
            "address", F.when(is_first_at_timestamp, F.struct(*ADDRESS_COLUMNS))
        )
        .withColumn(
            "previous", F.last("address", ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "opens", F.expr("address IS NOT NULL AND address IS DISTINCT FROM previous")
        )
        .withColumn("version", F.count_if("opens").over(running_window).cast("int"))
        .withColumn(
            "next_moment",
            F.min(F.when(F.col("opens"), F.col("moment"))).over(later_versions_window),
        )
        .withColumn(
            "opening",
            F.when(
                F.col("opens"), F.struct(*ADDRESS_COLUMNS, *_build_validity_columns())
            ),
        )
        .select(PERSON_KEY, "version", "order_id", "opening")
    )


def _assign_versions_sliced(purchases: DataFrame) -> DataFrame:
    """Assign versions in slices to handle skewed keys. Each ``opening`` is a separate row with a null ``order_id``."""
    purchase_events = _group_purchases_by_timestamp(purchases)
    running_counts = OrderedRows(purchase_events, [PERSON_KEY], ["moment"]).scan(
        sums=["opens"]
    )
    version_lookup = running_counts.selectExpr(
        PERSON_KEY, "moment", "int(running_opens) AS version"
    )
    order_versions = lookup(
        purchases, version_lookup, [PERSON_KEY, "moment"], "inner"
    ).select(PERSON_KEY, "version", "order_id")
    history = build_history_from_purchases(purchase_events)
    version_struct = F.struct(
        *history.drop(PERSON_KEY, "version", "order_count").columns
    )
    return order_versions.unionByName(
        history.select(PERSON_KEY, "version", version_struct.alias("opening")),
        allowMissingColumns=True,
    )


def purchase_versions(
    customers: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the address history derived from purchases, and each order's person and ``version``.

    Avoids a range join and shuffles purchases by person once. Only persons with more than ``WINDOW_ROWS``
    purchases need extra passes.
    """
    timestamped = _get_timestamped_purchases(customers, orders).select(
        PERSON_KEY, "moment", "customer_id", "order_id", *ADDRESS_COLUMNS
    )
    purchases = materialize(timestamped).rows
    person_hash = F.xxhash64(PERSON_KEY)
    key_counts = purchases.groupBy(person_hash.alias("_large")).count()
    skewed_keys = materialize(
        key_counts.filter(F.col("count") > WINDOW_ROWS).drop("count")
    )
    if skewed_keys.row_count:
        skewed_hashes = F.broadcast(skewed_keys.rows)
        is_skewed = person_hash == F.col("_large")
        regular_purchases, skewed_purchases = (
            purchases.join(skewed_hashes, is_skewed, how)
            for how in ("left_anti", "left_semi")
        )
        versioned = _assign_versions_windowed(regular_purchases).unionByName(
            _assign_versions_sliced(skewed_purchases)
        )
    else:
        versioned = _assign_versions_windowed(purchases)

    materialized = materialize(versioned).rows
    history = materialized.filter("opening IS NOT NULL").select(
        PERSON_KEY, "version", "opening.*"
    )
    return history, materialized.drop("opening").dropna()


def build_history_from_purchases(purchase_events: DataFrame) -> DataFrame:
    """Build address versions, each with its ``order_count``, from purchases grouped by person and timestamp."""
    return (
        OrderedRows(purchase_events.filter("opens = 1"), [PERSON_KEY], ["moment"])
        .scan(neighbours=["moment", "orders_to_come"])
        .select(
            PERSON_KEY,
            F.col("position").cast("int").alias("version"),
            "address.*",
            *_build_validity_columns(),
            F.expr("orders_to_come - nvl(next_orders_to_come, 0)").alias("order_count"),
        )
    )


def backfill_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Backfill address versions, using purchase timestamps as effective dates.

    A reseller may have millions of purchases and versions, so neither is sorted with a plain window function.
    """
    return build_history_from_purchases(
        _group_purchases_by_timestamp(_get_timestamped_purchases(customers, orders))
    )


def join_versions_as_of_update(
    updates: DataFrame, customers: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each order update to its person's address version as of ``extracted_at``."""
    distinct_updates = updates.select(
        "update_id", "order_id", "extracted_at", "customer_id"
    ).distinct()
    person_updates = lookup(
        distinct_updates, customers.select("customer_id", PERSON_KEY), "customer_id"
    ).drop("customer_id")
    as_of_condition = F.expr(
        "effective_from <= extracted_at AND (extracted_at < effective_to OR is_current = 'Y')"
    )
    return lookup(
        person_updates, history, PERSON_KEY, only_if=as_of_condition
    ).selectExpr(
        *person_updates.columns, "version", "state", "effective_from AS valid_from"
    )


def compute_revenue_by_address(
    extract: Extract, feed: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Compute revenue per state, attributing sales to the first-loaded, at-purchase and current address."""
    address_records = with_purchase_text(
        union_customers_with_feed(extract.customers, feed, loaded_at), extract.orders
    )
    person_states = address_records.groupBy(PERSON_KEY).agg(
        *alias_columns(
            loaded=first_of(["feed_at", *get_purchase_sort_order()], ["state"])[
                "state"
            ],
            current=first_of(
                [-F.unix_micros("feed_at"), *get_purchase_sort_order()], ["state"]
            )["state"],
        )
    )
    person_revenue = (
        ExtractStar(extract)
        .sales(PERSON_KEY, "purchase_state", "price")
        .groupBy(PERSON_KEY, *alias_columns(purchase="purchase_state"))
        .agg(F.sum("price").alias("revenue"))
    )
    attribution_bases = ["loaded", "purchase", "current"]
    attributed_revenue = person_revenue.join(person_states, PERSON_KEY, "left").unpivot(
        "revenue", attribution_bases, "basis", "state"
    )
    totals = {
        f"{basis}_revenue": money_sum(F.when(F.col("basis") == basis, F.col("revenue")))
        for basis in attribution_bases
    }
    return attributed_revenue.groupBy("state").agg(*alias_columns(**totals))
