"""Star schema interface for reports: fact rows joined to the requested dimension attributes.

Reports are written against ``Star``. ``StoredStar`` reads from a loaded warehouse, and
``ExtractStar`` computes the same results directly from an extract, for use before or without a load.
Both join only the dimensions that the requested columns need.

Order columns: ``order_id``, ``order_status``, ``order_date``, ``order_month``,
``delivered_date``, ``estimated_date``, ``customer_unique_id``, ``customer_city``,
``customer_state``, ``payment_type``.

Order line columns: ``order_item_id``, ``price``, ``freight_value``, the source ``product_id`` and
``seller_id``, ``listed_product_id``, ``category``, ``weight_g``, ``listed_seller_id``,
``seller_city``, ``seller_state``.

Attributes of an unknown member are null, except ``category`` and ``payment_type``, which default to 'unknown'.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.conform.calendar import STANDARD_CALENDAR, Calendar
from starloom.conform.customers import (
    PERSON_KEY,
    build_address_history,
    get_purchase_sort_order,
)
from starloom.conform.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PAYMENT_TYPE,
    PRODUCT,
    SELLER,
    UNKNOWN_CATEGORY,
    product_members,
    seller_members,
)
from starloom.conform.fact import DATE_ROLES, FACT_TABLE
from starloom.conform.lines import SOUND, has_revenue_status, parse_items, parse_orders
from starloom.conform.payments import UNKNOWN_CODE, get_primary_payment_types
from starloom.functions.dates import date_from_key, month_start
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.picks import first_row
from starloom.sources.extract import Extract
from starloom.sources.scratch import materialize
from starloom.sources.store import TableStore
from starloom.sources.tables import FIRST_LOAD_AT

# Report column -> source column in the dimension.
_ADDRESS_ATTRIBUTES = {"customer_city": "city", "customer_state": "state"}
_PRODUCT_ATTRIBUTES = {
    "listed_product_id": "product_id",
    "category": "category_name_en",
    "weight_g": "weight_g",
}
_SELLER_ATTRIBUTES = {
    "listed_seller_id": "seller_id",
    "seller_city": "city",
    "seller_state": "state",
}
_NULL_DEFAULTS = {"category": UNKNOWN_CATEGORY, "payment_type": UNKNOWN_CODE}


def _filter_requested_attributes(
    attributes: Mapping[str, str], columns: Collection[str]
) -> dict[str, str]:
    return {name: source for name, source in attributes.items() if name in columns}


def _join_dimension(
    rows: DataFrame, dimension_df: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    return lookup(rows, dimension_df.select(key, *alias_columns(**attributes)), key)


def _project(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    return rows.selectExpr(
        *(
            (
                f"coalesce({name}, '{_NULL_DEFAULTS[name]}') AS {name}"
                if name in _NULL_DEFAULTS
                else name
            )
            for name in columns
        )
    )


class Star(ABC):
    """Query interface over the fact table and its dimensions."""

    @abstractmethod
    def _rows(self, columns: Collection[str], keep_all_lines: bool) -> DataFrame:
        """Return fact rows with at least ``columns``. Rows may be deduplicated unless ``keep_all_lines`` is set."""

    @abstractmethod
    def _products(self) -> DataFrame:
        """Return the listed members of the product dimension."""

    @abstractmethod
    def customer_history(self) -> DataFrame:
        """Return all address versions for each person."""

    def lines(self, *columns: str) -> DataFrame:
        """Return one row per order line, regardless of order status."""
        return _project(self._rows(columns, True), columns)

    def sales(self, *columns: str) -> DataFrame:
        """Return one row per order line that counts as revenue."""
        return _project(self._rows(columns, True).filter(has_revenue_status()), columns)

    def orders(self, *columns: str) -> DataFrame:
        """Return the distinct combinations of ``order_id`` and ``columns`` among sales, for counting orders."""
        keys = ["order_id", *columns]
        return _project(
            self._rows(keys, False).filter(has_revenue_status()), keys
        ).distinct()

    def order_revenue(self, *columns: str) -> DataFrame:
        """Return sales ``revenue`` grouped by ``order_id`` and ``columns``."""
        keys = ["order_id", *columns]
        return (
            self.sales(*keys, "price")
            .groupBy(*keys)
            .agg(F.sum("price").alias("revenue"))
        )

    def with_category(self, rows: DataFrame) -> DataFrame:
        """Look up ``category`` by ``product_id``, so that callers can aggregate or filter before the join."""
        joined = _join_dimension(
            rows,
            self._products(),
            "product_id",
            _filter_requested_attributes(_PRODUCT_ATTRIBUTES, ["category"]),
        )
        return _project(joined, joined.columns)


class StoredStar(Star):
    """A snapshot of a loaded warehouse, pinned to the store's commit at construction time."""

    # Join the customer last: this keeps the person id out of every shuffle and co-locates each order's lines.
    _OFFERS = (
        (PAYMENT_TYPE, {"payment_type": "payment_type_code"}),
        (SELLER, {"seller_id": "seller_id", **_SELLER_ATTRIBUTES}),
        (PRODUCT, {"product_id": "product_id", **_PRODUCT_ATTRIBUTES}),
        (CUSTOMER, {PERSON_KEY: PERSON_KEY, **_ADDRESS_ATTRIBUTES}),
    )

    def __init__(self, store: TableStore) -> None:
        self._fact = store.read(FACT_TABLE).withColumns(
            {date_col: date_from_key(key) for key, date_col in DATE_ROLES.items()}
        )
        self._members = {
            dimension.table: dimension.listed(store.read(dimension.table))
            for dimension in DIMENSIONS
        }

    def _rows(self, columns: Collection[str], keep_all_lines: bool) -> DataFrame:
        rows = self._fact
        for dimension, available_attributes in self._OFFERS:
            if attributes := _filter_requested_attributes(
                available_attributes, columns
            ):
                rows = _join_dimension(
                    rows,
                    self._members[dimension.table],
                    dimension.surrogate_key,
                    attributes,
                )
        natural_keys = [name for name in ("product_id", "seller_id") if name in columns]
        return rows.withColumns(
            {name: F.coalesce(name, f"unlisted_{name}") for name in natural_keys}
        )

    def _products(self) -> DataFrame:
        return self._members[PRODUCT.table]

    def customer_history(self) -> DataFrame:
        return self._members[CUSTOMER.table]


class PrejoinedStar(Star):
    """Materializes the lines of ``star`` with ``columns`` once for reuse. Other columns fall back to ``star``."""

    def __init__(self, star: Star, columns: Collection[str]) -> None:
        lines = star.lines(*dict.fromkeys(["order_id", "order_status", *columns]))
        self._star = star
        self._joined = materialize(lines).rows

    def _rows(self, columns: Collection[str], keep_all_lines: bool) -> DataFrame:
        return (
            self._joined
            if set(columns) <= set(self._joined.columns)
            else self._star._rows(columns, keep_all_lines)
        )

    def _products(self) -> DataFrame:
        return self._star._products()

    def customer_history(self) -> DataFrame:
        return self._star.customer_history()


class ExtractStar(Star):
    """A star computed from an extract, equivalent to loading it and then applying the change files in ``feed``.

    It also exposes columns that the fact table drops: source columns such as ``shipping_limit_date``,
    and ``purchase_state``, the state on the order's own customer row.
    """

    _LINE = {
        "product_id": "product_id",
        "seller_id": "seller_id",
        "shipping_limit_date": "shipping_limit_date",
        "price": "price_amount",
        "freight_value": "freight_amount",
    }

    def __init__(
        self,
        extract: Extract,
        feed: DataFrame | None = None,
        loaded_at: datetime = FIRST_LOAD_AT,
        calendar: Calendar = STANDARD_CALENDAR,
    ) -> None:
        self._extract = extract
        self._feed = feed
        self._loaded_at = loaded_at
        self._calendar = calendar

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> ExtractStar:
        """Build a star from the ``raw_`` tables in ``folder``."""
        return cls(Extract.from_parquet(spark, folder))

    def _rows(self, columns: Collection[str], keep_all_lines: bool) -> DataFrame:
        product_attributes = _filter_requested_attributes(_PRODUCT_ATTRIBUTES, columns)
        seller_attributes = _filter_requested_attributes(_SELLER_ATTRIBUTES, columns)
        join_keys = [
            key
            for key, attributes in (
                ("product_id", product_attributes),
                ("seller_id", seller_attributes),
            )
            if attributes
        ]
        line_attributes = _filter_requested_attributes(
            self._LINE, [*columns, *join_keys]
        )
        items = parse_items(self._extract.order_items).filter(f"item_fault = {SOUND}")
        if not (line_attributes or keep_all_lines):
            return (
                items.select("order_id")
                .distinct()
                .join(self._orders(columns), "order_id")
            )

        # An order has at most 1,000 valid lines. collect_set deduplicates them before the
        # shuffle and leaves the rows partitioned by order, for the join and for per-order sums.
        line = F.struct(*alias_columns(order_item_id="item_number", **line_attributes))
        lines_by_order = items.groupBy("order_id").agg(
            F.collect_set(line).alias("_lines")
        )
        rows = lines_by_order.join(self._orders(columns), "order_id").select(
            "*", F.inline("_lines")
        )
        if product_attributes:
            rows = _join_dimension(
                rows, self._products(), "product_id", product_attributes
            )
        if seller_attributes:
            rows = _join_dimension(
                rows,
                seller_members(self._extract.sellers),
                "seller_id",
                seller_attributes,
            )
        return rows

    def _orders(self, columns: Collection[str]) -> DataFrame:
        """Return valid orders with their attributes, joined before the fan-out to order lines."""
        extract = self._extract
        address = _filter_requested_attributes(_ADDRESS_ATTRIBUTES, columns)
        orders = parse_orders(extract.orders, self._calendar)
        if address or PERSON_KEY in columns or "purchase_state" in columns:
            customer_attributes = {
                PERSON_KEY: PERSON_KEY,
                "purchase_state": "customer_state",
                **{name: name for name in address},
            }
            orders = _join_dimension(
                orders, extract.customers, "customer_id", customer_attributes
            )
        if address:
            orders = self._with_first_address(orders, columns, list(address))
        orders = orders.filter(f"order_fault = {SOUND}")
        if "payment_type" in columns:
            orders = orders.join(
                get_primary_payment_types(extract.payments), "order_id", "left"
            )
        return orders.withColumn("order_month", month_start("order_date"))

    @staticmethod
    def _with_first_address(
        orders: DataFrame, columns: Collection[str], address: list[str]
    ) -> DataFrame:
        """Replace each order's address with the person's first address, reusing one join of orders and customers.

        A person with a valid order has a dated customer row, so their rows without an order cannot sort first.
        """
        required_columns = {
            *columns,
            "order_id",
            "order_status",
            "order_date",
            "order_fault",
            "customer_id",
            PERSON_KEY,
        }
        selected_columns = [name for name in orders.columns if name in required_columns]
        orders = materialize(
            orders.selectExpr(
                *selected_columns, "order_purchase_timestamp AS purchase_text"
            )
        ).rows
        return lookup(
            orders.drop(*address),
            first_row(orders, [PERSON_KEY], get_purchase_sort_order(), address),
            PERSON_KEY,
        )

    def _products(self) -> DataFrame:
        return product_members(self._extract.products, self._extract.categories)

    def customer_history(self) -> DataFrame:
        return build_address_history(
            self._extract.customers, self._extract.orders, self._feed, self._loaded_at
        )
