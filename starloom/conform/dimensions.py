"""Table definitions, unknown members and source transformations for the four surrogate-keyed dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.conform.payments import UNKNOWN_CODE, payment_label
from starloom.functions.text import as_number, padded_zip
from starloom.operators.changes import END_OF_TIME
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.sources.scratch import create_literal_df

UNKNOWN_KEY = -1
UNKNOWN_ID = "UNKNOWN"
UNKNOWN_CITY = "Unknown"
UNKNOWN_CATEGORY = "unknown"
NO_CATEGORY = "sem_categoria"

PRODUCT_MEASURES = {
    "weight_g": "product_weight_g",
    "length_cm": "product_length_cm",
    "height_cm": "product_height_cm",
    "width_cm": "product_width_cm",
    "photos_qty": "product_photos_qty",
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition. Sales with no matching member reference the ``unknown`` member, key -1."""

    table: str
    surrogate_key: str
    natural_key: str
    attributes: Mapping[str, str]
    unknown: Mapping[str, object]

    @property
    def types(self) -> dict[str, str]:
        return {
            self.surrogate_key: "bigint",
            self.natural_key: "string",
            **self.attributes,
            "load_batch_id": "bigint",
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def unknown_member(self, spark: SparkSession) -> DataFrame:
        """Return the unknown member as a single-row DataFrame."""
        values = {self.surrogate_key: UNKNOWN_KEY, **self.unknown}
        return create_literal_df(
            spark, [tuple(values.get(name) for name in self.types)], self.schema
        )

    def listed(self, members: DataFrame) -> DataFrame:
        """Filter out the unknown member."""
        return members.filter(f"{self.surrogate_key} <> {UNKNOWN_KEY}")

    def current(self, members: DataFrame) -> DataFrame:
        """Return the current row per natural key for new sales to reference, excluding the unknown member."""
        known_members = self.listed(members)
        return (
            known_members.filter("is_current = 'Y'")
            if "is_current" in self.attributes
            else known_members
        )


CUSTOMER = Dimension(
    "dim_customer",
    "customer_key",
    "customer_unique_id",
    {
        "version": "int",
        "zip_code_prefix": "string",
        "city": "string",
        "state": "string",
        "effective_from": "timestamp",
        "effective_to": "timestamp",
        "is_current": "string",
    },
    {
        "customer_unique_id": UNKNOWN_ID,
        "version": 1,
        "city": UNKNOWN_CITY,
        "effective_from": datetime(1900, 1, 1, tzinfo=UTC),
        "effective_to": END_OF_TIME,
        "is_current": "Y",
    },
)
PRODUCT = Dimension(
    "dim_product",
    "product_key",
    "product_id",
    {
        "category_name_pt": "string",
        "category_name_en": "string",
        **dict.fromkeys(PRODUCT_MEASURES, "int"),
    },
    {
        "product_id": UNKNOWN_ID,
        "category_name_pt": "desconhecido",
        "category_name_en": UNKNOWN_CATEGORY,
    },
)
SELLER = Dimension(
    "dim_seller",
    "seller_key",
    "seller_id",
    {"zip_code_prefix": "string", "city": "string", "state": "string"},
    {"seller_id": UNKNOWN_ID, "city": UNKNOWN_CITY},
)
PAYMENT_TYPE = Dimension(
    "dim_payment_type",
    "payment_type_key",
    "payment_type_code",
    {"payment_type_desc": "string"},
    {"payment_type_code": UNKNOWN_CODE, "payment_type_desc": "Unknown"},
)
DIMENSIONS = (CUSTOMER, PRODUCT, SELLER, PAYMENT_TYPE)


def product_members(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return products with typed measures and an English category, which falls back to the Portuguese name."""
    category_col = "product_category_name"
    return lookup(
        products.filter(F.col("product_id") != UNKNOWN_ID), categories, category_col
    ).select(
        "product_id",
        *alias_columns(
            category_name_pt=F.coalesce(category_col, F.lit(NO_CATEGORY)),
            category_name_en=F.coalesce(
                "product_category_name_english", category_col, F.lit(UNKNOWN_CATEGORY)
            ),
            **{
                measure: as_number(source_col)
                for measure, source_col in PRODUCT_MEASURES.items()
            },
        ),
    )


def find_unparseable_measures(products: DataFrame) -> DataFrame:
    """Return the measure values that ``product_members`` sets to null because they do not parse as numbers."""
    measures = products.unpivot(
        "product_id", list(PRODUCT_MEASURES.values()), "measure", "value"
    )
    return measures.filter(F.isnotnull("value") & as_number("value").isNull())


def seller_members(sellers: DataFrame) -> DataFrame:
    """Return sellers with padded zip codes."""
    return sellers.filter(F.col("seller_id") != UNKNOWN_ID).select(
        "seller_id",
        *alias_columns(
            zip_code_prefix=padded_zip("seller_zip_code_prefix"),
            city="seller_city",
            state="seller_state",
        ),
    )


def payment_type_members(payments: DataFrame) -> DataFrame:
    """Return the distinct payment codes in use, with their labels."""
    codes = (
        payments.select("payment_type")
        .filter(F.col("payment_type") != UNKNOWN_CODE)
        .distinct()
    )
    return codes.select(
        *alias_columns(
            payment_type_code="payment_type",
            payment_type_desc=payment_label("payment_type"),
        )
    )


def union_keys(**ids: DataFrame) -> DataFrame:
    """Union single-column id DataFrames into ``key_type`` and ``key_value`` rows, using each keyword as the type."""
    labeled_dfs = (
        df.select(F.lit(key_type), "*").toDF("key_type", "key_value")
        for key_type, df in ids.items()
    )
    return reduce(DataFrame.union, labeled_dfs)
