"""A denormalized sales table that analysts can query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY
from starloom.conform.dimensions import UNKNOWN_CITY, UNKNOWN_ID
from starloom.conform.fact import FACT_KEY
from starloom.conform.star import Star
from starloom.functions.dates import year_month
from starloom.sources.store import TableStore

WIDE_TABLE = "sales_wide"


def wide_sales(star: Star) -> DataFrame:
    """Return one row per sale with its date, customer, product and seller attributes."""
    attributes = [
        *(PERSON_KEY, "customer_city", "customer_state"),
        *("listed_product_id", "category", "weight_g"),
        *("listed_seller_id", "seller_state"),
        *("price", "freight_value"),
    ]
    return (
        star.sales(*FACT_KEY, "order_date", *attributes)
        .select(
            *FACT_KEY,
            "order_date",
            year_month("order_date").alias("year_month"),
            *attributes,
        )
        .withColumn(
            "customer_city",
            F.when(F.isnull(PERSON_KEY), UNKNOWN_CITY).otherwise(
                F.col("customer_city")
            ),
        )
        .withColumnsRenamed(
            {"listed_product_id": "product_id", "listed_seller_id": "seller_id"}
        )
        .fillna(UNKNOWN_ID, [PERSON_KEY, "product_id", "seller_id"])
    )


def export_wide_sales(sales: DataFrame, target: TableStore) -> DataFrame:
    """Write ``sales`` partitioned by month, overwriting only the partitions present in the input."""
    change = target.prepare(WIDE_TABLE, sales, append=True, partition_by="year_month")
    target.commit(change.replacing_partitions(change.written_partitions))
    return target.read(WIDE_TABLE)
