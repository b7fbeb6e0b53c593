"""Profiling of an extract's raw text: column statistics, duplicate keys and orphaned records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.orders import get_latest_updates
from starloom.operators.columns import alias_columns
from starloom.operators.tallies import value_counts
from starloom.sources.extract import Extract
from starloom.sources.layouts import LAYOUTS, ORDERS


def column_profile(extract: Extract) -> DataFrame:
    """Compute exact counts, min/max lengths and values, and the most frequent value of every column."""
    return value_counts(
        {
            f"raw_{name}": extract.table(name).select(layout.columns)
            for name, layout in LAYOUTS.items()
        },
        row_count=F.sum("rows"),
        null_count=F.expr("sum(if(value IS NULL, rows, 0))"),
        distinct_count=F.count("value"),
        min_length=F.min(F.length("value")),
        max_length=F.max(F.length("value")),
        min_value=F.min("value"),
        max_value=F.max("value"),
        top_value=F.expr("min(if(value IS NULL, NULL, struct(-rows, value))).value"),
        top_count=F.expr("max(if(value IS NULL, 0, rows))"),
    )


def find_duplicate_keys(
    df: DataFrame, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return duplicate keys (of one or two columns), flagging those whose rows conflict."""
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    second_key = key_columns[1] if len(key_columns) > 1 else F.lit(None).cast("string")
    return (
        variants.groupBy(*key_columns)
        .agg(*alias_columns(row_count=F.sum("copies"), variant_count=F.count("*")))
        .filter("row_count > 1")
        .select(
            *alias_columns(
                table_name=F.lit(table_name), key_1=key_columns[0], key_2=second_key
            ),
            "row_count",
            "variant_count",
        )
        .withColumn("conflicting", F.col("variant_count") > 1)
    )


def _find_unmatched_ids(
    tables: Mapping[str, DataFrame],
    key_column: str,
    relations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Count rows per ID across all tables in a single shuffle, and return each relation's unmatched IDs."""
    tagged = (
        df.selectExpr(
            f"{key_column} AS key_value",
            *(f"{int(other == name)} AS {other}" for other in tables),
        )
        for name, df in tables.items()
    )
    ids = reduce(DataFrame.unionByName, tagged).filter("key_value IS NOT NULL")
    counts = ids.groupBy("key_value").agg(*(F.sum(name).alias(name) for name in tables))
    stack_args = ", ".join(
        f"'{name}', if({target} = 0, {source}, 0)"
        for name, (source, target) in relations.items()
    )
    unmatched_counts = counts.selectExpr(
        "key_value", f"stack({len(relations)}, {stack_args}) AS (relation, row_count)"
    )
    return unmatched_counts.filter("row_count > 0").select(
        "relation", "key_value", "row_count"
    )


def find_orphans(extract: Extract) -> DataFrame:
    """Find orphaned foreign keys, along with unreferenced orders and customer rows."""
    lines = extract.order_items
    orders = extract.orders
    translated = extract.categories.filter("product_category_name_english IS NOT NULL")
    unmatched_dfs = [
        _find_unmatched_ids(
            {"lines": lines, "payments": extract.payments, "orders": orders},
            "order_id",
            {
                "line_order": ("lines", "orders"),
                "payment_order": ("payments", "orders"),
                "order_lines": ("orders", "lines"),
                "order_payments": ("orders", "payments"),
            },
        ),
        _find_unmatched_ids(
            {"orders": orders, "customers": extract.customers},
            "customer_id",
            {
                "order_customer": ("orders", "customers"),
                "customer_order": ("customers", "orders"),
            },
        ),
        _find_unmatched_ids(
            {"lines": lines, "listed": extract.products},
            "product_id",
            {"line_product": ("lines", "listed")},
        ),
        _find_unmatched_ids(
            {"lines": lines, "listed": extract.sellers},
            "seller_id",
            {"line_seller": ("lines", "listed")},
        ),
        _find_unmatched_ids(
            {"products": extract.products, "translated": translated},
            "product_category_name",
            {"product_category": ("products", "translated")},
        ),
    ]
    return reduce(DataFrame.unionByName, unmatched_dfs)


def order_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the orders added or changed by their latest update, with the names of the changed columns."""
    existing = orders.select("order_id", F.struct(*ORDERS.values).alias("old"))
    changed_columns_sql = ", ".join(
        f"if({name} <=> old.{name}, NULL, '{name}')" for name in ORDERS.values
    )
    joined = get_latest_updates(updates).join(existing, "order_id", "left")
    return joined.selectExpr(
        "order_id",
        "if(old IS NULL, 'added', 'changed') AS change_type",
        f"if(old IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        "old.order_status AS old_status",
        "order_status AS new_status",
        "update_id",
    ).filter("changed_columns IS DISTINCT FROM ''")
