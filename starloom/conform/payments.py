"""Payment type labels and selection of each order's primary payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.logic import map_code
from starloom.functions.text import as_amount, as_number
from starloom.operators.columns import with_columns_evaluated_once, alias_columns
from starloom.operators.picks import Order, first_of, first_row, nulls_last

UNKNOWN_CODE = "unknown"

# Display labels for the common payment codes.
PAYMENT_LABELS = {
    "credit_card": "Credit card",
    "debit_card": "Debit card",
    "boleto": "Boleto (bank slip)",
    "voucher": "Voucher",
    "not_defined": "Not defined",
}


def payment_label(code_col: str) -> Column:
    """Return the label for a payment code. Unmapped codes fall back to title case, e.g. 'Gift Card'."""
    return F.coalesce(
        map_code(code_col, PAYMENT_LABELS), F.initcap(F.translate(code_col, "_", " "))
    )


def _parse_payments(payments: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        payments,
        amount=as_amount("payment_value"),
        number=as_number("payment_sequential"),
    )


def _get_payment_sort_order() -> Order:
    return [*nulls_last(-F.col("amount")), *nulls_last("number"), "payment_sequential"]


def get_primary_payment_types(payments: DataFrame) -> DataFrame:
    """Return the ``payment_type`` of each order's largest payment; ties go to the lowest sequence number."""
    return first_row(
        _parse_payments(payments),
        ["order_id"],
        _get_payment_sort_order(),
        ["payment_type"],
    )


def get_primary_payments(payments: DataFrame) -> DataFrame:
    """Return each order's largest payment, payment count and number of distinct payment types."""
    per_order = (
        _parse_payments(payments.distinct())
        .groupBy("order_id")
        .agg(
            *alias_columns(
                primary=first_of(
                    _get_payment_sort_order(),
                    ["payment_sequential", "payment_type", "amount"],
                ),
                payment_count=F.count("*"),
                # The collected set stays small: it is bounded by the number of payment codes.
                type_count=F.size(F.collect_set("payment_type")).cast("bigint"),
            )
        )
    )
    primary_payments = per_order.select(
        "order_id", "primary.*", "payment_count", "type_count"
    )
    return primary_payments.withColumnRenamed("amount", "payment_value")
