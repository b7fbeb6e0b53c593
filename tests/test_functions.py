"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.conform.payments import payment_label
from starloom.functions.dates import (
    date_key,
    date_from_key,
    month_index,
    month_from_index,
)
from starloom.functions.digest import EMPTY_DIGEST, rows_digest
from starloom.functions.logic import any_column_differs
from starloom.functions.money import growth_percent, divide_money, percent
from starloom.functions.text import as_amount, as_day, as_instant, as_number, padded_zip
from starloom.sources.scratch import create_literal_df
from tests.comparison import tuples

# Synthetic, intentionally malformed inputs.
INVALID_NUMBERS = ["", "01", "+1", "-1", " 1", "1\n", "1.0", "٣", "1000000000"]
INVALID_AMOUNTS = [
    "",
    ".5",
    "5.",
    "+5",
    "5 ",
    "1e2",
    "1,5",
    "NaN",
    "99999999.995",
    "-100000000",
]
INVALID_DATES = ["", "2017", "2017-02-29", "0000-01-01"]
INVALID_TIMESTAMPS = [
    *INVALID_DATES,
    "2017-1-1T0:0:0",
    "2017-1-1 24:0:0",
    "2017-1-1 0:0:60",
    "2017-1-1 0:0",
]


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (as_number, {"0": 0, "999999999": 999_999_999}, INVALID_NUMBERS),
        (
            as_amount,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "-0.004": 0,
                "007": 7,
            },
            INVALID_AMOUNTS,
        ),
        (
            as_day,
            {
                "2016-2-29": date(2016, 2, 29),
                "9999-12-31 23:59:59": date.max,
                "0001-1-1": date.min,
            },
            INVALID_TIMESTAMPS,
        ),
        # The first timestamp falls in a daylight saving gap in the session time zone.
        (
            as_instant,
            {
                "2017-10-15 0:3:5": datetime(2017, 10, 15, 0, 3, 5),
                "2017-1-2": datetime(2017, 1, 2),
            },
            INVALID_TIMESTAMPS,
        ),
        (padded_zip, {"123": "00123", "1234567": "12345", "": "00000"}, []),
        (
            payment_label,
            {
                "boleto": "Boleto (bank slip)",
                "BOLETO": "Boleto",
                "gift_CARD x-y": "Gift Card X-y",
            },
            [],
        ),
    ],
)
def test_string_parsers(spread, reader, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    input_df = create_literal_df(spread, [(text,) for text in expected], "text string")
    assert dict(tuples(input_df.select("text", reader("text")))) == expected


def test_date_keys_and_month_indexes_round_trip(spark):
    dates_df = spark.range(1500).selectExpr(
        "date_add(DATE '2015-12-15', int(id)) AS day"
    )
    encoded_df = dates_df.withColumns(
        {"key": date_key("day"), "month": month_index("day")}
    )
    is_mismatch = (date_from_key("key") != F.col("day")) | (
        month_from_index("month") != F.trunc("day", "month")
    )
    assert encoded_df.filter(is_mismatch).isEmpty()


def test_ratios_round_half_away_from_zero_and_are_null_for_zero_divisor(spark):
    df = create_literal_df(spark, [(1, 0), (1, 8), (1, 32), (15, 16)], "a int, b int")
    ratios_df = df.select(
        "a", "b", divide_money("a", "b"), percent("a", "b"), growth_percent("a", "b")
    )
    assert [tuple(map(str, row[2:])) for row in tuples(ratios_df)] == [
        ("None", "None", "None"),
        ("0.13", "12.50", "-87.5"),
        ("0.03", "3.13", "-96.9"),
        ("0.94", "93.75", "-6.3"),
    ]


def test_any_column_differs_is_null_safe(spark):
    df = create_literal_df(
        spark, [(None, None), (None, ""), ("a", "A"), ("a", "a")], "a string, b string"
    )
    assert [
        row[2] for row in tuples(df.select("*", any_column_differs(["a"], ["b"])))
    ] == [False, True, True, False]


def test_digest_ignores_row_order_but_depends_on_duplicates_and_null_position(spark):
    def compute_digest(*rows):
        return (
            create_literal_df(spark, rows, "a string, b string")
            .agg(rows_digest(["a", "b"]))
            .first()[0]
        )

    x, y = ("v", None), (None, "v")
    assert compute_digest(x, y) == compute_digest(y, x)
    assert (
        len(
            {
                compute_digest(x),
                compute_digest(y),
                compute_digest(x, x),
                compute_digest(y, y),
                compute_digest(x, y),
            }
        )
        == 5
    )
    assert compute_digest() == EMPTY_DIGEST
