"""Tests for the files written by the export jobs."""

from __future__ import annotations

from datetime import datetime
from math import sqrt

import pytest

from starloom.conform.star import ExtractStar
from starloom.exports import dashboard_files, jobs
from starloom.exports.sample import sample_extract, write_extract
from starloom.exports.wide_sales import WIDE_TABLE, export_wide_sales, wide_sales
from starloom.quality.checks import CheckFailed
from starloom.reports.revenue import monthly_revenue
from starloom.sources.csv_files import read_quoted
from starloom.sources.extract import Extract
from starloom.sources.layouts import LAYOUTS
from starloom.sources.store import TableStore
from tests.comparison import assert_tables_equal, query, tuples
from tests.folders import line, order, write_source_tables


@pytest.fixture
def star_of(spark, tmp_path_factory):
    """Return a factory that builds a star schema with one sale per date and price pair."""

    def build(price_by_date: dict[str, str]) -> ExtractStar:
        data_dir = write_source_tables(
            tmp_path_factory.mktemp("sales"),
            raw_orders=[order(day, bought=day) for day in price_by_date],
            raw_order_items=[
                line(day, price=price) for day, price in price_by_date.items()
            ],
        )
        return ExtractStar.from_parquet(spark, data_dir)

    return build


def test_revenue_export_overwrites_previous_file(star_of, tmp_path):
    dashboard_files.export_revenue_trend(
        star_of({"2016-01-01": "1", "2019-01-01": "1"}), str(tmp_path)
    )
    star = star_of(
        {"2016-10-31": "0.4", "2016-12-01": "10000", "2017-01-15": "9999.99"}
    )
    assert dashboard_files.export_revenue_trend(star, str(tmp_path)).data_lines == 4
    assert (tmp_path / "revenue_trend.csv").read_text().splitlines()[1:] == [
        "2016-10-01,2016,10,1,0.40,0.40,,,0.40",
        "2016-11-01,2016,11,0,0.00,,0.40,-100.0,0.40",
        "2016-12-01,2016,12,1,10000.00,10000.00,0.00,,10000.40",
        "2017-01-01,2017,1,1,9999.99,9999.99,10000.00,0.0,9999.99",
    ]


def test_revenue_file_is_not_published_when_reconciliation_fails(
    star_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        dashboard_files,
        "monthly_revenue",
        lambda star: monthly_revenue(star).filter("month_num = 1"),
    )
    with pytest.raises(CheckFailed, match="add up to 3.00"):
        dashboard_files.export_revenue_trend(
            star_of({"2017-01-01": "1", "2017-02-01": "2"}), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_wide_export_overwrites_only_affected_month_partitions(
    spark, star_of, tmp_path
):
    target = TableStore(spark, str(tmp_path))
    export_wide_sales(
        wide_sales(star_of({"2017-01-01": "1", "2017-02-01": "2"})), target
    )
    exported_df = export_wide_sales(
        wide_sales(star_of({"2017-02-02": "3", "2017-03-01": "4"})), target
    )
    assert tuples(exported_df.select("year_month", "price")) == [
        ("2017-01", 1),
        ("2017-02", 3),
        ("2017-03", 4),
    ]
    assert len(target.folders(WIDE_TABLE)) == 3


@pytest.mark.parametrize(
    ("loads", "rows"),
    [
        (
            [("FULL", "RAW_DIR", "SUCCESS"), ("CUSTOMER_DELTA", "DELTA_DIR", "FAILED")],
            1,
        ),
        (
            [
                ("FULL", "RAW_DIR", "SUCCESS"),
                ("FULL", "RAW_DIR", "SUCCESS_WITH_ERRORS"),
            ],
            0,
        ),
        ([("FULL", "TEST_DIR", "SUCCESS")], 0),
    ],
)
def test_customer_delta_requires_successful_full_load_of_raw_extract(
    spark, tmp_path, loads, rows
):
    started_at = datetime(2019, 1, 1)
    data_dir = write_source_tables(
        tmp_path,
        raw_customers=[("c1", "p", "1"), ("c2", "p", "2")],
        raw_orders=[order("o1", "c1"), order("o2", "c2")],
        etl_batch=[
            (n, feed, source, started_at, None, status)
            for n, (feed, source, status) in enumerate(loads)
        ],
    )
    assert jobs.customer_delta_extract(spark, data_dir).count() == rows


def test_sample_extract_files_include_all_rows_related_to_sampled_customers(
    spark, messy, tmp_path
):
    write_extract(
        sample_extract(Extract.from_parquet(spark, messy), share=0.3), str(tmp_path)
    )
    written = {
        name: tuples(read_quoted(spark, f"{tmp_path}/{name}.csv", layout))
        for name, layout in LAYOUTS.items()
    }
    relationships = [
        ("customers", 1, "customers", 1),
        ("orders", 1, "customers", 0),
        ("order_items", 0, "orders", 0),
        ("payments", 0, "orders", 0),
        ("products", 0, "order_items", 2),
        ("sellers", 0, "order_items", 3),
    ]
    for layout, key_index, parent, parent_key_index in relationships:
        parent_keys = {row[parent_key_index] for row in written[parent]}
        expected = [
            row
            for row in tuples(query(messy, f"FROM raw_{layout}"))
            if row[key_index] in parent_keys
        ]
        assert expected and written[layout] == expected
    assert written["categories"] == tuples(query(messy, "FROM raw_categories"))


def test_sample_extract_selects_deterministic_five_percent_with_row_counts(everywhere):
    counts_sql = """SELECT customer_id, customer_unique_id,
        (SELECT count(*) FROM raw_orders WHERE customer_id = c.customer_id) AS order_rows,
        (SELECT count(*) FROM raw_orders JOIN raw_order_items USING (order_id)
         WHERE customer_id = c.customer_id) AS line_rows,
        (SELECT count(*) FROM raw_orders JOIN raw_payments USING (order_id)
         WHERE customer_id = c.customer_id) AS payment_rows
        FROM raw_customers AS c"""

    def check(spark, data_dir):
        sampled = jobs.trial_extract_sample(spark, data_dir).toArrow()
        population = query(data_dir, counts_sql)
        sampled_ids = set(sampled["customer_unique_id"].to_pylist())
        all_ids = population["customer_unique_id"].to_pylist()
        assert tuples(sampled) == [
            row for row in tuples(population) if row[1] in sampled_ids
        ]
        assert abs(len(sampled_ids) - 0.05 * len(set(all_ids))) <= 1 + 1.1 * sqrt(
            len(set(all_ids))
        )
        assert_tables_equal(jobs.trial_extract_sample(spark, data_dir), sampled)

    everywhere(check)
