"""Tests that queries return the same results on a loaded warehouse as on its source extract."""

from __future__ import annotations

import pytest

from starloom.analytics import customers, products, sellers
from starloom.conform.star import ExtractStar
from starloom.exports.wide_sales import wide_sales
from starloom.quality.fingerprint import changed_months
from starloom.quality.reconciliation import unknown_member_shares
from starloom.reports.catalog import REPORTS, publish_reports
from starloom.reports.orders import role_playing_dates
from starloom.sources.store import TableStore
from tests.comparison import assert_tables_equal, query, read_sql_file


def test_published_reports_overwrite_previous_and_match_reference_sql(
    spark, stored_messy, messy, sample
):
    target = TableStore.temporary(spark, "published")
    for star in (ExtractStar.from_parquet(spark, sample), stored_messy):
        publish_reports(star, target)
    for name in REPORTS:
        assert_tables_equal(
            target.read(name), query(messy, read_sql_file(f"reports/sql/{name}.sql"))
        )


@pytest.mark.parametrize(
    ("analysis", "statement"),
    [
        (role_playing_dates, "reports/sql/role_playing_dates.sql"),
        (wide_sales, "exports/sql/sales_star_export.sql"),
        (unknown_member_shares, "quality/sql/unknown_member_sales.sql"),
        (customers.value_segments, "analytics/sql/customer_value_segments.sql"),
        (customers.lifetime_value, "analytics/sql/cohort_lifetime_value.sql"),
        (sellers.seller_trends, "analytics/sql/seller_monthly_trend.sql"),
        (products.revenue_classes, "analytics/sql/product_revenue_classes.sql"),
        (products.frequent_category_sets, "analytics/sql/frequent_category_sets.sql"),
    ],
)
def test_analysis_matches_reference_sql(stored_messy, messy, analysis, statement):
    assert_tables_equal(analysis(stored_messy), query(messy, read_sql_file(statement)))


def test_monthly_fingerprints_match_extract(spark, stored_messy, messy):
    months = changed_months(
        stored_messy, ExtractStar.from_parquet(spark, messy)
    ).collect()
    assert months and not any(month.changed for month in months)
