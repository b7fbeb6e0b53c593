"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

from __future__ import annotations

import inspect
from importlib import import_module

import pytest

from starloom.crosscheck import get_job_sql
from starloom.plans import jobs as plans
from starloom.quality import jobs as quality
from starloom.reports import jobs as reports
from starloom.reports.catalog import REPORTS
from tests.comparison import assert_tables_equal, query, run_sql, read_sql_file, tuples

PACKAGES = ("reports", "analytics", "quality", "audit", "exports", "streaming", "plans")
JOBS = [
    job
    for module in (import_module(f"starloom.{package}.jobs") for package in PACKAGES)
    for _, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and get_job_sql(job)
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(everywhere, job):
    everywhere(
        lambda spark, folder: assert_tables_equal(
            job(spark, folder), run_sql(folder, get_job_sql(job))
        )
    )


@pytest.mark.parametrize(
    ("job", "members"),
    [
        (plans.dim_payment_type_merge, "payment_type_members"),
        (plans.dim_product_merge, "product_members"),
        (plans.dim_seller_merge, "seller_members"),
        (plans.customer_delta_load, "customer_versions"),
    ],
)
def test_dimension_has_expected_members_and_unique_surrogate_keys(
    everywhere, job, members
):
    def check(spark, folder):
        dimension = job(spark, folder).toArrow()
        assert_tables_equal(
            dimension.remove_column(0),
            query(folder, read_sql_file(f"plans/sql/{members}.sql")),
        )
        keys = dimension.column(0).to_pylist()
        assert len(set(keys)) == len(keys)
        assert all(
            key > 0 if batch_id else key == -1
            for key, batch_id in zip(keys, dimension["load_batch_id"].to_pylist())
        )

    everywhere(check)


def test_backfilled_lines_have_expected_addresses_and_one_key_per_version(everywhere):
    def check(spark, folder):
        lines = plans.fact_customer_backfill(spark, folder).toArrow()
        expected = query(
            folder, read_sql_file("plans/sql/lines_at_purchase_address.sql")
        )
        assert_tables_equal(lines.drop_columns("customer_key"), expected)
        versions = set(
            tuples(
                lines.select(["customer_key", "customer_unique_id", "customer_version"])
            )
        )
        known_versions = {version for version in versions if version[0] > 0}
        assert (
            len({key for key, *_ in known_versions})
            == len({version[1:] for version in known_versions})
            == len(known_versions)
        )
        assert versions - known_versions <= {(-1, "UNKNOWN", 1)}

    everywhere(check)


def test_quarantine_has_expected_lines_with_error_messages(everywhere):
    def check(spark, folder):
        rejects = plans.fact_line_quarantine(spark, folder).toArrow()
        assert_tables_equal(
            rejects.drop_columns("error_message"),
            query(folder, read_sql_file("plans/sql/quarantined_lines.sql")),
        )
        assert all(rejects["error_message"].to_pylist())

    everywhere(check)


def test_monthly_digests_differ_exactly_when_rows_differ(everywhere):
    def check(spark, folder):
        fingerprints = quality.warehouse_fingerprint(spark, folder).toArrow()
        digest_columns = ["digest_a", "digest_b"]
        assert_tables_equal(
            fingerprints.drop_columns(digest_columns),
            query(folder, read_sql_file("quality/sql/changed_months.sql")),
        )
        for digest_a, digest_b, changed in tuples(
            fingerprints.select([*digest_columns, "changed"])
        ):
            assert (digest_a != digest_b) == changed and max(
                len(digest_a), len(digest_b)
            ) <= 64

    everywhere(check)


def test_catalog_row_and_column_counts_match_reference_sql(everywhere):
    def check(spark, folder):
        catalog = tuples(reports.report_catalog_publish(spark, folder))
        expected = {
            name: run_sql(folder, get_job_sql(getattr(reports, name))).shape
            for name in REPORTS
        }
        assert {
            name: (row_count, column_count)
            for name, _, row_count, column_count in catalog
        } == expected
        assert len({question for _, question, *_ in catalog}) == 12

    everywhere(check)


def test_second_batch_assigns_higher_keys_and_preserves_existing_keys(everywhere):
    customers_sql = """SELECT customer_unique_id, min(batch)::BIGINT AS first_batch_id FROM (
        SELECT customer_unique_id, 1 AS batch FROM raw_customers UNION SELECT customer_unique_id, 2 FROM customer_feed
    ) GROUP BY ALL"""

    def check(spark, folder):
        assignments = plans.surrogate_key_assignment(spark, folder).toArrow()
        assert_tables_equal(assignments.select([0, 1]), query(folder, customers_sql))
        rows = sorted(tuples(assignments), key=lambda row: row[2])
        assert len({key for _, _, key, _ in rows}) == len(rows)
        assert [batch_id for _, batch_id, *_ in rows] == sorted(
            batch_id for _, batch_id, *_ in rows
        )
        assert all(
            0 < key < 10**10 and previous_key == (key if batch_id == 1 else None)
            for _, batch_id, key, previous_key in rows
        )

    everywhere(check)
