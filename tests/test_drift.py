"""Tests that the drift gate accepts a normal delivery and reports the failing metrics for a drifted one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.quality import jobs
from starloom.quality.drift import drift_gate, extract_shape
from starloom.sources.extract import Extract
from starloom.sources.locations import LandedSource
from starloom.sources.scratch import materialize

# Transformations that inject drift into a delivery, keyed by the finding each should trigger.
DRIFT_INJECTORS = {
    "order_items price distribution": lambda df: df.withColumn(
        "price", F.expr("replace(price, '.', '')")
    ),
    "order_items price unreadable_rate": lambda df: df.withColumn(
        "price", F.expr("replace(price, '.', ',')")
    ),
    "order_items price null_rate": lambda df: df.withColumn(
        "price", F.expr("if(line_id % 5 = 0, NULL, price)")
    ),
    "customers customer_state distribution": lambda df: df.withColumn(
        "customer_state", F.lower("customer_state")
    ),
    "payments rows_per_order": lambda df: df.filter("line_id % 3 = 0"),
    "orders orders_per_day": lambda df: df.withColumn(
        "copy", F.expr("explode(sequence(1, 8))")
    ),
    "orders order_status null_rate": lambda df: df.withColumn(
        "order_status", F.lit(None).cast("string")
    ),
    "orders order_status distribution": lambda df: df.withColumn(
        "order_status", F.lit("canceled")
    ),
    "order_items seller_id top_share": lambda df: df.withColumn(
        "seller_id", F.md5(F.lit("one"))
    ),
    "order_items product_id top_share": lambda df: df.withColumn(
        "product_id", F.md5(F.lit("one"))
    ),
    "order_items product_id distinct_ratio": lambda df: df.withColumn(
        "product_id", F.expr("md5(string(line_id % 50))")
    ),
}


@pytest.fixture(scope="module")
def baseline(spark, large_sample):
    return materialize(extract_shape(Extract.from_parquet(spark, large_sample))).rows


@pytest.fixture(scope="module")
def delivered(spark, large_sample):
    return LandedSource(large_sample).delivery(spark).as_extract(keep_repeats=True)


def test_sample_delivery_fails_only_on_product_weight_null_rate(baseline, delivered):
    # The weight is null for 1 in 11 delivered products, compared with 1 in 250 in the baseline.
    assert (
        drift_gate(baseline, delivered).reason
        == "unusual: products product_weight_g null_rate"
    )
    products_with_weight_df = delivered.products.dropna(subset="product_weight_g")
    assert drift_gate(
        baseline, delivered.with_tables(products=products_with_weight_df)
    ).passed


@pytest.mark.parametrize("finding", DRIFT_INJECTORS)
def test_drifted_delivery_fails_gate(baseline, delivered, finding):
    layout = finding.split()[0]
    result = drift_gate(
        baseline,
        delivered.with_tables(
            **{layout: DRIFT_INJECTORS[finding](delivered.table(layout))}
        ),
    )
    assert not result.passed and finding in result.reason


def test_empty_delivery_fails_gate(spark, baseline, empty):
    assert not drift_gate(baseline, Extract.from_parquet(spark, empty)).passed


def test_gate_passes_when_baseline_is_empty(spark, delivered, empty):
    assert drift_gate(
        extract_shape(Extract.from_parquet(spark, empty)), delivered
    ).passed


def test_job_verdict_is_consistent_with_drift_checks(everywhere):
    def check(spark, folder):
        drift_checks = jobs.delivery_drift_gate(spark, folder).collect()
        assert all(
            row.unusual == (row.deviation > row.tolerance) for row in drift_checks
        )
        assert {row.verdict for row in drift_checks} <= {
            "hold" if any(row.unusual for row in drift_checks) else "pass"
        }

    everywhere(check)
