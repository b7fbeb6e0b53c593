"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform import star
from starloom.conform.fact import (
    SKEW_THRESHOLD_ROWS,
    assign_line_actions,
    deduplicate_if_skewed,
)
from starloom.conform.star import ExtractStar
from starloom.operators.joins import lookup
from starloom.plans.fact import with_dimension_keys
from starloom.plans.warehouse import Warehouse
from starloom.reports import revenue
from starloom.reports.catalog import REPORTS
from starloom.sources.extract import Extract
from starloom.sources.layouts import ORDER_ITEMS, ORDERS
from starloom.sources.scratch import create_literal_df, materialize
from tests.folders import order


def get_explain_output(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_only_equi_joins_and_no_python_udfs(spread, messy, name):
    plan = get_explain_output(
        REPORTS[name].build(ExtractStar.from_parquet(spread, messy))
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython|ExistingRDD", plan)


def test_monthly_revenue_prunes_columns_and_shuffles_each_table_once(spread, messy):
    plan = get_explain_output(
        revenue.monthly_revenue(ExtractStar.from_parquet(spread, messy))
    )
    assert (
        "ReadSchema: struct<order_id:string,order_item_id:string,price:string,freight_value:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*Not\(In\(order_status", plan)
    assert plan.count("ReadSchema") == plan.count("hashpartitioning(order_id") == 2


@pytest.mark.parametrize(
    "name", ["revenue_state_category", "top_categories_by_state", "late_delivery_cube"]
)
def test_state_reports_join_customers_to_orders_once(spread, messy, monkeypatch, name):
    plans = []
    monkeypatch.setattr(
        star,
        "materialize",
        lambda df: plans.append(get_explain_output(df)) or materialize(df),
    )
    plans.append(
        get_explain_output(REPORTS[name].build(ExtractStar.from_parquet(spread, messy)))
    )
    assert (
        "".join(plans).count("raw_orders.parquet")
        == "".join(plans).count("raw_customers.parquet")
        == 1
    )


def test_new_lines_are_shuffled_three_times_for_four_dimensions(spread, messy):
    warehouse = Warehouse.temporary(spread, messy)
    warehouse.full_load()
    extract = Extract.from_parquet(spread, messy)
    keyed_df = with_dimension_keys(warehouse.store, extract, extract.order_items)
    assert (
        len(
            re.findall(r"Exchange\nInput .*freight_value", get_explain_output(keyed_df))
        )
        == 3
    )


def test_rank_limit_is_applied_before_shuffle(spread, messy):
    plan = get_explain_output(
        revenue.top_categories_by_state(ExtractStar.from_parquet(spread, messy))
    )
    assert re.search(r"rank\(revenue#\d+\), 3, Partial", plan)


def test_stored_star_prunes_partitions_and_skips_unused_dimensions(stored_messy):
    plan = get_explain_output(revenue.category_quarter_pivot(stored_messy))
    assert re.search(r"PartitionFilters: \[year\(order_month", plan)
    assert set(re.findall(r"/((?:dim|fact)_\w+)/", plan)) == {
        "fact_sales",
        "dim_product",
    }


def test_skew_join_is_optimized_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", 40)
    df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .max("value", "count")
    )
    assert len(joined_df.collect()) == 40_001
    assert "skew=true" in get_explain_output(joined_df)


def test_skewed_order_validation_is_distributed_across_tasks(spread):
    items_df = (
        spread.range(40_000)
        .selectExpr("'hot'", "string(id)", *["'1'"] * 5)
        .toDF(*ORDER_ITEMS.columns)
    )
    actions_df = assign_line_actions(
        items_df, create_literal_df(spread, [order("hot")], ORDERS.schema), None
    )
    partition_counts = (
        actions_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("reject"))
        .collect()
    )
    assert sum(total - rejected for _, total, rejected in partition_counts) == 1000
    assert max(total for _, total, _ in partition_counts) < 12_000


def test_deduplicates_only_when_skewed(spread):
    def create_duplicates(count: int) -> DataFrame:
        return (
            spread.range(count)
            .selectExpr("'hot'", *["'1'"] * 5, "string(id % 2)")
            .toDF(*ORDER_ITEMS.columns)
        )

    assert [
        deduplicate_if_skewed(create_duplicates(count), None).count()
        for count in (10, 2 * SKEW_THRESHOLD_ROWS)
    ] == [10, 2]
