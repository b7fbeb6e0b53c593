"""Check that approximate results stay within their stated error bounds."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from starloom.conform.star import ExtractStar
from starloom.estimates import jobs
from starloom.estimates.key_filter import KeyBloomFilter
from starloom.estimates.sales import QUANTILES, sales_summaries, summarize_month_range
from starloom.estimates.statistics import find_heavy_hitters
from starloom.sources.store import TableStore
from tests.comparison import assert_tables_equal, query, tuples


def close_enough(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def pair_estimates_with_exact(estimated, exact, num_exact_columns: int):
    """Assert that the leading columns match and return the remaining (estimated, exact) values for each row."""
    estimated = estimated.toArrow()
    assert_tables_equal(
        estimated.select(range(num_exact_columns)),
        exact.select(range(num_exact_columns)),
    )
    return [
        (a[num_exact_columns:], b[num_exact_columns:])
        for a, b in zip(tuples(estimated), tuples(exact))
    ]


def test_column_statistics(everywhere):
    columns = [
        "order_id",
        "product_id",
        "seller_id",
        "order_status",
        "price",
        "freight_value",
    ]
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
                   min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value, count(DISTINCT {name})
            FROM sound_lines"""
        for name in [
            *columns,
            "order_date_key",
            "delivered_date_key",
            "estimated_delivery_date_key",
        ]
    )

    def check(spark, data_dir):
        for (estimate,), (distinct_count,) in pair_estimates_with_exact(
            jobs.approx_table_statistics(spark, data_dir), query(data_dir, exact_sql), 5
        ):
            assert close_enough(estimate, distinct_count)

    everywhere(check)


def test_approx_distinct_orders_and_customers_at_every_grouping_level(everywhere):
    exact_sql = """SELECT month_start, category, grouping(month_start, category)::INTEGER AS grouping_level,
                      sum(price)::DECIMAL(18, 2) AS revenue,
                      count(DISTINCT order_id), count(DISTINCT customer_unique_id)
               FROM sales GROUP BY CUBE (month_start, category) HAVING count(*) > 0"""

    def check(spark, data_dir):
        for estimates, counts in pair_estimates_with_exact(
            jobs.approx_distinct_rollup(spark, data_dir), query(data_dir, exact_sql), 4
        ):
            assert all(map(close_enough, estimates, counts))

    everywhere(check)


def test_estimates_month_range_from_summaries(spark, large_sample):
    summaries = sales_summaries(ExtractStar.from_parquet(spark, large_sample))
    exact_sql = """SELECT sum(price)::DECIMAL(18, 2) AS revenue,
                      count(DISTINCT order_id), count(DISTINCT customer_unique_id)
               FROM sales WHERE order_date BETWEEN DATE '2017-05-01' AND DATE '2018-10-31'"""
    estimated_df = summarize_month_range(summaries, date(2017, 5, 1), date(2018, 10, 1))
    [(estimates, counts)] = pair_estimates_with_exact(
        estimated_df, query(large_sample, exact_sql), 1
    )
    assert all(map(close_enough, estimates, counts))


def test_delivery_quantiles_are_observed_durations_within_rank_error(
    everywhere, spark, large_sample
):
    exact_sql = """SELECT customer_state, year(order_date)::INTEGER AS order_year, count(*) AS order_count, list(seconds)
        FROM (SELECT *, date_diff('second', as_time(order_purchase_timestamp), as_time(order_delivered_customer_date))
              AS seconds FROM extract_orders) LEFT JOIN raw_customers USING (customer_id)
        WHERE origin = 'raw' AND order_status = 'delivered' AND seconds >= 0
          AND year(order_date) >= 2016 AND year(delivered_date) <= 2019
        GROUP BY ALL"""

    def check(spark, data_dir):
        for estimates, (durations,) in pair_estimates_with_exact(
            jobs.approx_delivery_quantiles(spark, data_dir),
            query(data_dir, exact_sql),
            3,
        ):
            assert list(estimates) == sorted(estimates) and set(estimates) <= set(
                durations
            )
            for quantile, estimate in zip(QUANTILES.values(), estimates):
                assert (
                    sum(d < estimate for d in durations)
                    <= (quantile + 0.005) * len(durations) + 1
                )
                assert (
                    sum(d <= estimate for d in durations)
                    >= (quantile - 0.005) * len(durations) - 1
                )

    everywhere(check)
    check(spark, large_sample)


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(
    everywhere, spark, large_sample
):
    exact_sql = """SELECT kind, id, count(*), (sum(count(*)) OVER (PARTITION BY kind))::BIGINT FROM (
        SELECT unnest(['product', 'seller', 'order']) AS kind, unnest([product_id, seller_id, order_id]) AS id
        FROM raw_order_items) WHERE id IS NOT NULL GROUP BY kind, id"""

    def check(spark, data_dir):
        heavy_hitters = {
            (key_type, key): counts
            for key_type, key, *counts in tuples(
                jobs.approx_heavy_keys(spark, data_dir)
            )
        }
        for key_type, key, row_count, total in tuples(query(data_dir, exact_sql)):
            if counts := heavy_hitters.pop((key_type, key), None):
                assert (
                    row_count >= 0.001 * total >= abs(counts[0] - row_count)
                    and counts[1] == total
                )
            else:
                assert row_count < 0.002 * total
        assert not heavy_hitters

    everywhere(check)
    check(spark, large_sample)


def test_finds_heavy_hitter_among_many_unique_keys(spark):
    df = spark.range(400_000, numPartitions=5).selectExpr(
        "if(id < 800, 'early', string(id)) AS key"
    )
    [(_, key, estimate, total)] = tuples(find_heavy_hitters(df, {"kind": "key"}))
    assert (key, total) == ("early", 400_000) and abs(estimate - 800) <= 400


def test_precheck_counts_incoming_keys_without_false_negatives(everywhere):
    exact_sql = """SELECT key_type, key_value, count(*) AS row_count, known FROM (
        SELECT 'product' AS key_type, product_id AS key_value,
            product_id IN (SELECT product_id FROM raw_products) AS known FROM raw_order_items
        UNION ALL SELECT 'seller', seller_id, seller_id IN (SELECT seller_id FROM raw_sellers) FROM raw_order_items
        UNION ALL SELECT 'customer', customer_unique_id,
            customer_unique_id IN (SELECT customer_unique_id FROM raw_customers) FROM customer_feed
    ) WHERE key_value IS NOT NULL GROUP BY ALL"""

    def check(spark, data_dir):
        results = pair_estimates_with_exact(
            jobs.approx_key_precheck(spark, data_dir), query(data_dir, exact_sql), 3
        )
        assert all(maybe_known for (maybe_known,), (known,) in results if known)
        false_positive_flags = [
            maybe_known for (maybe_known,), (known,) in results if not known
        ]
        assert sum(false_positive_flags) <= 3 + 0.02 * len(false_positive_flags)

    everywhere(check)


def test_stored_bloom_filter_is_compact_and_distinguishes_key_types(spark, tmp_path):
    known_df, unknown_df = (
        spark.range(100_000).selectExpr(
            f"'{key_type}' AS key_type", "string(id % 50000) AS key_value"
        )
        for key_type in ("seller", "product")
    )
    KeyBloomFilter.of(known_df).save(TableStore(spark, str(tmp_path)))
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*") if path.is_file())
        <= 4 * 50_000
    )
    bloom_filter = KeyBloomFilter.stored_in(TableStore(spark, str(tmp_path)))
    assert bloom_filter.screen(known_df).filter("NOT maybe_known").isEmpty()
    assert (
        bloom_filter.screen(unknown_df).filter("maybe_known").count() <= 0.01 * 100_000
    )
