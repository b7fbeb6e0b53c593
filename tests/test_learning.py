"""Check that models score exactly the expected rows, beat baselines on later data, and have no target leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY
from starloom.conform.star import ExtractStar
from starloom.learning import categories, jobs, recommendations
from starloom.learning.deliveries import delivery_days, late_delivery_chances
from starloom.learning.forecast import forecast_category_sales, forecast_weekly_series
from starloom.learning.loyalty import predict_repurchase_probability
from starloom.learning.recommendations import MARKET_WEIGHT
from starloom.sources.extract import Extract
from starloom.sources.layouts import PRODUCTS
from tests.comparison import assert_tables_equal, query, tuples

DELIVERIES_SQL = """
    SELECT *, delivered_date > estimated_date AS is_late, (delivered_date - order_date)::INTEGER AS actual_days
    FROM extract_orders WHERE origin = 'raw' AND order_status = 'delivered'
    AND year(order_date) BETWEEN 2016 AND 2019 AND year(delivered_date) BETWEEN 2016 AND 2019"""
PURCHASES_SQL = """SELECT DISTINCT customer_unique_id, product_id, category FROM person_sales
    WHERE product_id IS NOT NULL AND order_date {} DATE '2019-01-01'"""


@pytest.fixture(params=["sample", "large_sample"])
def each_sample(request) -> str:
    return request.getfixturevalue(request.param)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a random positive outranks a random negative, counting ties as half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("job", "rows", "highest"),
    [
        (
            jobs.late_delivery_model,
            f"""SELECT order_id, is_late FROM ({DELIVERIES_SQL})
                WHERE year(order_date) = 2019 AND year(estimated_date) BETWEEN 2016 AND 2019""",
            1,
        ),
        (
            jobs.delivery_days_model,
            f"SELECT order_id, actual_days FROM ({DELIVERIES_SQL}) WHERE year(order_date) = 2019 AND actual_days >= 0",
            1461,
        ),
        (
            jobs.repeat_purchase_model,
            """SELECT customer_unique_id, first(order_id ORDER BY order_date, order_id) AS first_order_id,
                      bool_or(order_date - start BETWEEN 1 AND 180) AS came_back
               FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_unique_id) AS start FROM person_sales)
               WHERE start BETWEEN DATE '2018-07-01' AND DATE '2018-12-31' GROUP BY ALL""",
            1,
        ),
        (
            jobs.category_imputation,
            """SELECT product_id, product_category_name AS actual_category FROM raw_products
               WHERE actual_category IS NULL OR product_id[-1] IN ('0', '1', '2')""",
            1,
        ),
        (
            jobs.revenue_forecast,
            """SELECT category, week_start,
                      sum(if(order_date - week_start BETWEEN 0 AND 6, price, 0))::DECIMAL(18, 2) AS actual_revenue
               FROM (SELECT *, DATE '2019-04-01' + 7 * unnest(range(12))::INTEGER AS week_start FROM sales)
               GROUP BY category, week_start HAVING min(order_date) < DATE '2019-04-01'""",
            1e12,
        ),
        (jobs.customer_clusters, "FROM person_measures", 4),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_model_scores_expected_rows_within_valid_range(everywhere, job, rows, highest):
    def check(spark, data_dir):
        scored = job(spark, data_dir).toArrow()
        expected = query(data_dir, rows)
        assert_tables_equal(scored.select(expected.column_names), expected)
        assert all(0 <= value <= highest for value in scored.columns[-1].to_pylist())

    everywhere(check)


def test_late_delivery_model_meets_min_auc(spark, sample, large_sample):
    for data_dir, min_auc in ((sample, 0.55), (large_sample, 0.65)):
        scored = jobs.late_delivery_model(spark, data_dir).toPandas()
        assert compute_roc_auc(scored.is_late, scored.late_probability) >= min_auc


def test_delivery_days_model_beats_median_baseline(spark, sample, large_sample):
    median_sql = f"SELECT median(actual_days) FROM ({DELIVERIES_SQL}) WHERE year(order_date) < 2019 AND actual_days >= 0"
    for data_dir in (sample, large_sample):
        scored, [(median,)] = jobs.delivery_days_model(
            spark, data_dir
        ).toPandas(), tuples(query(data_dir, median_sql))
        mae = (scored.predicted_days - scored.actual_days).abs().mean()
        assert mae <= 0.93 * (median - scored.actual_days).abs().mean()


@pytest.mark.parametrize("model", [delivery_days, late_delivery_chances])
def test_delivery_predictions_have_no_target_leakage(spark, sample, model):
    extract = Extract.from_parquet(spark, sample)
    delivered_col = "order_delivered_customer_date"
    delayed_date = F.expr(
        f"if(order_purchase_timestamp LIKE '2019%', '2019-12-31', {delivered_col})"
    )
    original, altered = (
        model(extract.with_tables(orders=orders_df))
        .toPandas()
        .set_index("order_id")
        .iloc[:, -1]
        for orders_df in (
            extract.orders,
            extract.orders.withColumn(delivered_col, delayed_date),
        )
    )
    assert np.allclose(original, altered[original.index])


def test_repurchase_probabilities_and_recommendations_ignore_future_purchases(
    spark, sample
):
    extract = Extract.from_parquet(spark, sample)
    future_orders_df = extract.orders.where(
        F.col("order_purchase_timestamp").try_cast("date") >= date(2019, 1, 1)
    )
    truncated_star = ExtractStar(
        extract.with_tables(
            order_items=extract.order_items.join(
                future_orders_df, "order_id", "left_anti"
            )
        )
    )
    original, altered = (
        predict_repurchase_probability(star).orderBy(PERSON_KEY).toPandas()
        for star in (ExtractStar(extract), truncated_star)
    )
    assert altered.came_back.sum() < original.came_back.sum()
    assert np.allclose(original.return_probability, altered.return_probability)
    assert_tables_equal(
        recommendations.recommend_products(truncated_star),
        jobs.product_recommendations(spark, sample).toArrow(),
    )


def test_repeat_purchase_model_meets_min_auc(spark, large_sample):
    scored = jobs.repeat_purchase_model(spark, large_sample).toPandas()
    assert compute_roc_auc(scored.came_back, scored.return_probability) >= 0.57


def test_category_predictions_meet_min_holdout_accuracy_without_leakage(
    spark, each_sample
):
    products_df = Extract.from_parquet(spark, each_sample).products
    masked_category = F.when(categories.is_holdout(), "hidden").otherwise(
        F.col("product_category_name")
    )
    original, masked = (
        categories.predict_categories(df, categories.is_holdout())
        .orderBy("product_id")
        .toPandas()
        for df in (
            products_df,
            products_df.withColumn("product_category_name", masked_category),
        )
    )
    assert original.predicted_category.tolist() == masked.predicted_category.tolist()
    labeled = original.dropna()
    assert (labeled.actual_category == labeled.predicted_category).mean() >= 0.4


def test_category_prediction_scales_to_25000_categories(spark):
    feature_exprs = [
        f"string(int(pow(40, id % 25000 div {5**position} % 5)))"
        for position in range(7)
    ]
    products_df = spark.range(50_300).selectExpr(
        "string(id)", "concat('kind', id % 25000)", *feature_exprs
    )
    predictions_df = categories.predict_categories(
        products_df.toDF(*PRODUCTS.columns), F.expr("int(product_id) >= 50000")
    )
    assert tuples(
        predictions_df.groupBy(F.expr("actual_category = predicted_category")).count()
    ) == [(True, 300)]


def test_category_imputation_is_independent_of_block_size(spark, sample, monkeypatch):
    expected = jobs.category_imputation(spark, sample).orderBy("product_id").toPandas()
    monkeypatch.setattr(categories, "CATEGORIES_PER_BLOCK", 2)
    monkeypatch.setattr(categories, "PRODUCTS_PER_BLOCK", 50)
    pd.testing.assert_frame_equal(
        jobs.category_imputation(spark, sample).orderBy("product_id").toPandas(),
        expected,
    )


def test_clusters_are_compact_and_converged(spark, each_sample):
    customers = jobs.customer_clusters(spark, each_sample).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]].astype(float)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.cluster).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(2)
    assert len(centroids) == 5
    assert (
        squared_distances[customers.index, customers.cluster].sum() <= 0.4 * points.size
    )
    assert (squared_distances.argmin(1) == customers.cluster).mean() >= 0.97


def test_recommendation_scores_match_brute_force(everywhere, monkeypatch):
    # This threshold classifies enough buyers as resellers to exercise both recommendation code paths often.
    monkeypatch.setattr(recommendations, "ORDINARY_PURCHASES", 4)

    def check(spark, data_dir):
        history = query(data_dir, PURCHASES_SQL.format("<")).to_pandas()
        products = (
            history.groupby(["product_id", "category"])
            .size()
            .rename("buyers")
            .reset_index("category")
        )
        share_of_category = products.buyers / products.groupby(
            "category"
        ).buyers.transform("sum")
        recs_by_customer = defaultdict(dict)
        for customer, rank, product, score in tuples(
            jobs.product_recommendations(spark, data_dir)
        ):
            recs_by_customer[customer][product] = score
            assert rank == len(recs_by_customer[customer])
        for customer, purchases in history.groupby("customer_unique_id"):
            affinity = products.category.map(Counter(purchases.category))
            scores = (
                affinity * share_of_category
                + MARKET_WEIGHT * products.buyers / len(history)
            ).drop(purchases.product_id)
            recommended = recs_by_customer.pop(customer, {})
            assert list(recommended.values()) == pytest.approx(
                sorted(scores, reverse=True)[:10]
            )
            assert list(recommended.values()) == pytest.approx(
                [scores[product] for product in recommended]
            )
        assert not recs_by_customer

    everywhere(check)


def test_recommendations_beat_bestseller_baseline(spark, each_sample):
    past = defaultdict(set)
    future = defaultdict(set)
    recommended = defaultdict(set)
    for purchases, comparison in ((past, "<"), (future, ">=")):
        for customer, product, _ in tuples(
            query(each_sample, PURCHASES_SQL.format(comparison))
        ):
            purchases[customer].add(product)
    for customer, _, product, _ in tuples(
        jobs.product_recommendations(spark, each_sample)
    ):
        recommended[customer].add(product)
    buyer_counts = Counter(
        product for products in past.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    repeat_buyers = past.keys() & future.keys()
    baseline_hits = sum(
        not future[c].isdisjoint([b for b in bestsellers if b not in past[c]][:10])
        for c in repeat_buyers
    )
    assert (
        sum(not future[c].isdisjoint(recommended[c]) for c in repeat_buyers)
        > baseline_hits
    )


def test_forecast_beats_naive_baseline_and_ignores_future_sales(spark, large_sample):
    forecast = (
        jobs.revenue_forecast(spark, large_sample)
        .orderBy("category", "week_start")
        .toPandas()
    )
    last_week_sql = "SELECT category, sum(price)::DOUBLE FROM sales WHERE yearweek(order_date) = 201913 GROUP BY ALL"
    naive = forecast.category.map(
        dict(tuples(query(large_sample, last_week_sql)))
    ).fillna(0)
    actual = forecast.actual_revenue.astype(float)
    assert (forecast.forecast_revenue - actual).abs().sum() <= 0.9 * (
        naive - actual
    ).abs().sum()

    extract = Extract.from_parquet(spark, large_sample)
    past_orders_df = extract.orders.where(
        F.col("order_purchase_timestamp").try_cast("date") < date(2019, 4, 1)
    )
    past_only_forecast_df = forecast_category_sales(
        ExtractStar(extract.with_tables(orders=past_orders_df))
    ).orderBy("category", "week_start")
    assert np.allclose(
        past_only_forecast_df.toPandas().forecast_revenue, forecast.forecast_revenue
    )


def test_weekly_forecast_captures_trend_and_yearly_seasonality():
    weeks = np.arange(150)
    actual = (100.0 + weeks) * np.where(weeks % 52 == 40, 2, 1)
    assert forecast_weekly_series(actual[:138], 12) == pytest.approx(
        actual[138:], rel=0.02
    )
