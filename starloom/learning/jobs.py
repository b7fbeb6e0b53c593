"""ML jobs that train on the extract in a source directory and return predictions alongside the ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics.customers import compute_rfm_metrics
from starloom.conform.star import ExtractStar
from starloom.learning.categories import is_holdout, predict_categories
from starloom.learning.clusters import with_clusters
from starloom.learning.deliveries import delivery_days, late_delivery_chances
from starloom.learning.forecast import forecast_category_sales
from starloom.learning.loyalty import predict_repurchase_probability
from starloom.learning.recommendations import recommend_products
from starloom.sources.extract import Extract
from starloom.sources.tables import read_table

CUSTOMER_CLUSTERS = 5


def late_delivery_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the late-delivery probability for each delivered order placed in 2019."""
    return late_delivery_chances(Extract.from_parquet(spark, sf_dir))


def delivery_days_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the days to delivery for each delivered order placed in 2019."""
    return delivery_days(Extract.from_parquet(spark, sf_dir))


def repeat_purchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the repurchase probability for each customer acquired in the second half of 2018."""
    return predict_repurchase_probability(ExtractStar.from_parquet(spark, sf_dir))


def category_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing product categories, and score a holdout set so that accuracy can be measured."""
    return predict_categories(read_table(spark, sf_dir, "raw_products"), is_holdout())


def customer_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer to one of five clusters by recency, order count and spend."""
    rfm_df = compute_rfm_metrics(ExtractStar.from_parquet(spark, sf_dir))
    return with_clusters(
        rfm_df, ["recency_days", "order_count", "revenue"], CUSTOMER_CLUSTERS
    )


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten previously unpurchased products to each customer who ordered before 2019."""
    return recommend_products(ExtractStar.from_parquet(spark, sf_dir))


def revenue_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual revenue per category for the twelve weeks starting in April 2019."""
    return forecast_category_sales(ExtractStar.from_parquet(spark, sf_dir))
