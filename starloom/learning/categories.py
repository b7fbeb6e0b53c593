"""Impute missing product categories from numeric features with Gaussian naive Bayes.

Within a category, the log-transformed features are assumed to be independent and normal, with a variance
pooled across categories. This suits rare categories, allows missing features to be ignored, and
reduces training to a single aggregation. The model remains a DataFrame: blocks of products are scored
against blocks of categories, and each product's partial results are combined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import as_number
from starloom.operators.columns import alias_columns
from starloom.sources.layouts import PRODUCTS
from starloom.sources.scratch import Materialized, materialize

CATEGORIES_PER_BLOCK = 2000
PRODUCTS_PER_BLOCK = 100_000
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")
# Prior for the pooled variance, weighted as one observation.
PRIOR_VARIANCE = 0.1
PRODUCTS_PER_STEP = 500

_CATEGORY_COLUMN = "product_category_name"
_FEATURE_COLUMNS = PRODUCTS.columns[2:]
_PARTIAL_PREDICTION_SCHEMA = "product_id string, actual_category string, category string, fit double, mass double"


def is_holdout() -> Column:
    """Return a predicate that selects the deterministic holdout set used for evaluation."""
    return F.right("product_id", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)


def _compute_category_moments(labelled_df: DataFrame) -> Materialized:
    """Compute each feature's count, mean and variance per category, with sums over all categories as metrics."""
    moments = {"counts": F.count, "means": F.avg, "variances": F.var_pop}
    feature_aggs = {
        name: F.array(*(F.nvl(agg_fn(c), F.lit(0)) for c in _FEATURE_COLUMNS))
        for name, agg_fn in moments.items()
    }
    terms = {
        "count": "counts[{0}]",
        "freedom": "greatest(counts[{0}] - 1, 0)",
        "total": "counts[{0}] * means[{0}]",
        "scatter": "counts[{0}] * variances[{0}]",
    }
    feature_indices = range(len(_FEATURE_COLUMNS))
    sums = {
        name: F.array(*(F.expr(f"sum({term.format(i)})") for i in feature_indices))
        for name, term in terms.items()
    }
    return materialize(
        labelled_df.groupBy(_CATEGORY_COLUMN).agg(
            *alias_columns(products=F.count("*"), **feature_aggs)
        ),
        **sums,
    )


def _make_block_scorer(
    sums: Mapping[str, list[float]],
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build a pandas function that scores a block of products against a block of categories.

    For each product, it returns the most likely ``category``, its unnormalised log posterior (``fit``),
    and the block's total probability relative to that category (``mass``).
    """
    precision = (np.array(sums["freedom"]) + 1) / (
        np.array(sums["scatter"]) + PRIOR_VARIANCE
    )
    global_means = np.array(sums["total"]) / np.maximum(sums["count"], 1)

    def score_block(products: pd.DataFrame, categories: pd.DataFrame) -> pd.DataFrame:
        if products.empty or categories.empty:
            return pd.DataFrame()
        categories = categories.sort_values(_CATEGORY_COLUMN)
        names = categories[_CATEGORY_COLUMN].to_numpy(object)
        log_priors = np.log(categories["products"].to_numpy())
        means = np.where(
            np.stack(categories["counts"]) > 0,
            np.stack(categories["means"]),
            global_means,
        )
        batch_predictions = []
        for features in np.array_split(
            products[_FEATURE_COLUMNS].to_numpy(float),
            len(products) // PRODUCTS_PER_STEP + 1,
        ):
            weights = np.where(np.isnan(features), 0, precision)
            scores = (
                log_priors
                + (weights * np.nan_to_num(features)) @ means.T
                - weights @ means.T**2 / 2
            )
            mass = np.exp(scores - scores.max(1, keepdims=True)).sum(1)
            batch_predictions.append(
                pd.DataFrame(
                    {
                        "category": names[scores.argmax(1)],
                        "fit": scores.max(1),
                        "mass": mass,
                    }
                )
            )
        predictions = pd.concat(batch_predictions, ignore_index=True)
        return predictions.assign(
            product_id=products["product_id"],
            actual_category=products[_CATEGORY_COLUMN],
        )

    return score_block


def predict_categories(products: DataFrame, holdout_condition: Column) -> DataFrame:
    """Predict a category for each product that lacks one or matches ``holdout_condition``, training on the rest."""
    features_df = products.withColumns(
        {name: F.log1p(as_number(name)) for name in _FEATURE_COLUMNS}
    )
    should_score = F.isnull(_CATEGORY_COLUMN) | holdout_condition
    model = _compute_category_moments(features_df.where(~should_score))
    scoring_df = features_df.where(should_score)
    if not model.row_count:
        fallback_exprs = ["string(NULL) AS predicted_category", "0D AS confidence"]
        return scoring_df.selectExpr(
            "product_id", f"{_CATEGORY_COLUMN} AS actual_category", *fallback_exprs
        )

    def assign_block_pairs(
        df: DataFrame, key: str, num_blocks: int, num_replicas: int
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(hash({key}), {num_blocks}) AS own",
            f"explode(sequence(0, {num_replicas - 1})) AS other",
        )

    num_category_blocks = ceil(model.row_count / CATEGORIES_PER_BLOCK)
    num_product_blocks = scoring_df.count() // PRODUCTS_PER_BLOCK + 1
    partial_predictions_df = (
        assign_block_pairs(
            scoring_df, "product_id", num_product_blocks, num_category_blocks
        )
        .groupBy("own", "other")
        .cogroup(
            assign_block_pairs(
                model.rows, _CATEGORY_COLUMN, num_category_blocks, num_product_blocks
            ).groupBy("other", "own")
        )
        .applyInPandas(_make_block_scorer(model.metrics), _PARTIAL_PREDICTION_SCHEMA)
    )
    ranked_blocks = F.expr(
        "sort_array(collect_list(struct(-fit AS misfit, category, mass))) AS blocks"
    )
    return (
        partial_predictions_df.groupBy("product_id", "actual_category")
        .agg(ranked_blocks)
        .selectExpr(
            "product_id",
            "actual_category",
            "blocks[0].category AS predicted_category",
            "1 / aggregate(blocks, 0D, (total, b) -> total + b.mass * exp(blocks[0].misfit - b.misfit)) AS confidence",
        )
    )
