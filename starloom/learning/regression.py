"""Linear and logistic regression on numeric features and categorical features of any cardinality.

A categorical column, such as the seller, is target-encoded as one feature: the smoothed mean outcome of
the row's category. The encodings are joined as lookup tables, so the model needs only a few coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

FOLDS = 8
RIDGE = 1e-4


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles for a DataFrame of examples, in which the rows to be scored have a null ``label``.

    ``identity`` is the unique key. The categorical columns in ``groups`` are target-encoded with the mean
    of ``signal``, shrunk halfway to the global mean for a category with ``prior_weight`` examples.
    Null is a separate category, and nulls in ``numbers`` are imputed with the mean.
    """

    identity: str
    numbers: Sequence[str]
    groups: Sequence[str]
    signal: str
    prior_weight: float


def _compute_target_encodings(
    examples_df: DataFrame, group_col: str, prior_weight: float
) -> DataFrame:
    """Compute each category's out-of-fold encodings, which avoid target leakage, followed by one over all folds."""
    sums = [
        F.expr(f"sum(if(_fold <> {fold}, _excess, 0))") for fold in range(FOLDS + 1)
    ]
    encodings = [
        total / (F.count_if(F.col("_fold") != fold) + prior_weight)
        for fold, total in enumerate(sums)
    ]
    return (
        examples_df.filter("label IS NOT NULL")
        .groupBy(group_col)
        .agg(F.array(*encodings).alias("_effects"))
    )


def _fit_and_predict(
    examples_df: DataFrame,
    features: FeatureSpec,
    estimator: Estimator,
    inverse_link_sql: str,
) -> DataFrame:
    feature_cols = [*features.numbers, *features.groups]
    prepared_df = examples_df.withColumns(
        {
            "label": F.col("label").cast("double"),
            "_fold": F.expr(
                f"if(label IS NULL, {FOLDS}, pmod(hash({features.identity}), {FOLDS}))"
            ),
            **{name: F.col(name).cast("double") for name in features.numbers},
            **{name: F.xxhash64(name) for name in features.groups},
        }
    )
    mean_cols = {"label", features.signal, *features.numbers}
    mean_exprs = {
        name: F.expr(f"nvl(avg(if(label IS NULL, NULL, {name})), 0)")
        for name in mean_cols
    }
    materialized = materialize(
        prepared_df, varies=F.min("label") < F.max("label"), **mean_exprs
    )
    stats = materialized.metrics
    if not stats["varies"]:
        return materialized.rows.filter("label IS NULL").withColumn(
            "prediction", F.lit(stats["label"])
        )

    df = materialized.rows.fillna({name: stats[name] for name in features.numbers})
    centred_df = df.withColumn(
        "_excess", F.col(features.signal) - stats[features.signal]
    )
    for group_col in features.groups:
        df = lookup(
            df,
            _compute_target_encodings(centred_df, group_col, features.prior_weight),
            group_col,
        )
        df = df.withColumn(group_col, F.expr("nvl(_effects[_fold], 0)")).drop(
            "_effects"
        )
    df = materialize(df).rows
    model = estimator.fit(
        df.filter("label IS NOT NULL").withColumn(
            "features", array_to_vector(F.array(feature_cols))
        )
    )
    score = sum(
        (
            F.col(name) * float(weight)
            for name, weight in zip(feature_cols, model.coefficients)
        ),
        model.intercept,
    )
    return (
        df.filter("label IS NULL")
        .withColumn("score", score)
        .withColumn("prediction", F.expr(inverse_link_sql))
    )


def predict_values(examples_df: DataFrame, features: FeatureSpec) -> DataFrame:
    """Fit a linear regression and return the unlabelled examples with a ``prediction`` of their label."""
    return _fit_and_predict(
        examples_df,
        features,
        LinearRegression(solver="normal", regParam=RIDGE),
        "score",
    )


def predict_probabilities(examples_df: DataFrame, features: FeatureSpec) -> DataFrame:
    """Fit a logistic regression and return the unlabelled examples with the positive-class probability as ``prediction``."""
    return _fit_and_predict(
        examples_df,
        features,
        LogisticRegression(regParam=RIDGE, tol=1e-3),
        "1 / (1 + exp(-score))",
    )
