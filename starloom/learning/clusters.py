"""Cluster rows by their numeric features with grid-based k-means.

k-means does not iterate over the input rows. One pass aggregates them into the cells of a fine grid,
whose size depends on the spread of the features rather than the row count. The weighted cells are
clustered, and a final pass assigns each row to its nearest centroid.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import alias_columns
from starloom.operators.parallel import run_concurrently
from starloom.sources.scratch import materialize

CELLS_PER_STDDEV = 20
# k-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 4
TOLERANCE = 0.01
_STDDEV_EPSILON = 1e-9


def _standardise_features(df: DataFrame, feature_cols: Sequence[str]) -> list[Column]:
    log_features = [F.log1p(name) for name in feature_cols]
    moments = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if (stddev or 0) > _STDDEV_EPSILON else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]


def _fit_centroids(
    scaled_df: DataFrame, scaled_cols: Sequence[str], num_clusters: int
) -> list[list[float]]:
    cells = materialize(
        scaled_df.groupBy(
            *(F.floor(F.col(name) * CELLS_PER_STDDEV) for name in scaled_cols)
        )
        .agg(
            *alias_columns(
                centre=F.array(*map(F.avg, scaled_cols)), weight=F.count("*")
            )
        )
        .select("centre", "weight")
    )
    if not cells.row_count:
        return [[0.0] * len(scaled_cols)]
    training_df = cells.rows.withColumn("features", array_to_vector("centre"))
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, weightCol="weight", tol=TOLERANCE, maxIter=100
        )
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        scaled_df.sparkSession,
        [partial(estimator.fit, training_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add a zero-based ``cluster`` column, comparing the non-negative ``feature_cols`` on a standardised log scale."""
    scaled_cols = [f"_{name}" for name in feature_cols]
    scaled_df = df.withColumns(
        dict(zip(scaled_cols, _standardise_features(df, feature_cols)))
    )
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - ({coordinate}D), 2)"
            for name, coordinate in zip(scaled_cols, centroid)
        )
        for centroid in _fit_centroids(scaled_df, scaled_cols, num_clusters)
    )
    return scaled_df.withColumn(
        "_distances", F.expr(f"array({distances_sql})")
    ).selectExpr(
        *df.columns,
        "int(array_position(_distances, array_min(_distances))) - 1 AS cluster",
    )
