"""Document quality scoring with hierarchical empirical Bayes, combining classifier scores with site-level priors.

Classifiers estimate the probability that each text is defect-free. These scores are averaged per path, per host and
globally. Host means are shrunk toward the corpus mean, and path means toward their host's, as with a beta prior.
Prior strength is estimated from the true variance between hosts, and between paths within a host. The path's
leave-one-out posterior then replaces the corpus rate as the document's prior. As a result, the site prior decides
borderline texts, small sites have little influence, and only the classifiers matter when sites do not differ.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import Batches, slice_batches
from starloom.llm.corpus import (
    broadcast_if_small,
    checkpointed,
    select_id_and_text,
    deduplicate_by_doc_id,
    exclude_docs,
)
from starloom.llm.text_classifier import (
    Classifier,
    predict_defect_probabilities,
    fit_classifiers,
)
from starloom.operators.joins import lookup

# SQL expressions that extract the host and the top-level directory from a ``url`` column.
URL_HOST = "lower(try_parse_url(url, 'HOST'))"
URL_PATH = "regexp_extract(try_parse_url(url, 'PATH'), '^/([^/]*)/', 1)"

# Minimum and maximum prior strength, as a document pseudo-count. Rates are kept at least epsilon away from 0 and 1.
_PRIOR_STRENGTH_BOUNDS = 2.0, 1e12
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualitySettings:
    """``defects`` maps names to SQL predicates on the labels; ``host`` and ``path`` are SQL expressions on the documents.

    The classifiers are trained on at most ``max_examples`` labelled documents, sampled by a hash of their ids.
    All other steps use every document.
    """

    defects: Mapping[str, str] = field(
        default_factory=lambda: {"junk": "quality = 0", "toxic": "toxic = 1"}
    )
    host: str = "source"
    path: str = "lang"
    max_examples: int = 20_000
    threshold: float = 0.5


def _estimate_prior_strength(
    noise: float, spread: float, freedom: int, weight: float
) -> float:
    """Estimate the prior's pseudo-count by the method of moments, as ``noise`` over the variance of the true rates.

    ``noise`` is the within-group variance. ``spread`` is the between-group sum of squares, with ``freedom`` degrees
    of freedom, so ``freedom * noise`` of it is expected by chance.
    """
    excess = spread - freedom * noise
    if freedom < 1 or excess <= _EPSILON:
        return _PRIOR_STRENGTH_BOUNDS[1]
    return min(
        max(noise * weight / excess, _PRIOR_STRENGTH_BOUNDS[0]),
        _PRIOR_STRENGTH_BOUNDS[1],
    )


def _odds(rate: Column) -> Column:
    return F.greatest(rate, F.lit(_EPSILON)) / F.greatest(1 - rate, F.lit(_EPSILON))


def site_posteriors(scored_df: DataFrame) -> DataFrame:
    """Add ``host_rate``, ``path_rate`` and the posterior ``quality`` to rows of ``host``, ``path`` and ``evidence``.

    ``host`` and ``path`` must be non-null numeric keys. ``evidence`` is the text-only probability of having no defect.
    """
    # Sum as decimals so that the result does not depend on row order.
    evidence_decimal = F.col("evidence").cast("decimal(13, 12)")
    aggregates = (
        F.count("*").alias("n"),
        F.sum(evidence_decimal).alias("sound"),
        F.sum(evidence_decimal * evidence_decimal).alias("squares"),
    )
    explained_squares = F.expr("sum(CAST(pow(sound, 2) / n AS decimal(28, 9)))")
    path_stats = checkpointed(
        scored_df.groupBy("host", "path").agg(*aggregates),
        squares=F.sum("squares"),
        explained=explained_squares,
    )
    per_host = path_stats.rows.groupBy("host").agg(
        *map(F.expr, ["sum(n) n", "sum(sound) sound", "sum(pow(n, 2)) pairs"])
    )
    host_stats = checkpointed(
        per_host,
        n=F.sum("n"),
        sound=F.sum("sound"),
        explained=explained_squares,
        host_pairs=F.expr("sum(pow(n, 2))"),
        path_sizes=F.expr("sum(pairs / n)"),
    )
    path_metrics, host_metrics = (
        {name: float(x or 0) for name, x in stats.metrics.items()}
        for stats in (path_stats, host_stats)
    )
    n_docs = max(host_metrics["n"], 1)
    global_rate = host_metrics["sound"] / n_docs
    host_strength = _estimate_prior_strength(
        noise=(path_metrics["squares"] - host_metrics["explained"])
        / max(n_docs - host_stats.row_count, 1),
        spread=host_metrics["explained"] - n_docs * global_rate**2,
        freedom=host_stats.row_count - 1,
        weight=n_docs - host_metrics["host_pairs"] / n_docs,
    )
    path_strength = _estimate_prior_strength(
        noise=(path_metrics["squares"] - path_metrics["explained"])
        / max(n_docs - path_stats.row_count, 1),
        spread=path_metrics["explained"] - host_metrics["explained"],
        freedom=path_stats.row_count - host_stats.row_count,
        weight=n_docs - host_metrics["path_sizes"],
    )

    def shrink_toward_prior(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = F.col(f"{level}_sound") - F.col("evidence")
        return (leave_one_out_sum + prior * strength) / (
            F.col(f"{level}_n") - 1 + strength
        )

    host_sums = host_stats.rows.selectExpr(
        "host", "n AS host_n", "double(sound) AS host_sound"
    )
    path_sums = path_stats.rows.selectExpr(
        "host", "path", "n AS path_n", "double(sound) AS path_sound"
    )
    site_stats = checkpointed(lookup(path_sums, host_sums, "host"))
    posterior_odds = (
        _odds(F.col("evidence")) * _odds(F.col("path_rate")) / _odds(F.lit(global_rate))
    )
    return (
        lookup(scored_df, broadcast_if_small(site_stats), ["host", "path"])
        .withColumn(
            "host_rate", shrink_toward_prior("host", F.lit(global_rate), host_strength)
        )
        .withColumn(
            "path_rate", shrink_toward_prior("path", F.col("host_rate"), path_strength)
        )
        .select(
            *scored_df.columns,
            "host_rate",
            "path_rate",
            (posterior_odds / (1 + posterior_odds)).alias("quality"),
        )
    )


def _classify_batches(
    batches: Batches, classifiers: Mapping[str, Classifier]
) -> Batches:
    for batch in slice_batches(batches):
        keys = batch.drop_columns("text")
        probabilities = predict_defect_probabilities(
            batch["text"], list(classifiers.values())
        )
        yield pa.record_batch(
            [*keys.columns, *probabilities], names=[*keys.column_names, *classifiers]
        )


def _score_documents(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    texts = select_id_and_text(docs)
    defects = F.array(
        *(F.max(F.expr(condition)) for condition in settings.defects.values())
    ).alias("defects")
    labelled_df = (
        labels.groupBy("doc_id").agg(defects).join(texts, "doc_id", "left_semi")
    )
    training_sample = checkpointed(
        labelled_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_examples)
    )
    prob_columns = [f"p_{name}" for name in settings.defects]
    classifiers = dict(
        zip(
            prob_columns,
            fit_classifiers(
                texts.join(broadcast_if_small(training_sample), "doc_id"),
                len(prob_columns),
            ),
        )
    )

    site_keys = F.xxhash64(F.expr(settings.host)).alias("host"), F.xxhash64(
        F.expr(settings.path)
    ).alias("path")
    schema = ", ".join(
        [
            "doc_id bigint, host bigint, path bigint",
            *(f"{name} double" for name in prob_columns),
        ]
    )
    classified_df = select_id_and_text(docs, *site_keys).mapInArrow(
        partial(_classify_batches, classifiers=classifiers), schema
    )
    scored_df = checkpointed(
        classified_df.withColumn(
            "evidence", reduce(mul, (1 - F.col(name) for name in prob_columns))
        )
    ).rows
    meets_threshold = (F.col("quality") >= settings.threshold).alias("kept")
    return site_posteriors(scored_df).select(
        "doc_id", meets_threshold, "quality", *prob_columns, "host_rate", "path_rate"
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each document's ``quality``, the posterior probability of having no defect, and its ``kept`` flag.

    The result also includes each defect's text-only probability, as ``p_<name>``, and the shrinkage estimates of the
    defect-free rate for the host and path. The threshold is inclusive. Labels are used only for training, so labelled
    documents are scored like any other. Null labels are ignored, conflicting labels resolve to defective, and a
    defect is never predicted unless the training sample has both positive and negative examples. A null host or path
    forms its own group, and null text is treated as empty. Null and duplicate ids are handled by
    ``deduplicate_by_doc_id``.
    """
    return _score_documents(deduplicate_by_doc_id(docs), labels, settings)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the documents that ``classify_quality`` marks as ``kept``, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_docs(
        docs, _score_documents(docs, labels, settings).filter("NOT kept")
    )
