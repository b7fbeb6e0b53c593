"""Logistic regression classifiers that detect text quality defects, such as junk or toxic content.

The features are text statistics (length, character classes, repetition) and the scores of the three terms with
the highest log odds ratios. A term is a word or its four-byte prefix. Using only the top terms gives a single
insult the same weight in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    hash_spans,
    to_list_array,
    mix64,
    get_bytes_and_offsets,
    slice_batches,
    expand_group_indices,
)
from starloom.llm.corpus import broadcast_if_small, checkpointed
from starloom.llm.words import Words, build_bags_of_words, ngrams, split_terms

LEXICON_TERMS = 20_000

_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    "#*$%&<>^~@=+_\\{}[]",
    "|",
    "!?",
    ".,;:",
    "\n",
    " \t",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(code) in chars
            ),
            0,
        )
        for code in range(256)
    ]
)
_STEM_BYTES, _WORST_TERMS = 4, 3
# Additive smoothing: each term starts with a pseudocount of this many average documents.
_TERM_PRIOR = 10
_RIDGE_PENALTY = 0.01


def _extract_text_features(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of statistics per text, each text's distinct terms, and the offsets into those terms."""
    data, offsets = get_bytes_and_offsets(texts)
    num_texts = len(texts)
    num_classes = len(_CHARACTER_CLASSES) + 1
    bin_indices = np.repeat(
        np.arange(num_texts) * num_classes, np.diff(offsets)
    ) + _BYTE_TO_CLASS.take(data)
    class_counts = np.bincount(bin_indices, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )

    word_counts = np.diff(words.bounds)
    text_indices, positions = expand_group_indices(word_counts)
    is_repeat = (words.hashes == np.roll(words.hashes, 1)) & (positions > 0)
    trigrams = build_bags_of_words(
        *ngrams(words.hashes, words.bounds, 3)[:2], num_texts
    )
    word_stats = [
        np.bincount(text_indices[is_repeat], minlength=num_texts),
        np.maximum(word_counts - 2, 0) - np.diff(trigrams.bounds),
        np.bincount(text_indices[words.lengths <= 3], minlength=num_texts),
        np.bincount(text_indices[words.lengths >= 20], minlength=num_texts),
    ]
    ratios = [
        class_counts / np.maximum(np.diff(offsets), 1)[:, None],
        (word_stats / np.maximum(word_counts, 1)).T,
    ]
    text_stats = np.column_stack([*map(np.sqrt, ratios), np.log1p(word_counts) / 10])

    stems = mix64(
        hash_spans(words.data, words.starts, np.minimum(words.lengths, _STEM_BYTES))
    )
    terms = build_bags_of_words(
        np.concatenate([words.hashes, stems]), np.tile(text_indices, 2), num_texts
    )
    return text_stats, terms.keys.view(np.int64), terms.bounds


@dataclass(frozen=True)
class Lexicon:
    """Sorted ``terms`` with their document frequencies in positive (``bad``) and negative (``good``) examples.

    ``share`` is the fraction of all term occurrences that come from positive examples.
    """

    terms: np.ndarray
    bad: np.ndarray
    good: np.ndarray
    share: float

    def worst_terms(
        self, terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's highest log odds ratios, using leave-one-out counts if ``labels`` are given."""
        top_scores = np.zeros((len(offsets) - 1, _WORST_TERMS))
        if not len(self.terms):
            return top_scores
        lexicon_indices = np.minimum(
            np.searchsorted(self.terms, terms), len(self.terms) - 1
        )
        matched = np.flatnonzero(self.terms[lexicon_indices] == terms)
        text_indices = np.searchsorted(offsets, matched, "right") - 1
        pos_counts = self.bad[lexicon_indices[matched]]
        neg_counts = self.good[lexicon_indices[matched]]
        if labels is not None:
            pos_counts = pos_counts - labels[text_indices]
            neg_counts = neg_counts - ~labels[text_indices]
        log_odds = np.log(
            (pos_counts / self.share + _TERM_PRIOR)
            / (neg_counts / (1 - self.share) + _TERM_PRIOR)
        )
        _, ranks = expand_group_indices(
            np.bincount(text_indices, minlength=len(top_scores))
        )
        is_top = ranks < _WORST_TERMS
        top_scores[text_indices[is_top], ranks[is_top]] = np.maximum(
            log_odds[np.lexsort((-log_odds, text_indices))][is_top], 0
        )
        return top_scores


@dataclass(frozen=True)
class Classifier:
    """A binary classifier for one defect. Without ``coefficients`` it is unfitted and always predicts zero."""

    lexicon: Lexicon | None = None
    coefficients: np.ndarray | None = None

    def chances(
        self, text_stats: np.ndarray, terms: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        if self.coefficients is None:
            return np.zeros(len(text_stats))
        features = np.column_stack(
            [
                text_stats,
                self.lexicon.worst_terms(terms, offsets),
                np.ones(len(text_stats)),
            ]
        )
        return _logistic(features @ self.coefficients)


def predict_defect_probabilities(
    texts: pa.Array, classifiers: Sequence[Classifier]
) -> list[np.ndarray]:
    """Return an array of per-text defect probabilities for each classifier."""
    features = _extract_text_features(texts, split_terms(texts))
    return [classifier.chances(*features) for classifier in classifiers]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method, halving any step that would increase the loss."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _logistic(features @ coefficients)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + _RIDGE_PENALTY * coefficients
        )
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            break
    return coefficients


def _featurize_examples(batches: Batches) -> Batches:
    """Replace each text with its statistics, its terms, and a MinHash that near-duplicates usually share."""
    for batch in slice_batches(batches):
        words = split_terms(batch["text"])
        text_stats, terms, offsets = _extract_text_features(batch["text"], words)
        shingles = build_bags_of_words(
            *ngrams(words.hashes, words.bounds, 5)[:2], batch.num_rows
        )
        min_hashes = np.append(shingles.keys.view(np.int64), 0)[shingles.bounds[:-1]]
        dedup_keys = np.where(
            np.diff(shingles.bounds) > 0, min_hashes, batch["doc_id"].to_numpy()
        )
        stats_column = to_list_array(
            text_stats.ravel(), np.arange(batch.num_rows + 1) * text_stats.shape[1]
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["defects"],
                dedup_keys,
                stats_column,
                to_list_array(terms, offsets),
            ],
            names=["doc_id", "defects", "family", "shape", "terms"],
        )


def _build_feature_batches(batches: Batches, lexicon: Lexicon) -> Batches:
    for batch in batches:
        offsets = lengths_to_offsets(batch["terms"].value_lengths().to_numpy())
        top_scores = lexicon.worst_terms(
            batch["terms"].flatten().to_numpy(), offsets, batch["bad"].to_numpy(False)
        )
        text_stats = batch["shape"].flatten().to_numpy().reshape(batch.num_rows, -1)
        features = np.column_stack([text_stats, top_scores, np.ones(batch.num_rows)])
        features_column = to_list_array(
            features.ravel(), np.arange(batch.num_rows + 1) * features.shape[1]
        )
        yield batch.select(["doc_id", "bad"]).append_column("features", features_column)


def _fit_classifier(examples: DataFrame) -> Classifier:
    """Fit a classifier on the ``bad`` label. Spark counts the terms; only the lexicon and features are collected."""
    totals = dict(examples.groupBy("bad").agg(F.sum(F.size("terms")) + 1).collect())
    if len(totals) < 2:
        return Classifier()
    pos_share = totals[True] / sum(totals.values())
    terms = examples.select("bad", F.explode("terms").alias("term"))
    counts = terms.groupBy("term").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    )
    # Rank terms with one negative example held out, so that leave-one-out scoring does not change the lexicon.
    odds = (F.col("bad") / pos_share + _TERM_PRIOR) / (
        F.expr("greatest(good - 1, 0)") / (1 - pos_share) + _TERM_PRIOR
    )
    top_terms = (
        counts.filter("bad > 1")
        .orderBy(odds.desc(), "term")
        .limit(LEXICON_TERMS)
        .toArrow()
        .sort_by("term")
    )
    lexicon = Lexicon(*(column.to_numpy() for column in top_terms.columns), pos_share)
    schema = "doc_id bigint, bad boolean, features array<double>"
    table = (
        examples.mapInArrow(partial(_build_feature_batches, lexicon=lexicon), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return Classifier(
        lexicon, _fit_logistic_regression(features, table["bad"].to_numpy())
    )


def fit_classifiers(sample: DataFrame, num_defects: int) -> list[Classifier]:
    """Fit one classifier per defect on a bounded sample with columns ``doc_id``, ``text`` and ``defects``.

    ``defects`` is an array with one boolean label per defect, null where the label is unknown. Near-duplicate
    texts are deduplicated first, so that their rare words do not appear predictive.
    """
    schema = "doc_id bigint, defects array<boolean>, family bigint, shape array<double>, terms array<bigint>"
    featurized = checkpointed(sample.mapInArrow(_featurize_examples, schema)).rows
    deduplicated_ids = (
        featurized.groupBy("family", "defects")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    examples = featurized.join(
        broadcast_if_small(checkpointed(deduplicated_ids)), "doc_id"
    )
    per_defect = (
        examples.selectExpr("doc_id", f"defects[{n}] AS bad", "shape", "terms")
        for n in range(num_defects)
    )
    return [
        _fit_classifier(labelled.filter("bad IS NOT NULL")) for labelled in per_defect
    ]
