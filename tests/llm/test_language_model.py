"""Tests for Stupid Backoff scoring, validated against Python and SQL reference implementations."""

from collections import Counter
from math import log10
from random import Random

import pytest

from starloom.llm import jobs, language_model
from starloom.llm.language_model import compute_backoff_scores, count_ngrams
from tests.comparison import assert_tables_equal, tuples
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    run_reference_sql,
)


def counts_of(texts, order):
    token_lists = [(text or "").lower().split() for text in texts]
    sizes = range(1, order + 1)
    return Counter(
        tuple(tokens[i : i + n])
        for tokens in token_lists
        for n in sizes
        for i in range(len(tokens) - n + 1)
    )


def reference_score(text, counts, order):
    total_tokens = sum(count for ngram, count in counts.items() if len(ngram) == 1)

    def score_ngram(ngram):
        if len(ngram) == 1:
            return max(counts[ngram], 1) / max(total_tokens, 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    tokens = (text or "").lower().split()
    return sum(
        log10(score_ngram(tuple(tokens[max(i - order + 1, 0) : i + 1])))
        for i in range(len(tokens))
    )


@pytest.fixture(scope="module")
def texts():
    rng = Random(8)
    base_text = generate_text(rng, 40)
    regular_texts = [apply_random_edits(rng, base_text, 9) for _ in range(10)] + [
        generate_text(rng, rng.randint(1, 60)) for _ in range(25)
    ]
    return [*regular_texts, base_text.upper(), None, "", " ", "the " * 5000, "unheard"]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spread, monkeypatch, texts, order):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 200)
    monkeypatch.setattr(language_model, "PARTITION_NGRAMS", 500)
    scores = collect_by_doc_id(
        compute_backoff_scores(documents(spread, enumerate(texts)), order=order)
    )
    for doc_id, text in enumerate(texts):
        leave_one_out_counts = counts_of(texts[:doc_id] + texts[doc_id + 1 :], order)
        assert scores[doc_id].log10_score == pytest.approx(
            reference_score(text, leave_one_out_counts, order)
        )
        assert (scores[doc_id].perplexity is None) == (scores[doc_id].n_words == 0)


def test_scores_with_ngram_counts_from_another_corpus(spark, texts):
    counts_df = count_ngrams(documents(spark, enumerate(texts[:5])))
    expected_counts = sorted(
        (len(ngram), count) for ngram, count in counts_of(texts[:5], 3).items()
    )
    assert tuples(counts_df.select("size", "count")) == expected_counts
    scores = collect_by_doc_id(
        compute_backoff_scores(documents(spark, enumerate(texts)), counts_df)
    )
    expected = {
        doc_id: reference_score(text, counts_of(texts[:5], 3), 3)
        for doc_id, text in enumerate(texts)
    }
    assert {doc_id: row.log10_score for doc_id, row in scores.items()} == pytest.approx(
        expected
    )
    assert scores[7].perplexity < scores[20].perplexity


def test_scores_duplicate_rows_and_rows_with_null_ids(spark):
    scores = compute_backoff_scores(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "c", None, None)])
    ).collect()
    assert Counter(row[:4] for row in scores) == {(1, 2, 0, 0): 2, (None, 1, 0, 1): 1}


def test_scores_text_longer_than_block_size_without_truncation(spark):
    texts = [
        generate_text(Random(21), language_model.BLOCK_WORDS + 1000),
        generate_text(Random(21), 500),
    ]
    scores = collect_by_doc_id(
        compute_backoff_scores(documents(spark, enumerate(texts)))
    )
    assert scores[0].log10_score == pytest.approx(
        reference_score(texts[0], counts_of(texts[1:], 3), 3)
    )


def test_handles_empty_tables_and_null_text(spark):
    assert compute_backoff_scores(documents(spark, [])).count() == 0
    assert compute_backoff_scores(documents(spark, [(1, None)])).first() == (
        1,
        0,
        0,
        0,
        0,
        None,
    )
    empty_counts_df = count_ngrams(documents(spark, []))
    assert compute_backoff_scores(
        documents(spark, [(1, "a")]), empty_counts_df
    ).first() == (1, 1, 0, 1, 0, 1)


def test_job_matches_reference_sql(spark, sample):
    assert_tables_equal(
        jobs.trigram_scores(spark, sample).drop("perplexity"),
        run_reference_sql(sample, "trigram_log_scores"),
    )
