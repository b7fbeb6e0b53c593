"""Tests for the utilities shared by the corpus operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import corpus
from starloom.llm.arrays import slice_batches
from starloom.llm.words import WORD_PATTERN, ngrams, split_terms, split_words
from tests.llm.corpora import collect_by_doc_id, documents, get_executed_plan

TEXTS = st.lists(st.text("aAbé \n\t\x00,", max_size=40), max_size=6)


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, None),
            (2, "b"),
            (2, "c", "de"),
            (None, "d"),
            (3, None),
        ],
    )
    result_df = corpus.deduplicate_by_doc_id(docs_df)
    assert result_df.columns == docs_df.columns
    assert {
        doc_id: row[1:3] for doc_id, row in collect_by_doc_id(result_df).items()
    } == {1: ("a", "en"), 2: ("c", "de"), 3: (None, "en")}


def test_excluded_ids_are_not_broadcast_above_threshold(spread, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 2)
    docs_df = documents(spread, enumerate("abcdef"))
    for n_excluded in (2, 3):
        remaining_df = corpus.exclude_docs(
            docs_df, docs_df.filter(f"doc_id < {n_excluded}")
        )
        assert ("Broadcast" in get_executed_plan(remaining_df)) == (n_excluded == 2)
        assert sorted(collect_by_doc_id(remaining_df)) == list(range(n_excluded, 6))


def test_replaces_invalid_utf8_bytes(spark):
    assert (
        corpus.select_id_and_text(
            spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
        )
        .first()
        .text
        == "a�b"
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, size):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, doc_indices, _ = ngrams(tokenized.hashes, tokenized.bounds, size)
    token_lists = [re.findall(WORD_PATTERN, text.lower()) for text in texts]
    expected = [
        (n, tuple(tokens[i : i + size]))
        for n, tokens in enumerate(token_lists)
        for i in range(len(tokens) - size + 1)
    ]
    assert doc_indices.tolist() == [doc_index for doc_index, _ in expected]
    expected_ngrams = [ngram for _, ngram in expected]
    assert (
        len(set(expected_ngrams))
        == len(set(hashes.tolist()))
        == len(set(zip(expected_ngrams, hashes.tolist())))
    )


def test_terms_ignore_case_and_punctuation():
    tokenized = split_terms(
        pa.array(["“Été,” she said—twice!", "été she said twice"], pa.large_string())
    )
    assert np.array_equal(*np.split(tokenized.hashes, tokenized.bounds[1:-1]))


def test_slice_batches_respects_limits_and_preserves_rows():
    texts = ["a" * 6, "b" * 4, "c" * 50, "", "", "", "", "d"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=10, rows=3)
    ]
    assert slices == [texts[:2], texts[2:3], texts[3:6], texts[6:]]
