"""Tests that operators return the same rows when Spark recomputes lost shuffle output."""

import pytest

import corpus_pipeline
from starloom.llm import jobs
from tests.comparison import assert_tables_equal
from tests.losses import run_with_shuffle_loss


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, jobs.repeated_passages, jobs.trigram_scores]
)
def test_shuffle_loss_does_not_change_results(spark, sample, job):
    expected = job(spark, sample).toArrow()
    actual = run_with_shuffle_loss(spark, lambda: job(spark, sample))
    assert_tables_equal(actual, expected)
