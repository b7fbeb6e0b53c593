"""Check that loads write the same rows and report the same counts when Spark recomputes lost shuffle output."""

import pytest

from starloom.crosscheck import get_job_sql
from starloom.plans import jobs
from tests.comparison import assert_tables_equal, run_sql
from tests.losses import run_with_shuffle_loss


@pytest.mark.parametrize(
    "job", [jobs.nightly_rerun_unchanged, jobs.fact_merge_later_extract]
)
def test_shuffle_loss_does_not_change_results(spark, sample, job):
    actual = run_with_shuffle_loss(spark, lambda: job(spark, sample))
    assert_tables_equal(actual, run_sql(sample, get_job_sql(job)))
