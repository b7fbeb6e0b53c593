"""Tests for audit table repair and pagination of rejected keys."""

from __future__ import annotations

from datetime import timedelta

from starloom.audit import analysis, jobs
from starloom.audit.log import BATCH_TABLE, ERROR_TABLE, AuditLog
from starloom.crosscheck import get_job_sql
from starloom.sources.store import TableStore
from starloom.sources.tables import FIRST_LOAD_AT, read_table
from tests.comparison import assert_tables_equal, run_sql, tuples


def test_repair_preserves_log_adds_one_error_per_abandoned_batch_and_is_idempotent(
    spark, messy
):
    batches_df = read_table(spark, messy, BATCH_TABLE)
    errors_df = read_table(spark, messy, ERROR_TABLE)
    audit = AuditLog(TableStore.temporary(spark, "audit"))
    audit.adopt(batches_df, errors_df)
    audit.fail_abandoned(FIRST_LOAD_AT)
    repaired = tuples(audit.batches()), tuples(audit.errors())
    assert errors_df.exceptAll(audit.errors()).isEmpty()
    new_errors_df = audit.errors().exceptAll(errors_df).select("batch_id")
    assert (
        tuples(new_errors_df)
        == tuples(batches_df.filter("status = 'RUNNING'").select("batch_id"))
        != []
    )
    assert len({error_id for error_id, *_ in repaired[1]}) == len(repaired[1])
    audit.fail_abandoned(FIRST_LOAD_AT + timedelta(days=1))
    assert (tuples(audit.batches()), tuples(audit.errors())) == repaired


def test_pagination_respects_page_size_and_preserves_full_key_list(spread, messy):
    errors_df = read_table(spread, messy, ERROR_TABLE)
    assert (
        analysis.paginate_rejected_keys(errors_df, keys_per_page=7)
        .groupBy()
        .max("key_count")
        .first()[0]
        == 7
    )
    assert_tables_equal(
        analysis.build_rejected_key_lists(errors_df, keys_per_page=7),
        run_sql(messy, get_job_sql(jobs.rejected_key_lists)),
    )
