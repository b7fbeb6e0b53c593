"""Keep the published monthly revenue report up to date without recounting the whole fact."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import functions as F

from starloom.conform.fact import FACT_PARTITION, FACT_TABLE
from starloom.conform.lines import has_revenue_status
from starloom.reports.revenue import monthly_report, monthly_totals
from starloom.sources.store import TableStore

logger = logging.getLogger(__name__)

MONTHLY_TABLE = "monthly_revenue"

_LAST_BATCH_ID_KEY = f"last_batch_id:{MONTHLY_TABLE}"


def refresh_monthly_revenue(store: TableStore, target: TableStore) -> dict[date, int]:
    """Publish the report of the ``store``'s fact to ``target``; returns the lines written since, by purchase month.

    Only those months are recounted. The others keep their published totals, and growth and year to date are worked
    out afresh for all. Files that are older than the last refresh are skipped by their statistics.
    """
    fact = store.read(FACT_TABLE)
    is_published = MONTHLY_TABLE in target.tables
    newer = fact.filter(F.col("load_batch_id") > target.note(_LAST_BATCH_ID_KEY, 0))
    written = dict(newer.groupBy(FACT_PARTITION).count().collect())
    if written or not is_published:
        sales = fact.filter(
            F.col(FACT_PARTITION).isin(list(written)) & has_revenue_status()
        )
        totals = monthly_totals(
            sales.groupBy(FACT_PARTITION, "order_id").agg(
                F.sum("price").alias("revenue")
            )
        )
        if is_published:
            untouched = target.read(MONTHLY_TABLE).filter(
                ~F.col("month_start").isin(list(written))
            )
            totals = totals.union(
                untouched.filter("order_count > 0").select(*totals.columns)
            )
        # A batch that is still running may yet write lines.
        finished = store.note("last_batch_id", 0) - bool(store.note("batches_open"))
        target.commit(
            target.prepare(MONTHLY_TABLE, monthly_report(totals)),
            notes={_LAST_BATCH_ID_KEY: finished},
        )
    logger.info("%s: %d month(s) recounted", MONTHLY_TABLE, len(written))
    return written
