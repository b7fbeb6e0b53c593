"""Catalog and publishing of the standard reports.

Reports and the key list are published to a dedicated store. Consumers are granted access to that
directory, so they never see the warehouse tables or a mix of two refreshes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from starloom.conform.customers import PERSON_KEY
from starloom.conform.fact import DATE_ROLES
from starloom.conform.star import PrejoinedStar, Star
from starloom.operators.parallel import run_concurrently
from starloom.reports import customers, orders, revenue
from starloom.sources.scratch import create_literal_df, scratch_scope
from starloom.sources.store import Change, TableStore

CATALOG_TABLE = "report_catalog"
CATALOG_SCHEMA = (
    "report_name string, business_question string, row_count bigint, column_count int"
)
KEYS_TABLE = "natural_keys"

# Columns used by the person, state and category reports. Prejoining avoids repeating the dimension joins per report.
_SHARED_COLUMNS = (
    PERSON_KEY,
    "customer_state",
    "category",
    "price",
    "order_month",
    *DATE_ROLES.values(),
)


@dataclass(frozen=True)
class Report:
    """A report's build function and the business question it answers."""

    build: Callable[[Star], DataFrame]
    question: str


REPORTS = {
    report.build.__name__: report
    for report in (
        Report(
            revenue.monthly_revenue,
            "Is revenue growing, and where does the year stand so far?",
        ),
        Report(
            revenue.revenue_state_category,
            "Where do the buyers live, and what do they spend their money on?",
        ),
        Report(revenue.payment_mix_monthly, "Are buyers changing the way they pay?"),
        Report(revenue.top_categories_by_state, "What sells best in each state?"),
        Report(
            revenue.seller_rank_in_state,
            "How much of each state's business rests on its ten largest sellers?",
        ),
        Report(
            customers.cohort_retention,
            "Do new buyers come back in the months after their first purchase?",
        ),
        Report(
            orders.late_delivery_cube,
            "Where and when were delivery promises broken most often?",
        ),
        Report(
            revenue.category_quarter_pivot,
            "Which categories are rising or fading from quarter to quarter?",
        ),
        Report(
            customers.repeat_purchase_gap,
            "How long do returning buyers wait before they order again?",
        ),
        Report(
            revenue.revenue_grouping_sets,
            "How does the revenue total divide over years and over payment types?",
        ),
        Report(
            orders.weekday_orders_pivot,
            "On which days of the week do people order, year beside year?",
        ),
        Report(customers.customer_moves, "Who has moved, and where did they go?"),
    )
}


def register_views(star: Star) -> None:
    """Register each report as a temporary view of the same name for use with ``spark.sql``."""
    for name, report in REPORTS.items():
        report.build(star).createOrReplaceTempView(name)


def publish_reports(star: Star, target: TableStore) -> DataFrame:
    """Replace all reports and their catalog in a single commit, and return the catalog."""

    def prepare_report(prejoined: Star, name: str) -> Change:
        return target.prepare(name, REPORTS[name].build(prejoined))

    with scratch_scope():
        prejoined = PrejoinedStar(star, _SHARED_COLUMNS)
        changes = run_concurrently(
            target.spark, [partial(prepare_report, prejoined, name) for name in REPORTS]
        )
    entries = [
        (c.table, REPORTS[c.table].question, c.row_count, len(c.schema))
        for c in changes
    ]
    target.commit(
        *changes,
        target.prepare(
            CATALOG_TABLE, create_literal_df(target.spark, entries, CATALOG_SCHEMA)
        ),
    )
    return target.read(CATALOG_TABLE)
