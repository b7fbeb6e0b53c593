"""Job entry points that run the reports against the extract in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY, get_feed_rows_after
from starloom.conform.dimensions import UNKNOWN_ID, union_keys
from starloom.conform.star import ExtractStar
from starloom.operators.joins import lookup
from starloom.plans.jobs import merge_nightly_batches
from starloom.plans.warehouse import Warehouse
from starloom.reports import catalog, customers, dashboards, orders, revenue
from starloom.reports.refresh import MONTHLY_TABLE, refresh_monthly_revenue
from starloom.sources.extract import Extract
from starloom.sources.locations import RAW_DIR
from starloom.sources.scratch import create_literal_df
from starloom.sources.store import TableStore
from starloom.sources.tables import FIRST_LOAD_AT, read_table


def monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month growth and year-to-date totals."""
    return revenue.monthly_revenue(ExtractStar.from_parquet(spark, sf_dir))


def revenue_state_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue by customer state and category, with subtotals."""
    return revenue.revenue_state_category(ExtractStar.from_parquet(spark, sf_dir))


def payment_mix_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue by payment type."""
    return revenue.payment_mix_monthly(ExtractStar.from_parquet(spark, sf_dir))


def top_categories_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three categories by revenue in each customer state."""
    return revenue.top_categories_by_state(ExtractStar.from_parquet(spark, sf_dir))


def seller_rank_in_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue in each seller state."""
    return revenue.seller_rank_in_state(ExtractStar.from_parquet(spark, sf_dir))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase-month cohort."""
    return customers.cohort_retention(ExtractStar.from_parquet(spark, sf_dir))


def late_delivery_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return late deliveries by customer state and year, with all subtotals."""
    return orders.late_delivery_cube(ExtractStar.from_parquet(spark, sf_dir))


def category_quarter_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue per category, pivoted by quarter for 2017 and 2018."""
    return revenue.category_quarter_pivot(ExtractStar.from_parquet(spark, sf_dir))


def repeat_purchase_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days between consecutive orders of repeat customers."""
    return customers.repeat_purchase_gap(ExtractStar.from_parquet(spark, sf_dir))


def revenue_grouping_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue by year, by payment type and in total."""
    return revenue.revenue_grouping_sets(ExtractStar.from_parquet(spark, sf_dir))


def weekday_orders_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order counts by day of week for 2017 and 2018."""
    return orders.weekday_orders_pivot(ExtractStar.from_parquet(spark, sf_dir))


def customer_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the address changes from the change feed. Only customers in the feed can have moved."""
    extract = Extract.from_parquet(spark, sf_dir)
    feed = read_table(spark, sf_dir, "customer_feed")
    customers_in_feed = lookup(
        extract.customers, feed.select(PERSON_KEY).distinct(), PERSON_KEY, "left_semi"
    )
    return customers.customer_moves(
        ExtractStar(extract.with_tables(customers=customers_in_feed), feed)
    )


def role_playing_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order totals by purchase, estimated delivery and actual delivery month."""
    return orders.role_playing_dates(ExtractStar.from_parquet(spark, sf_dir))


def dashboard_revenue_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the KPIs for the revenue dashboard."""
    return dashboards.revenue_kpis(monthly_revenue(spark, sf_dir))


def dashboard_pooled_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pooled curve for the retention dashboard."""
    return dashboards.pooled_retention(cohort_retention(spark, sf_dir))


def natural_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the natural keys present after loading the extract and its change files."""
    extract = Extract.from_parquet(spark, sf_dir)
    feed = get_feed_rows_after(
        read_table(spark, sf_dir, "customer_feed").select("feed_at", PERSON_KEY),
        FIRST_LOAD_AT,
    )
    keys = union_keys(
        seller=extract.sellers.select("seller_id").filter(
            F.col("seller_id") != UNKNOWN_ID
        ),
        product=extract.products.select("product_id").filter(
            F.col("product_id") != UNKNOWN_ID
        ),
        customer=extract.customers.select(PERSON_KEY)
        .union(feed.select(PERSON_KEY))
        .distinct(),
    )
    return TableStore.temporary(spark, "published").replace(catalog.KEYS_TABLE, keys)


def report_catalog_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a warehouse, apply the change files, publish all reports and return the report catalog."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    warehouse.full_load(RAW_DIR, FIRST_LOAD_AT)
    warehouse.load_change_files(read_table(spark, sf_dir, "customer_feed"))
    return catalog.publish_reports(
        warehouse.star(), TableStore.temporary(spark, "published")
    )


def report_refresh_changed_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish monthly revenue, merge a later extract, and return the refreshed report with its previous totals."""
    store = TableStore.temporary(spark, "fact")
    target = TableStore.temporary(spark, "published")
    (_, initial), (line_counts, refreshed) = (
        (refresh_monthly_revenue(store, target), target.read(MONTHLY_TABLE))
        for _ in merge_nightly_batches(store, sf_dir)
    )
    counts_df = create_literal_df(
        spark, list(line_counts.items()), "month_start date, lines_written bigint"
    )
    before_df = initial.selectExpr(
        "month_start", "order_count AS order_count_before", "revenue AS revenue_before"
    )
    return (
        refreshed.join(counts_df, "month_start", "left")
        .fillna(0, "lines_written")
        .join(before_df, "month_start", "left")
    )
