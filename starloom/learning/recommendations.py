"""Recommend the products that a customer is most likely to buy next.

A purchase is modelled as choosing a category by customer affinity, then a product in that category by
popularity. Affinity is the customer's purchase history smoothed with the global distribution. The top
products under this model all rank near the top of either the global bestseller list or the list for one of
the customer's categories: their rank is at most the number of recommendations plus the number already bought.

For regular customers, these ranks fit in a fixed-size shortlist, and their candidates are never shuffled.
Resellers may have bought any number of bestsellers, so their exact results require joins on the full lists.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY
from starloom.conform.star import Star
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.ordered import OrderedRows
from starloom.operators.parallel import run_concurrently
from starloom.operators.picks import top_ranked
from starloom.sources.scratch import Materialized, materialize

HISTORY_CUTOFF_DATE = date(2019, 1, 1)
NUM_RECOMMENDATIONS = 10
# Weight of the global prior, as an equivalent number of the customer's own purchases.
MARKET_WEIGHT = 4
# Customers who bought more distinct products than this are treated as resellers.
ORDINARY_PURCHASES = 50
RANKS_PER_PAGE = 1000

# Each product appears in two bestseller lists: its category's (an odd ID) and the global list (ID 0).
_EXPLODE_LISTS_SQL = "explode(array(0L, category_list)) AS list"


def _rank_bestsellers(history: Materialized) -> DataFrame:
    """Rank products within each list. A product scores ``base`` plus ``gain`` per customer purchase from that list."""
    buyer_counts_df = history.rows.groupBy("product_id", "category_list").agg(
        F.count("*").alias("buyers")
    )
    list_entries_df = buyer_counts_df.selectExpr(
        "*", "-buyers AS deficit", _EXPLODE_LISTS_SQL
    )
    return (
        OrderedRows(list_entries_df, ["list"], ["deficit", "product_id"])
        .scan(sums=["buyers"])
        .selectExpr(
            "list",
            "position",
            "product_id",
            "category_list",
            f"{MARKET_WEIGHT} * buyers / {history.row_count} AS base",
            "if(list = 0, 0, buyers / total_buyers) AS gain",
        )
    )


def _score_candidates(places: DataFrame, bestsellers_df: DataFrame) -> DataFrame:
    candidates_df = lookup(places, bestsellers_df, ["list", "position"], "inner")
    return candidates_df.withColumn("score", F.expr("base + gain * bought"))


def _get_regular_candidates(
    purchases_df: DataFrame, bestsellers_df: DataFrame, offered: int
) -> DataFrame:
    shortlists_df = materialize(
        bestsellers_df.filter(F.col("position") <= ORDINARY_PURCHASES + offered)
    ).rows
    positions_df = (
        purchases_df.groupBy(PERSON_KEY)
        .agg(
            *alias_columns(
                owned=F.collect_list("product_id"),
                lists=F.collect_list("category_list"),
            )
        )
        .selectExpr("*", "explode(array_union(lists, array(0L))) AS list")
        .selectExpr(
            "*",
            "size(lists) - if(list = 0, 0, size(array_remove(lists, list))) AS bought",
        )
        .selectExpr("*", f"explode(sequence(1L, bought + {offered})) AS position")
    )
    # To avoid duplicates, products in the customer's own categories come only from those categories' lists.
    is_eligible = "NOT array_contains(owned, product_id) AND (list <> 0 OR NOT array_contains(lists, category_list))"
    return _score_candidates(positions_df, shortlists_df).filter(is_eligible)


def _get_reseller_candidates(
    purchases_df: DataFrame, bestsellers_df: DataFrame, offered: int
) -> DataFrame:
    purchase_counts_df = (
        purchases_df.selectExpr(PERSON_KEY, _EXPLODE_LISTS_SQL)
        .groupBy(PERSON_KEY, "list")
        .agg(F.count("*").alias("bought"))
    )
    page_end_sql = f"least(first_place + {RANKS_PER_PAGE - 1}, bought + {offered})"
    positions_df = (
        purchase_counts_df.selectExpr(
            "*",
            f"explode(sequence(1L, bought + {offered}, {RANKS_PER_PAGE})) AS first_place",
        )
        .repartition(PERSON_KEY, "first_place")
        .selectExpr("*", f"explode(sequence(first_place, {page_end_sql})) AS position")
    )
    return (
        _score_candidates(positions_df, bestsellers_df)
        .selectExpr(PERSON_KEY, "product_id", "score", "false AS owned")
        .union(purchases_df.selectExpr(PERSON_KEY, "product_id", "0D", "true"))
        .groupBy(PERSON_KEY, "product_id")
        .agg(*alias_columns(score=F.max("score"), owned=F.bool_or("owned")))
        .filter("NOT owned")
    )


def recommend_products(
    star: Star,
    cutoff_date: date = HISTORY_CUTOFF_DATE,
    offered: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """For each customer who ordered before ``cutoff_date``, return the top-scoring products not yet bought by then."""
    sales_df = star.sales(PERSON_KEY, "product_id", "order_date").filter(
        F.col("order_date") < cutoff_date
    )
    purchases_df = star.with_category(
        sales_df.select(PERSON_KEY, "product_id").dropna().distinct()
    )
    history = materialize(
        purchases_df.selectExpr(
            PERSON_KEY, "product_id", "xxhash64(category) | 1 AS category_list"
        )
    )
    bestsellers_df, resellers_df = run_concurrently(
        sales_df.sparkSession,
        [
            lambda: _rank_bestsellers(history),
            lambda: materialize(
                history.rows.groupBy(PERSON_KEY)
                .count()
                .filter(f"count > {ORDINARY_PURCHASES}")
            ).rows,
        ],
    )

    def select_top_candidates(candidates_df: DataFrame) -> DataFrame:
        ranked_df = top_ranked(
            candidates_df,
            [PERSON_KEY],
            [F.desc("score"), "product_id"],
            offered,
            "position",
        )
        return ranked_df.select(PERSON_KEY, "position", "product_id", "score")

    regular_candidates_df = _get_regular_candidates(
        lookup(history.rows, resellers_df, PERSON_KEY, "left_anti"),
        bestsellers_df,
        offered,
    )
    reseller_candidates_df = _get_reseller_candidates(
        lookup(history.rows, resellers_df, PERSON_KEY, "left_semi"),
        bestsellers_df,
        offered,
    )
    return select_top_candidates(regular_candidates_df).union(
        select_top_candidates(reseller_candidates_df)
    )
