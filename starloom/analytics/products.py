"""Product analytics: ABC classification and market basket analysis."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.star import Star
from starloom.functions.money import to_money, money_sum, percent
from starloom.operators.baskets import BasketLinks
from starloom.operators.columns import alias_columns
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.ordered import OrderedRows
from starloom.sources.scratch import materialize, create_empty_df

TOP_N_COPURCHASES = 5
MIN_BASKETS = 5
MIN_BASKETS_PER_THOUSAND = 1

_ABC_CLASS_SQL = """CASE
    WHEN (running_revenue - revenue) * 100 < total_revenue * 80 THEN 'A'
    WHEN (running_revenue - revenue) * 100 < total_revenue * 95 THEN 'B'
    ELSE 'C'
END"""
_ITEMSET_SCHEMA = "categories string, set_size int, basket_count bigint, support double"


def revenue_classes(star: Star) -> DataFrame:
    """Rank products by descending revenue: class A covers the first 80% of revenue, B the next 15%, C the rest."""
    products = (
        star.sales("product_id", "price")
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*alias_columns(units=F.count("*"), revenue=money_sum("price")))
        .withColumn("deficit", -F.col("revenue"))
    )
    ranking = OrderedRows(products, [], ["deficit", "product_id"]).scan(
        sums=["revenue"]
    )
    return ranking.select(
        "product_id",
        "position",
        "units",
        "revenue",
        *alias_columns(
            cumulative_revenue=to_money("running_revenue"),
            cumulative_pct=percent("running_revenue", "total_revenue"),
            revenue_class=F.expr(_ABC_CLASS_SQL),
        ),
    )


def find_top_copurchases(items: DataFrame, top_n: int = TOP_N_COPURCHASES) -> DataFrame:
    """Return each product's ``top_n`` most frequently co-purchased products, with confidence and lift."""
    links = BasketLinks(items, "order_id", "product_id")
    item_counts = links.item_counts()
    top_pairs = links.top_partners(top_n).join(item_counts, "item")
    return lookup(
        top_pairs, item_counts.toDF("partner", "partner_baskets"), "partner"
    ).selectExpr(
        "item AS product_id",
        "partner AS other_product_id",
        "position",
        "together",
        "together / baskets AS confidence",
        f"together / baskets / (partner_baskets / {links.basket_count}) AS lift",
    )


def find_copurchase_components(items: DataFrame) -> DataFrame:
    """Find connected components in the graph of repeated co-purchases, each labeled by its lowest product id."""
    links = BasketLinks(items, "order_id", "product_id")
    products = connected_components(links.spanning_links()).withColumnRenamed(
        "node", "product_id"
    )
    components = products.groupBy("component").agg(
        *alias_columns(group_id=F.min("product_id"), group_size=F.count("*"))
    )
    product_degrees = products.join(
        links.partner_counts().toDF("product_id", "link_count"), "product_id"
    )
    return lookup(product_degrees, components, "component").select(
        "product_id", "group_id", "group_size", "link_count"
    )


def frequent_category_sets(star: Star) -> DataFrame:
    """Use FP-Growth to find category itemsets of any size that meet the minimum support across orders."""
    orders = (
        star.sales("order_id", "category")
        .groupBy("order_id")
        .agg(F.collect_set("category").alias("items"))
    )
    baskets = materialize(orders.select("items"))
    min_support_count = max(
        MIN_BASKETS, ceil(baskets.row_count * MIN_BASKETS_PER_THOUSAND / 1000)
    )
    if min_support_count > baskets.row_count:
        return create_empty_df(orders.sparkSession, _ITEMSET_SCHEMA)
    # FPGrowth rounds minSupport up to a whole basket count; subtract 0.5 so float error cannot raise the threshold.
    model = FPGrowth(minSupport=(min_support_count - 0.5) / baskets.row_count).fit(
        baskets.rows
    )
    return model.freqItemsets.selectExpr(
        "array_join(sort_array(items), '|') AS categories",
        "size(items) AS set_size",
        "freq AS basket_count",
        f"freq / {baskets.row_count} AS support",
    )
