"""Exact co-occurrence counts for items that share at least two baskets, for baskets of any size.

Pair generation is quadratic in basket size, so it is limited to baskets up to a small fixed size, which keeps
the cost per row constant. Large baskets are handled without enumerating item pairs:

* Items that occur in exactly the same large baskets form an equivalence *class*, which stores the list of those
  baskets. A million items shared by two huge baskets collapse into one class.
* A basket's classes are partitioned into blocks. A task multiplies the incidence matrices of two blocks and emits
  only each class's partner count and top partners. A pair of classes is counted in the smallest basket that they
  share, so a class's largest basket needs no comparisons.
* To preserve connectivity, it is enough to link each class to the minimum class in the same two baskets.

The few frequent items (flagged ``staple``) that occur in too many large baskets to store as a list are paired
directly with the items in those baskets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.picks import top_ranked
from starloom.sources.scratch import materialize, create_empty_df

SMALL_BASKET_ROWS = 200
LISTED_BASKETS = 1000
BLOCK_CLASSES = 2000

_MATRIX_COLUMNS = 1024
_MEMBER_SCHEMA = "item string, baskets array<bigint>, class string, size bigint"

_Batches = Iterator[pa.RecordBatch]


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Return one row per basket and item pair with ``item <= partner``, including self-pairs."""
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    exploded = baskets.selectExpr("items", "posexplode(items) AS (place, item)")
    return exploded.selectExpr(
        "item", "explode(slice(items, place + 1, size(items))) AS partner"
    )


def _frequent_item_pairs(large_basket_items: DataFrame) -> DataFrame:
    """Like ``_small_basket_pairs``, but for pairs in large baskets that include a frequent item."""
    frequent_items = large_basket_items.filter("staple").selectExpr(
        "number", "item AS other"
    )
    pairs = lookup(large_basket_items, frequent_items, "number", "inner").filter(
        "NOT staple OR item <= other"
    )
    return pairs.selectExpr("least(item, other)", "greatest(item, other)")


def _group_equivalent_items(large_basket_items: DataFrame) -> DataFrame:
    """Return each item's ``baskets`` (smallest first), ``class`` (the minimum equivalent item) and class ``size``."""
    basket_lists = large_basket_items.groupBy("item").agg(
        F.expr("sort_array(collect_list(struct(count, number))).number AS baskets")
    )
    classes = basket_lists.groupBy("baskets").agg(
        F.min("item").alias("class"), F.count("*").alias("size")
    )
    return lookup(basket_lists, classes, "baskets")


def _make_block_comparer(top_k: int) -> Callable[[_Batches], _Batches]:
    """Build the block comparison function as a closure, so that executors do not need this package installed."""

    def flatten_baskets(
        block: pa.StructArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return basket ids, class indices, and whether each is before (-1), at (0) or after (1) the block's basket."""
        basket_lists = block.field("baskets")
        lengths = basket_lists.value_lengths().to_numpy()
        class_indices = np.repeat(np.arange(len(block)), lengths)
        current_positions = (
            np.cumsum(lengths) - lengths + block.field("place").to_numpy()
        )
        return (
            basket_lists.flatten().to_numpy(),
            class_indices,
            np.sign(np.arange(len(class_indices)) - current_positions[class_indices]),
        )

    def count_shared_baskets(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        """Count shared baskets per class pair. The result is negative if they share a smaller basket than this one."""
        (a, a_classes, a_signs), (b, b_classes, _) = flatten_baskets(
            left
        ), flatten_baskets(right)
        weights = np.where(a_signs < 0, -2 * LISTED_BASKETS, 1)
        shared_counts = np.zeros((len(left), len(right)), np.float32)
        common_baskets = np.intersect1d(a, b)
        for columns in np.array_split(
            common_baskets, len(common_baskets) // _MATRIX_COLUMNS + 1
        ):
            x = np.zeros((len(left), len(columns)), np.float32)
            y = np.zeros((len(right), len(columns)), np.float32)
            a_mask = np.isin(a, columns)
            b_mask = np.isin(b, columns)
            x[a_classes[a_mask], np.searchsorted(columns, a[a_mask])] = weights[a_mask]
            y[b_classes[b_mask], np.searchsorted(columns, b[b_mask])] = 1
            shared_counts += x @ y.T
        return shared_counts.astype(np.int32)

    def compare_blocks(batches: _Batches) -> _Batches:
        for left, right in (
            (a.values, b.values) for batch in batches for a, b in zip(*batch.columns)
        ):
            shared_counts = count_shared_baskets(left, right)
            # Blocks are sorted by class, so the column index breaks ties by class id.
            sort_keys = np.arange(len(right)) - np.maximum(shared_counts, 0) * len(
                right
            )
            top_indices = np.argpartition(
                sort_keys, min(top_k, len(right)) - 1, axis=1
            )[:, :top_k]
            candidates = pa.StructArray.from_arrays(
                [
                    right.field("class").take(top_indices.ravel()),
                    np.take_along_axis(shared_counts, top_indices, axis=1).ravel(),
                ],
                ["partner_class", "shared"],
            )
            candidate_lists = pa.ListArray.from_arrays(
                np.arange(len(left) + 1, dtype=np.int32) * top_indices.shape[1],
                candidates,
            )
            linked_counts = (shared_counts >= 2) @ right.field("size").to_numpy()
            yield pa.record_batch(
                [left.field("class"), linked_counts, candidate_lists],
                ["class", "reach", "best"],
            ).filter(linked_counts > 0)

    return compare_blocks


class BasketLinks:
    """Co-occurrence graph of the string ids in column ``item``, linking items that share at least two baskets."""

    def __init__(
        self,
        rows: DataFrame,
        basket: str,
        item: str,
        small_basket_rows: int = SMALL_BASKET_ROWS,
    ) -> None:
        basket_items = rows.select(*alias_columns(basket=basket, item=item)).dropna()
        basket_sizes = (
            basket_items.groupBy("basket")
            .count()
            .withColumn("number", F.monotonically_increasing_id())
        )
        large_baskets = materialize(
            basket_sizes, keep=F.col("count") > small_basket_rows, most=F.max("count")
        )
        self.basket_count = large_baskets.row_count
        members = create_empty_df(rows.sparkSession, _MEMBER_SCHEMA)
        pairs = _small_basket_pairs(basket_items)
        if (large_baskets.metrics["most"] or 0) > small_basket_rows:
            large_basket_items = (
                lookup(basket_items, large_baskets.rows, "basket", "inner")
                .drop("basket")
                .distinct()
            )
            frequent_flags = large_basket_items.groupBy("item").agg(
                (F.count("*") > LISTED_BASKETS).alias("staple")
            )
            flagged_items = materialize(
                lookup(large_basket_items, frequent_flags, "item"),
                staples=F.count_if("staple"),
            )
            members = materialize(
                _group_equivalent_items(flagged_items.rows.filter("NOT staple"))
            ).rows
            pairs = _small_basket_pairs(
                lookup(basket_items, large_baskets.rows, "basket", "left_anti")
            )
            if flagged_items.metrics["staples"]:
                pairs = pairs.union(_frequent_item_pairs(flagged_items.rows))
        basket_lists = members.select("item", "baskets")
        pair_counts = pairs.groupBy("item", "partner").count()
        pair_counts = lookup(
            lookup(pair_counts, basket_lists, "item"),
            basket_lists.toDF("partner", "theirs"),
            "partner",
        ).selectExpr(
            "item",
            "partner",
            "nvl(array_size(array_intersect(baskets, theirs)), 0) AS shared",
            "count + shared AS together",
        )
        self._pairs = materialize(pair_counts.filter("together >= 2")).rows
        self._members = members.filter("size(baskets) >= 2")
        self._holdings = self._members.filter("item = class").selectExpr(
            "*", "posexplode(baskets) AS (place, basket)"
        )

    def _compared(self, top_k: int) -> DataFrame:
        """Return partial results per class: items linked via large baskets (``reach``) and top classes (``best``)."""
        class_baskets = self._holdings.filter("place + 1 < size(baskets)")
        block_counts = class_baskets.groupBy("basket").agg(
            F.ceil(F.count("*") / BLOCK_CLASSES).alias("blocks")
        )
        blocks = materialize(
            lookup(class_baskets, block_counts, "basket")
            .groupBy(
                "basket", "blocks", F.expr("pmod(xxhash64(class), blocks) AS block")
            )
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(class, size, place, baskets))) AS classes"
                )
            )
        ).rows
        # All of a block's comparisons happen in one task, so their results are combined before the next shuffle.
        replicated_blocks = blocks.selectExpr(
            "basket", "explode(sequence(0L, blocks - 1)) AS block", "classes AS others"
        )
        block_pairs = blocks.join(
            replicated_blocks.hint("shuffle_merge"), ["basket", "block"]
        ).select("classes", "others")
        schema = "class string, reach bigint, best array<struct<partner_class: string, shared: int>>"
        return block_pairs.mapInArrow(_make_block_comparer(top_k), schema)

    def _item_links(self) -> DataFrame:
        """Return the links between explicitly paired items, in both directions."""
        non_self_pairs = self._pairs.filter("item <> partner")
        return non_self_pairs.selectExpr(
            "stack(2, item, partner, partner, item) AS (item, partner)",
            "together",
            "shared",
        )

    def item_counts(self) -> DataFrame:
        """Return the number of ``baskets`` for each ``item`` that occurs in at least two."""
        self_pair_counts = self._pairs.filter("item = partner").selectExpr(
            "item", "together AS baskets"
        )
        counts = self_pair_counts.union(
            self._members.selectExpr("item", "size(baskets)")
        )
        return counts.groupBy("item").agg(F.max("baskets").alias("baskets"))

    def top_partners(self, top_k: int) -> DataFrame:
        """Return each item's top partners and their ``position``, ranked by co-occurrences (``together``), then id."""
        # Class members tie, so only the lowest ids can rank in the top k. Keep one extra to allow for the item itself.
        limit = top_k + 1
        members = self._members.select("item", "class")
        candidate_classes = (
            self._compared(limit)
            .selectExpr("class", "inline(best)")
            .filter("shared >= 2")
        )
        top_classes = top_ranked(
            candidate_classes,
            ["class"],
            [F.desc("shared"), "partner_class"],
            limit,
            "_rank",
        )
        top_members = (
            top_ranked(members, ["class"], ["item"], limit, "_rank")
            .drop("_rank")
            .toDF("partner", "partner_class")
        )
        class_partners = lookup(top_classes, top_members, "partner_class", "inner")
        top_class_partners = top_ranked(
            class_partners, ["class"], [F.desc("shared"), "partner"], limit, "_rank"
        )
        by_class = lookup(members, top_class_partners, "class", "inner").filter(
            "item <> partner"
        )
        order_by = [F.desc("together"), "partner"]
        by_item = top_ranked(self._item_links(), ["item"], order_by, top_k, "_rank")
        candidates = (
            by_item.select("item", "partner", "together")
            .union(by_class.select("item", "partner", "shared"))
            .groupBy("item", "partner")
            .agg(F.max("together").alias("together"))
        )
        return top_ranked(candidates, ["item"], order_by, top_k, "position")

    def partner_counts(self) -> DataFrame:
        """Return the number of ``partners`` for each linked ``item``."""
        linked_counts = (
            self._compared(1).groupBy("class").agg(F.sum("reach").alias("items"))
        )
        by_class = (
            lookup(self._members, linked_counts, "class")
            .filter("items > 1")
            .selectExpr("item", "items - 1 AS partners")
        )
        by_item = (
            self._item_links().filter("shared < 2").selectExpr("item", "1L AS partners")
        )
        return (
            by_class.unionByName(by_item)
            .groupBy("item")
            .agg(F.sum("partners").alias("partners"))
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of the links (``item``, ``partner``) that preserves the connected components."""
        join_keys = ["basket", "other"]
        edge_cols = ["item", "partner"]
        basket_pairs = self._holdings.selectExpr(
            "item", "basket", "explode(slice(baskets, place + 2, size(baskets))) other"
        )
        class_links = lookup(
            basket_pairs,
            basket_pairs.groupBy(*join_keys).agg(F.min("item").alias("partner")),
            join_keys,
        ).select(edge_cols)
        links = (
            self._pairs.select(edge_cols)
            .union(self._members.select("item", "class"))
            .union(class_links.distinct())
        )
        return links.filter("item <> partner")
