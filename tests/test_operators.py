"""Test the generic operators against brute-force implementations on skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.baskets import BasketLinks
from starloom.operators.changes import scd2_changes, scd1_changes
from starloom.operators.components import connected_components
from starloom.operators.joins import BROADCAST_KEYS, lookup, prefilter_for_join
from starloom.operators.keys import (
    DuplicateKeyError,
    generate_surrogate_key,
    require_unique,
)
from starloom.operators.ordered import OrderedRows, quantile_scores
from starloom.operators.parallel import run_concurrently
from starloom.operators.picks import first_row, top_ranked_with_total, nulls_last
from starloom.operators.series import fill_gaps
from starloom.sources.scratch import create_literal_df
from tests.comparison import tuples
from tests.effort import collect_stage_metrics


@pytest.fixture(scope="module")
def skewed(spread):
    """Return 600 rows where over half share a hot key, some keys are null, and about half the values are 0."""
    choice = Random(7).choice
    rows = [
        (n, choice(["hot"] * 6 + ["a", "m", "z", None]), choice([0, n % 40]))
        for n in range(600)
    ]
    return create_literal_df(spread, rows, "id int, key string, value int")


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ordered_rows_match_window_functions(skewed, keys):
    ordered = OrderedRows(skewed, keys, ["value", "id"])
    window = Window.partitionBy(*keys)
    ordered_window = window.orderBy("value", "id")
    window_exprs = [
        agg_func("id").over(spec)
        for agg_func in (F.count, F.sum)
        for spec in (ordered_window, window)
    ]
    expected_df = skewed.select(
        "*",
        *window_exprs,
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
    )
    assert tuples(ordered.scan(sums=["id"], neighbours=["value"])) == tuples(
        expected_df
    )
    assert tuples(ordered.ranked()) == tuples(
        skewed.select("*", F.rank().over(window.orderBy("value")))
    )


def test_quantile_scores_count_strictly_lower_rows(skewed):
    values = [value for *_, value in tuples(skewed)]
    for *_, value, asc_score, desc_score in tuples(
        quantile_scores(skewed, 5, rising="value", falling=-F.col("value"))
    ):
        assert asc_score == 1 + 5 * sum(other < value for other in values) // len(
            values
        )
        assert desc_score == 1 + 5 * sum(other > value for other in values) // len(
            values
        )


def test_top_ranked_includes_ties_and_group_total(skewed):
    window = Window.partitionBy("key")
    rank = F.rank().over(window.orderBy(F.desc("value")))
    expected_df = skewed.select("*", rank.alias("rank"), F.sum("value").over(window))
    assert tuples(top_ranked_with_total(skewed, ["key"], "value", "id", 3)) == tuples(
        expected_df.filter("rank <= 3")
    )


def test_first_row_sorts_null_dates_last(spark):
    df = create_literal_df(
        spark,
        [("a", None, "lost"), ("a", 9, None), ("b", None, "only")],
        "key string, day int, v string",
    )
    assert tuples(first_row(df, ["key"], nulls_last("day"), ["v"])) == [
        ("a", None),
        ("b", "only"),
    ]


def test_gaps_are_zero_filled_within_bounds(spark):
    df = create_literal_df(
        spark, [("a", 2, 5), ("a", 4, 7)], "key string, step int, amount int"
    )
    assert [row[2] for row in tuples(fill_gaps(df, ["key"], "step", ["amount"]))] == [
        5,
        0,
        7,
    ]
    extended_df = fill_gaps(
        df, ["key"], "step", ["amount"], since=F.lit(1), through=F.lit(5)
    )
    assert [row[2] for row in tuples(extended_df)] == [0, 5, 0, 7, 0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_equals_standard_join_and_never_matches_null_keys(skewed, how):
    lookup_df = create_literal_df(
        skewed.sparkSession,
        [("hot", 1), ("z", 2), (None, 3), ("", 4)],
        "key string, found int",
    )
    joined_df = lookup(skewed, lookup_df, "key", how)
    assert tuples(joined_df) == tuples(
        skewed.join(lookup_df, "key", how).select(joined_df.columns)
    )


def test_prefilter_requires_known_key_count_within_broadcast_limit(skewed):
    keys_df = create_literal_df(skewed.sparkSession, [("a",), ("a",)], "key string")
    assert tuples(prefilter_for_join(skewed, keys_df, "key", 2)) == tuples(
        skewed.filter("key = 'a'")
    )
    assert prefilter_for_join(skewed, keys_df, "key", BROADCAST_KEYS + 1) is skewed
    assert prefilter_for_join(skewed, keys_df, "key", None) is skewed


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spread):
    single_partition, multi_partition = (
        tuples(
            spread.range(30_000, numPartitions=n).select(
                "id", generate_surrogate_key(["id"], 50)
            )
        )
        for n in (1, 7)
    )
    keys = {key for _, key in single_partition}
    assert (
        single_partition == multi_partition and len(keys) == 30_000 and min(keys) > 50
    )


def test_duplicate_key_error_includes_example(skewed):
    require_unique(skewed, ["id"], "things")
    with pytest.raises(DuplicateKeyError, match="things: 1 repeated.*hot"):
        require_unique(skewed.filter("key = 'hot'"), ["key"], "things")


def test_scd1_detects_change_to_null(spark):
    target_df = create_literal_df(
        spark,
        [(1, "same", None), (2, "erased", "x"), (3, "gone", "x")],
        "key int, id string, v string",
    )
    source_df = create_literal_df(
        spark, [("same", None), ("erased", None), ("new", None)], "id string, v string"
    )
    changes_df = scd1_changes(target_df, source_df, "id", "key")
    assert tuples(changes_df.select("id", "key")) == [("erased", 2), ("new", None)]


def test_scd2_closes_and_opens_versions_for_multiple_batches_in_one_pass(spark):
    schema = "id string, city string, effective_from timestamp, load_batch_id int"
    cities = enumerate(["A", "A", None, None, "A"], 1)
    stored_row, *incoming_rows = [
        ("p", city, datetime(2020, 1, batch_id, tzinfo=UTC), batch_id)
        for batch_id, city in cities
    ]
    current_df = create_literal_df(
        spark, [(*stored_row, 70, 4)], f"{schema}, key int, version int"
    )
    changes_df = scd2_changes(
        current_df,
        create_literal_df(spark, incoming_rows, schema),
        "id",
        "key",
        ["city"],
    )
    assert tuples(
        changes_df.select(
            "version",
            "key",
            "city",
            F.day("effective_to"),
            "is_current",
            "load_batch_id",
        )
    ) == [
        (4, 70, "A", 3, "N", 3),
        (5, None, None, 5, "N", 5),
        (6, None, "A", 31, "Y", 5),
    ]


@pytest.mark.parametrize(
    ("small_rows", "listed_baskets"), [(1, 1000), (2, 4), (6, 1000), (1000, 1000)]
)
def test_basket_links_match_brute_force(
    spread, monkeypatch, small_rows, listed_baskets
):
    monkeypatch.setattr("starloom.operators.baskets.LISTED_BASKETS", listed_baskets)
    monkeypatch.setattr("starloom.operators.baskets.BLOCK_CLASSES", 7)
    rng = Random(small_rows)
    sizes = [rng.choice([1, 2, 3, 4, 9]) for _ in range(70)] + [60, 60, 90]
    rows = [
        (f"b{n}", f"i{rng.choice([0, *range(120)])}")
        for n, size in enumerate(sizes)
        for _ in range(size)
    ]
    rows += [(basket, f"twin{n}") for basket in ("x", "y") for n in range(12)] + [
        ("x", None)
    ]
    baskets = defaultdict(set)
    for basket, item in rows[:-1]:
        baskets[basket].add(item)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    partners = defaultdict(list)
    for (item, partner), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= 2:
            partners[item].append((item, partner, count, len(partners[item]) + 1))

    links = BasketLinks(
        create_literal_df(spread, rows, "b string, i string"), "b", "i", small_rows
    )
    assert links.basket_count == len(baskets)
    assert tuples(links.top_partners(3)) == sorted(
        row for ranked in partners.values() for row in ranked[:3]
    )
    assert dict(tuples(links.partner_counts())) == {
        item: len(ranked) for item, ranked in partners.items()
    }
    assert reference_connected_components(
        tuples(links.spanning_links())
    ) == reference_connected_components(p for p in pair_counts if pair_counts[p] >= 2)
    item_counts = Counter(item for items in baskets.values() for item in items)
    assert dict(tuples(links.item_counts())) == {
        item: count for item, count in item_counts.items() if count >= 2
    }


def test_large_baskets_avoid_pair_explosion(spark):
    # Self-joining either basket would produce 3.6 billion rows.
    links = BasketLinks(
        spark.range(120_000).selectExpr("string(id % 2) AS b", "string(id div 2) AS i"),
        "b",
        "i",
    )
    assert tuples(links.partner_counts().groupBy("partners").count()) == [
        (59_999, 60_000)
    ]
    assert tuples(links.top_partners(1).groupBy("partner").count()) == [
        ("0", 59_999),
        ("1", 1),
    ]


def test_shuffle_scales_linearly_with_items_for_half_overlapping_baskets(spread):
    def count_shuffled_rows(num_items: int) -> int:
        df = (
            spread.range(20 * num_items)
            .filter("xxhash64(id) > 0")
            .selectExpr("string(id % 20) b", "string(id div 20) i")
        )

        def collect_links():
            links = BasketLinks(df, "b", "i")
            return [
                tuples(result_df)
                for result_df in (
                    links.top_partners(5),
                    links.partner_counts(),
                    links.spanning_links(),
                )
            ]

        return collect_stage_metrics(spread, collect_links).shuffled

    assert count_shuffled_rows(6000) < 2.5 * count_shuffled_rows(3000)


@pytest.mark.parametrize("chunk", [40, 1000])
def test_connected_components_of_chain_star_and_random_graphs(spread, chunk):
    rng = Random(3)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(150)] + [
        ("hub", f"spoke{n}") for n in range(150)
    ]
    edges += [
        (f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(120)
    ] + [("", "😀")]
    nodes_by_component = defaultdict(set)
    for node, component in tuples(
        connected_components(
            create_literal_df(spread, edges, "a string, b string"), chunk
        )
    ):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
