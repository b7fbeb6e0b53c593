"""Tests for mixing sources according to target weights."""

import re
from collections import Counter, defaultdict
from math import ceil, floor
from random import Random

import pytest

from starloom.llm import jobs
from starloom.llm.mixing import mix_sources, plan_mix
from starloom.llm.words import WORD_PATTERN
from tests.llm.corpora import collect_by_doc_id, documents, generate_text, read_texts


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        name
        for name in weights
        if remaining_budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]
    return targets | {
        name: remaining_budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_valid_mixing_plan(plan, texts):
    assert {doc_id: row.size for doc_id, row in plan.items()} == {
        doc_id: len(re.findall(WORD_PATTERN, text or ""))
        for doc_id, text in texts.items()
    }
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in compute_redistributed_targets(sizes).items():
        sampling_rate = round(target / sizes[name], 9) if sizes[name] else 0
        for row in rows_by_source[name]:
            assert (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            assert (
                floor(sampling_rate) <= row.copies <= ceil(sampling_rate)
                and row.taken == row.copies * row.size
            )
        assert abs(sum(row.taken for row in rows_by_source[name]) - target) <= max(
            row.size for row in rows_by_source[name]
        )


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 30 + ["Z", "a", "é", "～", "😀", "", None] * 3
    regular_rows = [
        (n, generate_text(rng, rng.randint(1, 80)), "en", rng.choice(sources))
        for n in range(600)
    ]
    edge_case_rows = [
        (600, None, None, "blank"),
        (601, " \n", "en", "blank"),
        (602, generate_text(rng, 50_000), "en", "hot"),
    ]
    return regular_rows + edge_case_rows + [(603, "a b\x0bc", "en", "tiny")]


def test_job_meets_source_targets(spark, sample):
    assert_valid_mixing_plan(
        collect_by_doc_id(jobs.source_mix(spark, sample)), read_texts(sample)
    )


def test_mix_with_edge_case_rows_is_independent_of_partitioning(spark, spread, rows):
    plan = collect_by_doc_id(
        plan_mix(documents(spread, [*rows, rows[0], (None, "no id")]), **jobs.MIX)
    )
    assert_valid_mixing_plan(plan, {row[0]: row[1] for row in rows})
    assert plan == collect_by_doc_id(
        plan_mix(documents(spark, reversed(rows)), **jobs.MIX)
    )


def test_mix_emits_one_row_per_planned_copy(spark, rows):
    docs_df = documents(spark, rows)
    weights = {"hot": 1, None: 5}
    plan = collect_by_doc_id(plan_mix(docs_df, weights, volume=0.5))
    mixed_df = mix_sources(docs_df, weights, volume=0.5)
    assert mixed_df.columns == [*docs_df.columns, "copy_number"]
    actual = mixed_df.select("doc_id", "copy_number", "source").collect()
    assert Counter(row[:2] for row in actual) == {
        (doc_id, n + 1): 1 for doc_id, row in plan.items() for n in range(row.copies)
    }
    assert {row.source for row in actual} == {"hot", None}
    assert plan != collect_by_doc_id(plan_mix(docs_df, weights, volume=0.5, seed=1))


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), [1]).count() == 0
    assert mix_sources(documents(spark, [(1, None)]), [1]).count() == 0
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), [1, -1])
