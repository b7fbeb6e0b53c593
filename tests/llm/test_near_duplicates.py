"""Tests for near-duplicate clustering, validated against exact all-pairs similarity."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jobs, near_duplicates
from starloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from starloom.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_similarity_upper_bounds,
    compute_sketches,
    counts_to_weights,
)
from starloom.llm.words import WORD_PATTERN
from tests.effort import collect_stage_metrics
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    read_texts,
    words,
)


def weighted(text):
    tokens = re.findall(WORD_PATTERN, (text or "").lower())
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return {shingle: 1 + log(count) for shingle, count in counts.items()}


def reference_similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pair_counts.items())
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def reference_clusters(texts):
    shingles = {doc_id: weighted(text) for doc_id, text in sorted(texts.items())}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        x, y = shingles[a], shingles[b]
        if clusters[a] != clusters[b] and round(reference_similarity(x, y), 9) >= 0.8:
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def collect_clusters(df):
    rows_by_id = collect_by_doc_id(df)
    assert all(
        row.kept == (row.class_id == doc_id) for doc_id, row in rows_by_id.items()
    )
    return {doc_id: row.class_id for doc_id, row in rows_by_id.items()}


@pytest.mark.parametrize("seed", range(8))
def test_sketches_approximate_exact_weighted_similarity(seed):
    rng = Random(seed)
    repeated_phrase = generate_text(rng, 8) + " "
    body = generate_text(rng, 10 * seed + 5)
    texts = [
        repeated_phrase * rng.randint(1, 40) + body,
        repeated_phrase * 2 + apply_random_edits(rng, body, seed),
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    keys = np.split(bags.keys, bags.bounds[1:-1])
    weights = np.split(counts_to_weights(bags.counts), bags.bounds[1:-1])
    exact_similarity = probability_jaccard(keys[0], weights[0], keys[1], weights[1])
    assert exact_similarity == pytest.approx(
        reference_similarity(*map(weighted, texts))
    )
    sketches = compute_sketches(bags, 16_384)
    assert np.mean(sketches[0] == sketches[1]) == pytest.approx(
        exact_similarity, abs=0.015
    )
    assert np.array_equal(
        sketches[1],
        compute_sketches(build_shingle_bags(pa.array(texts[1:]), 5), 16_384)[0],
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from("aaaabbcde"), max_size=40).map(" ".join),
        min_size=2,
        max_size=5,
    )
)
def test_similarity_never_exceeds_upper_bound(texts):
    bags = build_shingle_bags(pa.array(texts), 1)
    first, *others = zip(
        np.split(bags.keys, bags.bounds[1:-1]),
        np.split(counts_to_weights(bags.counts), bags.bounds[1:-1]),
    )
    exact_similarities = np.array(
        [probability_jaccard(*first, *other) for other in others]
    )
    assert np.all(
        exact_similarities
        <= compute_similarity_upper_bounds(bags, 0, np.arange(1, len(texts))) + 1e-12
    )


def test_shuffle_scales_linearly_with_cluster_size(spark):
    def count_shuffled_records(n_docs: int) -> int:
        rng = Random(20)
        base_text = generate_text(rng, 150)
        templates = [base_text, " ".join(base_text.split()[:105] + words(rng, 45))]
        docs_df = documents(
            spark,
            (
                (n, f"{apply_random_edits(rng, templates[n % 2], 1)} {n}")
                for n in range(n_docs)
            ),
        )
        clusters = {}
        metrics = collect_stage_metrics(
            spark,
            lambda: clusters.update(
                collect_clusters(find_near_duplicate_classes(docs_df))
            ),
        )
        assert clusters == {n: n % 2 for n in range(n_docs)}
        return metrics.shuffled

    assert count_shuffled_records(8000) < 2.3 * count_shuffled_records(4000)


def test_shuffle_scales_linearly_for_documents_sharing_boilerplate(spread, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_DOCUMENTS", 4)

    def count_shuffled_records(n_docs: int) -> int:
        rng = Random(21)
        boilerplate = generate_text(rng, 75)
        bodies = [generate_text(rng, 25) for _ in range(n_docs // 2)]
        docs_df = documents(
            spread, ((n, f"{boilerplate} {bodies[n // 2]} {n}") for n in range(n_docs))
        )
        clusters = {}
        metrics = collect_stage_metrics(
            spread,
            lambda: clusters.update(
                collect_clusters(find_near_duplicate_classes(docs_df))
            ),
        )
        assert clusters == {n: n - n % 2 for n in range(n_docs)}
        return metrics.shuffled

    assert count_shuffled_records(4000) < 2.1 * count_shuffled_records(2000)


def test_packed_bands_match_iff_all_registers_are_equal():
    rng = Random(23)
    boilerplate = generate_text(rng, 75)
    registers = compute_sketches(
        build_shingle_bags(
            pa.array([f"{boilerplate} {generate_text(rng, 25)}" for _ in range(2000)]),
            5,
        ),
        384,
    )
    unpacked = list(map(bytes, registers.reshape(-1, 8)))
    packed = near_duplicates._pack_registers(registers).tolist()
    assert (
        len(set(unpacked))
        == len(set(packed))
        == len(set(zip(unpacked, packed)))
        < len(unpacked)
    )


def test_bucket_slicing_preserves_clusters(spread, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_DOCUMENTS", 8)
    rng = Random(6)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 100)
    sliding_window_tokens = words(rng, 400)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]] + [texts[0]] * 80
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 30))}" for _ in range(50)
    ]
    texts += [
        " ".join(sliding_window_tokens[i : i + 100]) for i in range(0, 300, 8)
    ] + [generate_text(rng, 60) for _ in range(30)]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = reference_clusters(texts)
    assert (
        collect_clusters(find_near_duplicate_classes(documents(spread, texts.items())))
        == expected
    )
    assert 60 < len(set(expected.values())) < 200


def test_oversized_buckets_retain_pairs_at_similarity_threshold(spread, monkeypatch):
    # Disable hub comparisons so that every edge must be found through the oversized buckets.
    original_hub_requests = near_duplicates._hub_requests
    monkeypatch.setattr(
        near_duplicates,
        "_hub_requests",
        lambda candidates_df: original_hub_requests(candidates_df).limit(0),
    )
    monkeypatch.setattr(near_duplicates, "SLICE_DOCUMENTS", 1)
    rng = Random(22)
    boilerplate = generate_text(rng, 84)
    suffixes = {n: [f"own{n}-{i}" for i in range(19 + n % 4)] for n in range(1, 41)}
    texts = {0: boilerplate} | {
        n: " ".join([boilerplate, *suffix]) for n, suffix in suffixes.items()
    }
    expected = {n: 0 if n % 4 < 2 else n for n in texts}
    assert (
        collect_clusters(find_near_duplicate_classes(documents(spread, texts.items())))
        == reference_clusters(texts)
        == expected
    )


def test_handles_edge_case_rows(spark):
    rng = Random(7)
    long_text = generate_text(rng, 150_000)
    prefix = generate_text(rng, 2000)
    rows = [
        (1, None, None, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A  b"),
        (6, "a b c"),
        (6, "a b c"),
    ]
    rows += [
        (7, long_text),
        (8, apply_random_edits(rng, long_text, 99)),
        (9, prefix + generate_text(rng, 2000)),
        (10, prefix),
        (None, long_text),
    ]
    docs_df = documents(spark, rows)
    assert collect_clusters(find_near_duplicate_classes(docs_df)) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        6: 6,
        7: 7,
        8: 7,
        9: 9,
        10: 10,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        collect_by_doc_id(deduplicated_df)
    ) == [1, 4, 6, 7, 9, 10]
    assert find_near_duplicate_classes(documents(spark, [])).count() == 0


def test_job_matches_all_pairs_reference_clusters(spark, sample):
    assert collect_clusters(jobs.near_duplicates(spark, sample)) == reference_clusters(
        read_texts(sample)
    )
