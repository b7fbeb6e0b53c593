"""Tests for benchmark decontamination, validated against brute-force greedy string tiling."""

import re
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import decontamination, jobs
from starloom.llm.arrays import mix64
from starloom.llm.decontamination import (
    find_benchmark_overlaps,
    detect_contamination,
    drop_contaminated,
)
from starloom.llm.tiling import greedy_tiles
from starloom.sources.scratch import create_literal_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
    words,
)


def terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        longest_match = (0, 0, 0)
        for i, j in (
            (i, j)
            for i in range(len(item))
            for j in range(len(doc))
            if item[i] == doc[j]
        ):
            length = 0
            while (
                i + length < len(item)
                and j + length < len(doc)
                and item[i + length] == doc[j + length]
            ):
                length += 1
            longest_match = max(longest_match, (i, j, length), key=lambda tile: tile[2])
        i, j, length = longest_match
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["<item>"] * length, [
            "<doc>"
        ] * length
        tiles.append(longest_match)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, list(items), "item_id bigint, text string")
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 4), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(item, doc, min_match):
    doc_hashes = mix64(np.array(doc, np.uint64))
    positions = np.flatnonzero(np.array(doc) != 4)
    actual = greedy_tiles(
        mix64(np.array(item, np.uint64)), doc_hashes[positions], positions, min_match
    )
    assert actual == reference_tiles(item, doc, min_match)


def test_finds_all_overlaps_with_shared_template_and_saturated_filter(
    spread, monkeypatch
):
    monkeypatch.setattr(decontamination, "COMMON_SEED", 3)
    monkeypatch.setattr(decontamination, "_FILTER_CELLS", (16, 16))
    rng = Random(2)
    template = words(rng, 10)
    items = [template + words(rng, rng.randint(2, 30)) for _ in range(20)]
    docs = []
    for _ in range(60):
        item, step = rng.choice(items), rng.randint(4, 14)
        chunks = [
            item[start : start + step] + words(rng, 2)
            for start in range(0, len(item), step)
            if rng.random() < 0.7
        ]
        docs.append(sum(rng.sample(chunks, len(chunks)), words(rng, 5)))
    tiles_by_pair = {
        (doc_id, item_id): reference_tiles(item, doc, 5)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: tiles
        for pair, tiles in tiles_by_pair.items()
        if 2 * sum(t[2] for t in tiles) >= len(items[pair[1]])
    }
    overlaps_df = find_benchmark_overlaps(
        documents(spread, enumerate(map(" ".join, docs))),
        benchmark(spread, enumerate(map(" ".join, items))),
    )
    assert {
        (row.doc_id, row.item_id): list(map(tuple, row.tiles))
        for row in overlaps_df.collect()
    } == expected
    assert len(expected) > 30


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    rng = Random(3)
    item = words(rng, 30)
    reordered_text = f"{' '.join(item[20:])}. {generate_text(rng, 9)} “{', '.join(item[:20]).upper()}”"
    rows = [
        (1, reordered_text),
        (1, reordered_text),
        (2, f"{generate_text(rng, 200_000)} {' '.join(item)}"),
        (3, " ".join(item[:14])),
        (4, None, None, None),
        (5, ""),
        (None, " ".join(item)),
    ]
    items_df = benchmark(
        spark,
        [
            (8, " ".join(item)),
            (7, " ".join(item)),
            (7, " ".join(item)),
            (None, None),
            (9, "the"),
        ],
    )
    actual = {
        doc_id: row[1:]
        for doc_id, row in collect_by_doc_id(
            detect_contamination(documents(spark, rows), items_df)
        ).items()
    }
    clean = (False, 0, None, 0, 0)
    assert actual == {
        1: (True, 2, 7, 1, 2),
        2: (True, 2, 7, 1, 1),
        3: clean,
        4: clean,
        5: clean,
    }
    assert sorted(
        collect_by_doc_id(drop_contaminated(documents(spark, rows), items_df))
    ) == [3, 4, 5]


def test_handles_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b c d e f")])
        ).count()
        == 0
    )
    assert (
        not detect_contamination(
            documents(spark, [(1, "a b c d e f")]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_job_flags_only_documents_containing_benchmark_items(spark, sample):
    items = [" ".join(terms(text)) for text in read_texts(sample, "benchmark").values()]
    normalized_texts = {
        doc_id: " ".join(terms(text)) for doc_id, text in read_texts(sample).items()
    }
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_texts.items()
    }
    assert {
        doc_id: row.contaminated
        for doc_id, row in collect_by_doc_id(
            jobs.benchmark_contamination(spark, sample)
        ).items()
    } == expected
    assert any(expected.values())
