"""Tests for repeated span removal against a brute-force reference that stores every window in a set."""

import re
from hashlib import sha256
from os.path import commonprefix
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jobs, repeated_spans
from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.burrows_wheeler import BwtShards, transform
from starloom.llm.corpus import checkpointed
from starloom.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    read_texts,
)


def reference_span_removal(texts, window):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            retained_bytes,
        )
    return results


def run_span_removal(docs, window=100):
    rows_by_id = collect_by_doc_id(remove_repeated_spans(docs, window))
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in rows_by_id.items()
    }


def transform_strings(strings):
    return transform(
        np.frombuffer("".join(strings).encode(), np.uint8),
        lengths_to_offsets(list(map(len, strings))),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=12), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    st.data(),
)
def test_shard_merge_returns_suffix_order_and_lcp_array(collections, data):
    strings = sum(collections, [])
    depth = data.draw(st.integers(1, 13))
    shards = BwtShards([transform_strings(collection) for collection in collections])
    suffixes = [
        text[start : start + depth]
        for text in strings
        for start in range(len(text) + 1)
    ]
    interleave, lcp = shards.merge(depth)
    positions = shards.positions(
        lengths_to_offsets([len(text) + 1 for text in strings])[1:] - 1
    )[interleave]
    merged = [suffixes[position] for position in positions]
    assert sorted(positions) == list(range(len(suffixes))) and merged == sorted(
        suffixes
    )
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(["", *merged], merged)
    ]
    assert np.array_equal(
        shards.symbols[shards.merge(14)[0]], transform_strings(strings)
    )


@pytest.mark.parametrize("window", [3, 20, 100])
def test_matches_reference_with_skewed_anchors_and_many_chunks(
    spread, monkeypatch, window
):
    monkeypatch.setattr(repeated_spans, "PIECE_WINDOWS", 257)
    monkeypatch.setattr(repeated_spans, "ANCHOR_BYTES", 6 * window)
    rng = Random(window)
    base_text = generate_text(rng, 150)
    shared_line = generate_text(rng, 14)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(30)]
    texts += [
        f"{generate_text(rng, 20)} {shared_line} {generate_text(rng, 20)}"
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("aaaaaaaaaaab", k=600)) for _ in range(5)] + [
        "é" * 400,
        "xyz" * 90,
        "😀" * 26,
    ]
    texts = dict(zip(rng.sample(range(-200, 200), len(texts)), texts))
    assert run_span_removal(
        documents(spread, texts.items()), window
    ) == reference_span_removal(texts, window)


def test_duplicated_corpus_is_processed_in_passes_smaller_than_input(
    spark, monkeypatch
):
    monkeypatch.setattr(repeated_spans, "PASS_BYTES", 1)
    monkeypatch.setattr(repeated_spans, "MAX_PASSES", 3)
    monkeypatch.setattr(repeated_spans, "ANCHOR_BYTES", 600)
    rng, checkpoint_sizes = Random(5), []

    def checkpoint_spy(df, **metrics):
        table = checkpointed(df, **metrics)
        if "anchor" in df.columns:
            checkpoint_sizes.append(
                sum(len(row.content or b"") for row in table.rows.collect())
            )
        return table

    monkeypatch.setattr(repeated_spans, "checkpointed", checkpoint_spy)
    shared_line = generate_text(rng, 16)
    texts = dict(
        enumerate(
            [
                f"{generate_text(rng, 300)} {shared_line} {generate_text(rng, 300)}"
                for _ in range(20)
            ]
            * 2
        )
    )
    assert run_span_removal(documents(spark, texts.items())) == reference_span_removal(
        texts, 100
    )
    assert 0 < max(checkpoint_sizes) < sum(map(len, texts.values()))


def test_no_text_is_left_in_checkpoint_dir(spark):
    rng = Random(6)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    texts = dict(enumerate([generate_text(rng, 1000) for _ in range(20)] * 2))
    existing_dirs = set(checkpoint_dir.iterdir())
    result_df = remove_repeated_spans(documents(spark, texts.items()))
    remaining_bytes = sum(
        file.stat().st_size
        for table_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in table_dir.rglob("*.parquet")
    )
    assert 0 < remaining_bytes < sum(map(len, texts.values())) / 20
    assert {
        doc_id: row.text for doc_id, row in collect_by_doc_id(result_df).items()
    } == texts | dict.fromkeys(range(20, 40), "")


def test_edge_case_rows(spark):
    rng = Random(4)
    long_text = generate_text(rng, 40_000)
    window_text = "0123456789" * 9 + "abcdefghij"
    texts = {
        1: None,
        2: "",
        3: window_text[:99],
        4: window_text,
        5: window_text,
        6: window_text[:50],
        7: window_text[50:],
        8: "a" * 150_000,
    }
    texts |= {9: long_text + long_text[1000:200_000], 2**62: long_text[-300:]}
    assert run_span_removal(
        documents(spark, [*texts.items(), (4, window_text), (None, window_text)])
    ) == reference_span_removal(texts, 100)
    assert run_span_removal(documents(spark, [])) == {}


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, [(1, "abcé"), (2, "abcè!")]), window=4)
    )
    assert (bytes(actual[2].kept), actual[2].text) == (b"\xa8!", "�!")


def test_job_counts_and_digests_match_reference(spark, sample):
    expected = {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in reference_span_removal(
            read_texts(sample), 100
        ).items()
    }
    assert {
        doc_id: row[1:]
        for doc_id, row in collect_by_doc_id(
            jobs.repeated_passages(spark, sample)
        ).items()
    } == expected
