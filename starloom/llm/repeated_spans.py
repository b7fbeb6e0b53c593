"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A *window* is a substring of ``window`` bytes. Its first occurrence in the corpus is *first-seen*, and all others
are removed. A single index over the whole corpus would need one shuffle per byte of depth, so equal windows are
co-located first. Each window selects an *anchor*, a substring chosen by content alone. Consecutive windows
usually share an anchor, and such a run of windows is a *segment*.

1. Count the anchors. Windows with a unique anchor are first-seen, which filters out most of the text.
2. Extract the remaining segments and deduplicate them to their first occurrence, combining before the shuffle.
   Skewed anchors, which have too many distinct segments, are split again using longer anchors.
3. Hash-partition the anchors into groups of bounded size, and each group into shards. Build each shard's BWT.
4. Merge each group's BWTs. Rows with a common prefix of a full window form an interval of duplicates, in which
   only the earliest is first-seen.

Hashes only determine how windows are partitioned. Equality is checked on the bytes, so the result is exact.

Only one step's shuffle files are on disk at a time, along with the tables still to be read. Segments overlap and
are several times the size of their text, so step 2 processes anchors in multiple passes on highly duplicated corpora.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import copy_context
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    Batches,
    to_binary_array,
    lengths_to_offsets,
    changes,
    hash_spans,
    read_uint64_windows,
    get_bytes_and_offsets,
    slice_batches,
    expand_group_indices,
)
from starloom.llm.burrows_wheeler import BwtShards, transform
from starloom.llm.corpus import (
    checkpointed,
    select_id_and_text,
    deduplicate_by_doc_id,
    compute_task_count,
)
from starloom.operators.joins import lookup
from starloom.sources.scratch import Materialized, scratch_scope

WINDOW = 100

# Long texts are processed in overlapping chunks of this many windows.
PIECE_WINDOWS = 1 << 16
# The average size of a merge group, and the maximum that a single anchor may contribute to it.
GROUP_BYTES = 200_000
ANCHOR_BYTES = 50_000
SHARDS_PER_GROUP = 4
GROUPS_PER_TASK = 8
# Each pass shuffles segments totalling about half the corpus size or this many bytes, whichever is larger.
PASS_BYTES = 1 << 28
# Every pass rescans all regions, so beyond this limit passes grow in size instead of number.
MAX_PASSES = 16

# Windows are located by their document, the ``origin`` offset of a region within it, and a ``run`` that bit-packs
# the first window's offset from that origin with the window count.
_SEGMENT_KEY = ["doc_id", "origin"]
_LOCATION_KEY = [*_SEGMENT_KEY, "run"]
_LOCATION_SCHEMA = "doc_id bigint, origin bigint, run bigint"
_RUN_BITS = 16
_RUN_MASK = (1 << _RUN_BITS) - 1


def _materialize_result(
    build_df: Callable[[], DataFrame], **metrics: Column
) -> Materialized:
    """Checkpoint the result of ``build_df`` in the caller's scratch scope and drop its intermediate tables."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(checkpointed, build_df(), **metrics)


def _anchor_starts(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the start offset of each window's anchor, using mod-sampling (Groot Koerkamp and Pibiri, 2024)."""
    probe_size = min(8, anchor)
    n_candidates = window - anchor + 1
    n_probes = (window - probe_size + 1) // n_candidates * n_candidates
    positions = np.arange(len(data), dtype=np.uint32)
    rolling_min = (
        (read_uint64_windows(data) & LOW_BYTE_MASKS[probe_size]) * GOLDEN_GAMMA
        & np.uint64(0xFFFFFFFF << 32)
    ) | positions
    width = 1
    while width < n_probes:
        step = min(width, n_probes - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    min_positions = rolling_min[: len(data) - window + 1].astype(np.uint32)
    return (
        min_positions
        - (min_positions - positions[: len(min_positions)])
        // n_candidates
        * n_candidates
    )


def _split_into_segments(
    regions: DataFrame,
    window: int,
    anchor: int,
    with_content: bool,
    turn: int = 0,
    passes: int = 1,
) -> DataFrame:
    """Split regions, given as a location and its ``content``, into runs of windows that share an anchor.

    Anchors are hash-partitioned across ``passes`` passes, and only those assigned to pass ``turn`` are returned.
    """

    def split_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "content", size=1 << 17):
            data, offsets = get_bytes_and_offsets(batch["content"])
            anchor_starts = _anchor_starts(data, window, anchor)
            is_run_start = changes(anchor_starts)
            is_run_start[offsets[:-1]] = True
            starts = np.flatnonzero(is_run_start)
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            counts = (
                np.minimum(
                    np.append(starts[1:], len(data)), offsets[row_idx + 1] - window + 1
                )
                - starts
            )
            in_bounds = counts > 0
            starts = starts[in_bounds]
            row_idx = row_idx[in_bounds]
            counts = counts[in_bounds]
            hashes = hash_spans(
                data, anchor_starts[starts], np.full(len(starts), anchor)
            ).view(np.int64)
            in_pass = hashes % passes == turn
            starts = starts[in_pass]
            row_idx = row_idx[in_pass]
            counts = counts[in_pass]
            run_offsets = (
                (batch["run"].to_numpy()[row_idx] >> _RUN_BITS)
                + starts
                - offsets[row_idx]
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "origin": batch["origin"].take(row_idx),
                "run": run_offsets << _RUN_BITS | counts,
                "anchor": hashes[in_pass],
            }
            if with_content:
                lengths = counts + window - 1
                max_length = 2 * window - anchor
                segment_data = np.lib.stride_tricks.sliding_window_view(
                    np.pad(data, (0, max_length)), max_length
                )[starts]
                columns["content"] = to_binary_array(
                    segment_data[np.arange(max_length) < lengths[:, None]],
                    lengths_to_offsets(lengths),
                )
            yield pa.record_batch(columns)

    schema = f"{_LOCATION_SCHEMA}, anchor bigint" + (
        ", content binary" if with_content else ""
    )
    return regions.select(*_LOCATION_KEY, "content").mapInArrow(split_batches, schema)


def _find_uncovered_ranges(runs: DataFrame) -> DataFrame:
    """Return the ``covered`` window count and the ``gaps`` for each region that has runs.

    The last gap extends to the full chunk size, ``PIECE_WINDOWS``.
    """
    # A region's runs are spread across all tasks, so partial aggregation before the shuffle would gain nothing.
    by_region = runs.repartition(*_SEGMENT_KEY).groupBy(*_SEGMENT_KEY)
    region_runs = by_region.agg(
        F.expr("sort_array(collect_list(run)) AS runs"),
        F.expr(f"sum(run & {_RUN_MASK}) AS covered"),
    )
    gap_starts = f"concat(array(0L), transform(runs, run -> shiftright(run, {_RUN_BITS}) + (run & {_RUN_MASK})))"
    gap_stops = f"concat(transform(runs, run -> shiftright(run, {_RUN_BITS})), array({PIECE_WINDOWS}L))"
    return region_runs.withColumns(
        {"first": F.expr(gap_starts), "stop": F.expr(gap_stops)}
    ).selectExpr(
        *_SEGMENT_KEY,
        "covered",
        "filter(arrays_zip(first, stop), gap -> gap.first < gap.stop) AS gaps",
    )


def _uncovered_regions(regions: DataFrame, gaps: DataFrame) -> DataFrame:
    """Explode regions into one row per window range ``[first, stop)`` that no run covers."""
    ranges = regions.join(gaps, _SEGMENT_KEY, "left").selectExpr(
        *regions.columns,
        "inline(nvl(gaps, array(struct(0L AS first, windows AS stop))))",
    )
    return ranges.withColumn("stop", F.least("stop", "windows")).filter("first < stop")


def _find_candidate_regions(
    texts: DataFrame, window: int, anchor: int
) -> tuple[Materialized, int]:
    """Return the regions of ``windows`` whose anchors occur more than once, and the corpus's total window count."""
    chunks = (
        texts.filter(F.length("content") >= window)
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(content) - {window}, {PIECE_WINDOWS})) AS origin",
        )
        .withColumn(
            "content",
            F.expr(
                f"substring(content, int(origin) + 1, {PIECE_WINDOWS + window - 1})"
            ),
        )
        .selectExpr("*", f"length(content) - {window - 1}L AS windows", "0L AS run")
    )
    by_anchor = _split_into_segments(
        chunks, window, anchor, with_content=False
    ).groupBy("anchor")
    unique_runs = by_anchor.agg(
        F.count("*").alias("count"),
        *(F.max(name).alias(name) for name in _LOCATION_KEY),
    ).filter("count = 1")
    # Checkpoint the gaps, which are far fewer than the runs, so the runs' shuffle files are freed before the text shuffle.
    gaps = checkpointed(
        _find_uncovered_ranges(unique_runs.select(*_LOCATION_KEY)),
        covered=F.expr("nvl(sum(covered), 0)"),
    )
    regions = _uncovered_regions(chunks, gaps.rows).selectExpr(
        "doc_id",
        "origin + first AS origin",
        "0L AS run",
        "stop - first AS windows",
        f"substring(content, int(first) + 1, int(stop - first) + {window - 1}) AS content",
    )
    candidates = checkpointed(regions, windows=F.expr("nvl(sum(windows), 0)"))
    return candidates, gaps.metrics["covered"] + candidates.metrics["windows"]


def _first_occurrences(
    regions: DataFrame, window: int, anchor: int, turn: int, passes: int
) -> DataFrame:
    """Return the first occurrence of each segment in one pass, flagging skewed anchors as ``crowded``.

    A segment that is the only one for its anchor needs no comparison, so its content is set to null.
    """
    segments = _split_into_segments(
        regions, window, anchor, with_content=True, turn=turn, passes=passes
    )
    first_locations = segments.groupBy("anchor", "content").agg(
        F.min(F.struct(*_LOCATION_KEY)).alias("place")
    )
    distinct_segments = checkpointed(
        first_locations.select("place.*", "anchor", "content")
    ).rows
    is_skewed = (F.sum(F.length("content")) > ANCHOR_BYTES) & F.lit(anchor < window)
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("count"), is_skewed.alias("crowded")
    )
    return lookup(
        distinct_segments, anchor_stats.filter("count > 1"), "anchor"
    ).selectExpr(
        *_LOCATION_KEY,
        "anchor",
        "if(count > 1, content, NULL) AS content",
        "crowded IS TRUE AS crowded",
    )


def _deduplicate_segments(
    candidates: Materialized, window: int, anchor_lengths: list[int], pass_bytes: int
) -> Iterator[tuple[DataFrame, int]]:
    """For each anchor length, yield the first occurrence of each segment and their total content size in bytes."""
    regions, n_windows = candidates.rows, candidates.metrics["windows"]
    content_bytes = F.expr("nvl(sum(if(crowded, 0, length(content))), 0)")
    skewed_windows = F.expr(f"nvl(sum(if(crowded, run & {_RUN_MASK}, 0)), 0)")
    for anchor in anchor_lengths:
        segment_bytes = n_windows * (2 * window - anchor) // (window - anchor + 1)
        passes = min(segment_bytes // pass_bytes + 1, MAX_PASSES)
        pass_results = [
            _materialize_result(
                partial(_first_occurrences, regions, window, anchor, pass_idx, passes),
                size=content_bytes,
                again=skewed_windows,
            )
            for pass_idx in range(passes)
        ]
        segments = reduce(DataFrame.union, (result.rows for result in pass_results))
        yield segments.filter("NOT crowded"), sum(
            result.metrics["size"] for result in pass_results
        )
        regions, n_windows = segments.filter("crowded"), sum(
            result.metrics["again"] for result in pass_results
        )
        if not n_windows:
            return


def _build_shard_bwt(segments: pa.Table) -> pa.Table:
    symbols = transform(*get_bytes_and_offsets(segments["content"].combine_chunks()))
    locations = pa.ListArray.from_arrays(
        [0, len(segments)],
        segments.select(_LOCATION_KEY).to_struct_array().combine_chunks(),
    )
    return pa.table(
        {
            "group": segments["group"][:1],
            "symbols": [symbols.tobytes()],
            "places": locations,
        }
    )


def _find_first_seen_runs_in_group(group: pa.Table, window: int) -> pa.Table:
    """Merge a group's shard BWTs and return the runs of first-seen windows."""
    shards = BwtShards(
        [np.frombuffer(symbols.as_buffer(), np.uint8) for symbols in group["symbols"]]
    )
    locations = group["places"].combine_chunks().flatten()
    doc_ids, origins, runs = (
        locations.field(name).to_numpy() for name in _LOCATION_KEY
    )
    # Lay out segments in corpus order so that a lower position means an earlier occurrence.
    corpus_order = np.lexsort((runs, origins, doc_ids))
    counts = runs[corpus_order] & _RUN_MASK
    string_ends = np.empty(len(runs), np.int64)
    string_ends[corpus_order] = lengths_to_offsets(counts + window)[1:] - 1

    interleave, lcp = shards.merge(window)
    is_first_seen = np.zeros(len(interleave), bool)
    is_first_seen[
        np.minimum.reduceat(
            shards.positions(string_ends)[interleave], np.flatnonzero(lcp < window)
        )
    ] = True
    segment_idx, window_offsets = expand_group_indices(counts + window)
    is_first_seen &= window_offsets < counts[segment_idx]
    starts, stops = (
        np.flatnonzero(np.diff(is_first_seen, prepend=False)).reshape(-1, 2).T
    )
    source_idx = corpus_order[segment_idx[starts]]
    first_seen_runs = (
        (runs[source_idx] >> _RUN_BITS) + window_offsets[starts]
    ) << _RUN_BITS | (stops - starts)
    return pa.table(
        {
            "doc_id": doc_ids[source_idx],
            "origin": origins[source_idx],
            "run": first_seen_runs,
        }
    )


def _find_first_seen_runs(
    candidates: Materialized, window: int, anchor_lengths: list[int], pass_bytes: int
) -> DataFrame:
    segment_dfs, sizes = zip(
        *_deduplicate_segments(candidates, window, anchor_lengths, pass_bytes)
    )
    segments = reduce(DataFrame.union, segment_dfs)
    n_groups = compute_task_count(segments, sum(sizes), GROUP_BYTES)
    sharded_segments = segments.filter("content IS NOT NULL").selectExpr(
        f"pmod(anchor, {n_groups}) AS group",
        f"pmod(xxhash64(content), {SHARDS_PER_GROUP}) AS shard",
        *_LOCATION_KEY,
        "content",
    )
    shard_bwts = sharded_segments.groupBy("group", "shard").applyInArrow(
        lambda shard: _build_shard_bwt(shard),
        f"group bigint, symbols binary, places array<struct<{_LOCATION_SCHEMA}>>",
    )
    # Repartition explicitly: BWTs compress so well that AQE, which coalesces by size, would put too many in one task.
    by_group = shard_bwts.repartition(
        compute_task_count(segments, n_groups, GROUPS_PER_TASK), "group"
    ).groupBy("group")
    merged_runs = by_group.applyInArrow(
        lambda group: _find_first_seen_runs_in_group(group, window), _LOCATION_SCHEMA
    )
    return merged_runs.union(segments.filter("content IS NULL").select(*_LOCATION_KEY))


def _find_maximal_spans(texts: DataFrame, window: int) -> DataFrame:
    """For each text with repeated windows, return the ``start`` and ``end`` offsets of the maximal spans they cover."""
    anchor_lengths = sorted({-(-window * percent // 100) for percent in (55, 83, 100)})
    candidates, total_windows = _find_candidate_regions(
        texts, window, anchor_lengths[0]
    )
    first_seen_runs = _find_first_seen_runs(
        candidates, window, anchor_lengths, max(total_windows // 2, PASS_BYTES)
    )
    duplicate_regions = _uncovered_regions(
        candidates.rows.drop("content"), _find_uncovered_ranges(first_seen_runs)
    )
    ranges = duplicate_regions.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(int(origin + first))) AS starts"),
        F.expr(f"sort_array(collect_list(int(origin + stop) + {window - 1})) AS ends"),
    )
    return ranges.selectExpr(
        "doc_id",
        "filter(starts, (at, i) -> i = 0 OR at > ends[i - 1]) AS start",
        "filter(ends, (at, i) -> i + 1 = size(ends) OR at < starts[i + 1]) AS end",
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings may overlap,
    never cross documents, and are matched against the original input. Returns one row per document with ``n_bytes``,
    the maximal removed ``spans`` (UTF-8 byte offsets, end exclusive), the ``kept`` bytes, and those bytes decoded as
    ``text``, where a partially removed character becomes the replacement character. Null text is treated as empty,
    and text shorter than the window is unchanged. Null and duplicate ids are handled by ``deduplicate_by_doc_id``.
    """
    if not 1 <= window <= 1000:
        raise ValueError("the window must have 1 to 1,000 bytes")
    texts = select_id_and_text(deduplicate_by_doc_id(docs)).selectExpr(
        "doc_id", "binary(text) AS content"
    )
    texts_with_spans = texts.join(
        _materialize_result(partial(_find_maximal_spans, texts, window)).rows,
        "doc_id",
        "left",
    )
    kept_parts_sql = """zip_with(concat(array(0), end), concat(start, array(length(content))),
                          (first, stop) -> string(substring(content, first + 1, stop - first)))"""
    return texts_with_spans.selectExpr(
        "doc_id",
        "bigint(length(content)) AS n_bytes",
        "nvl(arrays_zip(start, end), array()) AS spans",
        f"if(start IS NULL, content, binary(array_join({kept_parts_sql}, ''))) AS kept",
    ).withColumn("text", F.expr("make_valid_utf8(string(kept))"))
