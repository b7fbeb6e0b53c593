"""Detect documents that contain benchmark items, even when the passages are reordered.

A *seed* is an n-gram of ``min_match`` words, ignoring case and punctuation. Documents and items are joined on
shared seeds, and each candidate pair is aligned by greedy string tiling (longest common word sequences first).
A document is contaminated if the tiles cover a large enough fraction of an item.

Only words inside a benchmark seed can be part of a tile, so the corpus scan prunes the rest with a size-capped
Bloom filter. The benchmark table can be arbitrarily large, and document text is never shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import Batches, to_list_array, slice_batches
from starloom.llm.corpus import (
    checkpointed,
    select_id_and_text,
    deduplicate_by_doc_id,
    sanitize_text,
    exclude_docs,
)
from starloom.llm.tiling import greedy_tiles
from starloom.llm.words import ngrams, split_terms
from starloom.operators.joins import lookup

MIN_MATCH = 5
THRESHOLD = 0.5

# Seeds that occur more than this many times in the benchmark are treated as template text.
COMMON_SEED = 32
# Cap the Bloom filter at 32 MB. Saturation sends more false positives to the join but never drops a match.
_FILTER_CELLS = 1 << 16, 1 << 22
_BLOOM_SHIFTS = 40, 46, 52, 58

_TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("item_start", "doc_start", "length")])
)


def _extract_item_seeds(batches: Batches, min_match: int) -> Batches:
    for batch in slice_batches(batches):
        words = split_terms(batch["text"])
        seeds, item_indices, _ = ngrams(words.hashes, words.bounds, min_match)
        seed_lists = to_list_array(
            seeds, np.searchsorted(item_indices, np.arange(batch.num_rows + 1))
        )
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "item_words": to_list_array(words.hashes, words.bounds),
                "seeds": seed_lists,
            }
        )


def _build_seed_filter(items: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets four bits of one 64-bit cell."""
    num_cells = int(np.clip(1 << (2 * seed_count).bit_length(), *_FILTER_CELLS))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    seeds = items.select(F.explode("seeds").alias("seed"))
    cell_masks = (
        seeds.groupBy(F.expr(f"seed & {num_cells - 1}"))
        .agg(F.expr(f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _extract_candidate_fragments(
    batches: Batches, seed_filter: Broadcast, min_match: int
) -> Batches:
    """Yield each document's seeds that pass the Bloom filter, with the words they cover and their positions."""
    cells = seed_filter.value
    for batch in slice_batches(batches):
        words = split_terms(batch["text"])
        seeds, doc_indices, starts = ngrams(words.hashes, words.bounds, min_match)
        for shift in _BLOOM_SHIFTS:
            cell = cells[(seeds & (len(cells) - 1)).view(np.int64)]
            hits = np.flatnonzero(cell >> (seeds >> shift & 63) & 1)
            seeds = seeds[hits]
            doc_indices = doc_indices[hits]
            starts = starts[hits]
        positions = np.unique(starts[:, None] + np.arange(min_match))
        offsets = np.searchsorted(positions, words.bounds)
        columns = {
            "doc_id": batch["doc_id"],
            "seeds": to_list_array(
                seeds, np.searchsorted(doc_indices, np.arange(batch.num_rows + 1))
            ),
            "doc_words": to_list_array(words.hashes[positions], offsets),
            "doc_places": to_list_array(
                positions - np.repeat(words.bounds[:-1], np.diff(offsets)), offsets
            ),
        }
        yield pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _select_probe_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Select the seeds to use as join keys for each item, and the minimum number a document must match.

    Template seeds would pair every item that uses a template with every document containing the phrase. They are
    skipped when they cannot reach the threshold alone, since a contaminated document must then match another seed.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("place", "seed"))
    common_seeds = seeds.groupBy("seed").count().filter(F.col("count") > COMMON_SEED)
    flagged_seeds = lookup(seeds, common_seeds, "seed").withColumn(
        "common", F.isnotnull("count")
    )
    template_positions = F.when(
        F.col("common"), F.sequence("place", F.col("place") + (min_match - 1))
    )
    per_item = flagged_seeds.groupBy("item", "needed").agg(
        F.collect_list(F.struct("seed", "common")).alias("seeds"),
        F.size(F.array_distinct(F.flatten(F.collect_list(template_positions)))).alias(
            "template"
        ),
    )
    return per_item.selectExpr(
        "item",
        f"ceil(if(template < needed, needed - template, needed) / {min_match}) AS least_seeds",
        "explode(filter(seeds, s -> template >= needed OR NOT s.common).seed) AS seed",
    )


def _compute_tiles(batches: Batches, min_match: int) -> Batches:
    sequence_cols = ["item_words", "doc_words", "doc_places"]
    for batch in batches:
        tiles = []
        for row in zip(*batch.select(sequence_cols).columns):
            item_words, doc_words, doc_positions = (
                value.values.to_numpy() for value in row
            )
            tiles.append(
                greedy_tiles(
                    item_words.view(np.uint64),
                    doc_words.view(np.uint64),
                    doc_positions,
                    min_match,
                )
            )
        yield batch.drop_columns(sequence_cols).append_column(
            "tiles", pa.array(tiles, _TILES_TYPE)
        )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and the threshold above 0 and at most 1"
        )
    items_with_seeds = (
        benchmark.select(F.col("item_id").cast("bigint"), sanitize_text())
        .distinct()
        .mapInArrow(
            partial(_extract_item_seeds, min_match=min_match),
            "item_id bigint, item_words array<bigint>, seeds array<bigint>",
        )
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "item_length": F.size("item_words"),
            }
        )
        .withColumn("needed", F.ceil(F.round(F.col("item_length") * threshold, 9)))
    )
    items = checkpointed(items_with_seeds, seeds=F.sum(F.size("seeds")))
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filter(items.rows, items.metrics["seeds"] or 0)
    )
    prefiltered_docs = select_id_and_text(docs).mapInArrow(
        partial(
            _extract_candidate_fragments, seed_filter=seed_filter, min_match=min_match
        ),
        "doc_id bigint, seeds array<bigint>, doc_words array<bigint>, doc_places array<bigint>",
    )
    fragments = checkpointed(prefiltered_docs).rows

    doc_seeds = fragments.select(
        "doc_id", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    seed_matches = lookup(
        doc_seeds, _select_probe_seeds(items.rows, min_match), "seed", "inner"
    )
    pairs = (
        seed_matches.groupBy("doc_id", "item", "least_seeds")
        .count()
        .filter("count >= least_seeds")
    )
    pairs_with_words = lookup(
        lookup(pairs, items.rows.drop("seeds"), "item", "inner"),
        fragments,
        "doc_id",
        "inner",
    )
    tiled_pairs = pairs_with_words.select(
        "doc_id",
        "item_id",
        "item_length",
        "needed",
        "item_words",
        "doc_words",
        "doc_places",
    ).mapInArrow(
        partial(_compute_tiles, min_match=min_match),
        "doc_id bigint, item_id bigint, item_length int, needed bigint, "
        "tiles array<struct<item_start: int, doc_start: int, length: int>>",
    )
    overlaps = tiled_pairs.withColumn(
        "covered", F.expr("aggregate(tiles.length, 0, (total, words) -> total + words)")
    )
    return overlaps.filter("covered >= needed").selectExpr(
        "doc_id", "item_id", "item_length", "covered / item_length AS coverage", "tiles"
    )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the (document, item) pairs whose ``tiles`` cover at least ``threshold`` of the item.

    ``benchmark`` has columns (item_id, text). Tiles are matching sequences of at least ``min_match`` words, in any
    order, with positions given as word offsets. Null texts and texts shorter than ``min_match`` never match.
    Benchmark rows are deduplicated, and ``item_id`` may be null. Null and duplicate document IDs are handled by
    ``deduplicate_by_doc_id``.
    """
    return _compute_overlaps(
        deduplicate_by_doc_id(docs), benchmark, min_match, threshold
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each document's ``contaminated`` flag and matched item count, as in ``find_benchmark_overlaps``.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties broken by
    lowest ID. Clean documents have a null ``item_id`` and a coverage of 0.
    """
    docs = deduplicate_by_doc_id(docs)
    best_match = F.min(
        F.struct(
            -F.col("coverage"), "item_id", "coverage", F.size("tiles").alias("n_tiles")
        )
    )
    overlaps = _compute_overlaps(docs, benchmark, min_match, threshold).groupBy(
        "doc_id"
    )
    per_doc = select_id_and_text(docs).join(
        overlaps.agg(F.count("*").alias("n_items"), best_match.alias("best")),
        "doc_id",
        "left",
    )
    return per_doc.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.item_id",
        "nvl(best.coverage, 0) AS coverage",
        "nvl(best.n_tiles, 0) AS n_tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the documents reported by ``find_benchmark_overlaps``, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_docs(docs, _compute_overlaps(docs, benchmark, min_match, threshold))
