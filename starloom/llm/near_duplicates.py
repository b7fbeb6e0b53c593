"""Group near-duplicate documents into classes using ProbMinHash sketches, LSH banding and exact verification.

Documents with identical shingles are deduplicated first. The rest are hashed into *buckets*, one per sketch band.
A bucket may hold a large fraction of the corpus, so its pairs are never fully enumerated:

1. A bucket's *hub* is its most connected document. Each document is verified against the most frequent hub among
   its buckets, which links a near-duplicate cluster of any size with one comparison per member.
2. Boilerplate creates skewed buckets of unrelated pages. A document's similarity to another is bounded by the
   fraction of its weight that they share, so it is pruned if it shares too little with all other classes combined.
3. Buckets that still contain multiple classes are split into slices of bounded size. Slices are compared by
   sketch, unless both belong to the bucket's main class, and the remaining candidate pairs are verified.

Any two documents in a bucket are therefore compared, already in the same class, or provably below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    mix64,
    get_bytes_and_offsets,
    slice_batches,
)
from starloom.llm.corpus import (
    broadcast_if_small,
    checkpointed,
    select_id_and_text,
    deduplicate_by_doc_id,
    exclude_docs,
)
from starloom.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_similarity_upper_bounds,
    compute_sketches,
    counts_to_weights,
)
from starloom.llm.words import BagsOfWords
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.sources.scratch import Materialized

# Each band is eight one-byte registers, compared as a single 64-bit integer.
BAND_REGISTERS = 8
# Target text size in bytes and maximum document count per slice.
SLICE_BYTES = 4 << 20
SLICE_DOCUMENTS = 512

# Selects the per-register bits of a band: the low four bits of each byte.
_REGISTER_BITS_MASK = np.uint64(0x0F0F0F0F0F0F0F0F)
# Upper bound on the floating-point error when summing a document's normalized weights.
_EPSILON = 1e-6
_REQUEST_SCHEMA = pa.schema(
    {
        "task": pa.int64(),
        "doc_id": pa.int64(),
        "class_id": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate (a pair sharing no band) is 1 in 6,700 at the threshold and 1 in
    4 million at a similarity of 0.85. Lower thresholds need more bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.bands) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and shingles and bands positive"
            )

    @property
    def registers(self) -> int:
        return self.bands * BAND_REGISTERS

    @property
    def plausible_registers(self) -> float:
        """Minimum matching registers for a candidate pair: 4.5 standard deviations below the mean at the threshold."""
        match_probability = self.threshold + (1 - self.threshold) / 16
        expected = self.registers * match_probability
        return expected - 4.5 * sqrt(expected * (1 - match_probability))


def _pack_registers(minhashes: np.ndarray) -> np.ndarray:
    """Pack each register into one byte: four bits from its own MinHash value and four from a hash of its band.

    With independent bytes, pages where boilerplate determines all but one register would often collide by chance.
    """
    band_hashes = mix64(minhashes.reshape(-1, BAND_REGISTERS).sum(axis=1))
    return (
        minhashes.astype(np.uint8).ravel().view(np.uint64) & _REGISTER_BITS_MASK
        | band_hashes & ~_REGISTER_BITS_MASK
    )


def _sketch_documents(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Compute each document's sketch, a 128-bit digest of its weighted shingles, and its ``load`` for slice sizing."""
    for batch in slice_batches(batches, rows=128):
        shingles = build_shingle_bags(batch["text"], similarity.shingle_words)
        entry_hashes = mix64(
            shingles.keys + shingles.counts.view(np.uint64) * GOLDEN_GAMMA
        )
        digests = np.stack(
            [
                np.add.reduceat(hashes, shingles.bounds[:-1])
                for hashes in (entry_hashes, mix64(entry_hashes))
            ],
            axis=1,
        )
        row_offsets = np.arange(batch.num_rows + 1)
        columns = {
            "doc_id": batch["doc_id"],
            "digest": to_binary_array(digests, row_offsets * 16),
            "sketch": to_binary_array(
                _pack_registers(compute_sketches(shingles, similarity.registers)),
                row_offsets * similarity.registers,
            ),
            "load": np.maximum(
                np.diff(get_bytes_and_offsets(batch["text"])[1]),
                SLICE_BYTES // SLICE_DOCUMENTS,
            ),
        }
        yield pa.record_batch(columns)


def _find_candidates(
    distinct_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents that share an LSH bucket, with their shared ``buckets`` and total bucket size as ``reach``."""
    bands = distinct_docs.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    ).selectExpr(
        "doc_id",
        "band",
        f"xxhash64(band, substring(sketch, band * {BAND_REGISTERS} + 1, {BAND_REGISTERS})) AS bucket",
    )
    members = lookup(
        bands, bands.groupBy("bucket").count().filter("count > 1"), "bucket", "inner"
    )
    buckets = F.collect_list(F.struct("band", "bucket")).alias("buckets")
    return (
        members.groupBy("doc_id")
        .agg(buckets, F.sum("count").alias("reach"))
        .join(distinct_docs, "doc_id")
    )


def _hub_requests(candidates: DataFrame) -> DataFrame:
    """Build requests to compare each document with its hub, salting the task key to split large hubs into slices."""
    members = candidates.select("doc_id", "load", "reach", F.inline("buckets"))
    hubs = members.groupBy("bucket").agg(
        F.expr("min(struct(-reach AS rank, reach, doc_id)) AS hub")
    )
    hub_assignments = (
        lookup(members, hubs, "bucket")
        .groupBy("doc_id", "load")
        .agg(F.mode("hub", True).alias("hub"))
    )
    # A hub's reach bounds the number of documents assigned to it. Documents of similar length share the same slices.
    slice_count = (
        f"bigint(pow(2, greatest(ceil(log2(hub.reach * load / {SLICE_BYTES})), 0)))"
    )
    requests = hub_assignments.filter("doc_id <> hub.doc_id").selectExpr(
        f"xxhash64(hub, {slice_count}, pmod(xxhash64(doc_id), {slice_count})) AS task",
        "stack(2, doc_id, array(hub.doc_id), hub.doc_id, CAST(array() AS array<bigint>)) AS (doc_id, partners)",
    )
    return requests.distinct().withColumn("class_id", F.col("doc_id"))


def _plan_bucket_layout(bucket_members: DataFrame) -> Materialized:
    """Find the main (largest) class of each multi-class bucket, and slice counts for it and the rest (``strays``)."""
    per_class = bucket_members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load")
    )
    main_class = F.max(F.struct("load", "class_id")).alias("main")
    per_bucket = per_class.groupBy("bucket").agg(
        main_class, F.sum("load").alias("load")
    )
    layout = per_bucket.filter("load > main.load").selectExpr(
        "bucket",
        "main.class_id AS main_id",
        f"ceil((load - main.load) / {SLICE_BYTES}) AS strays",
        f"ceil(main.load / {SLICE_BYTES}) AS mains",
    )
    return checkpointed(
        layout.withColumn("crowded", F.expr("strays > 1")), crowded=F.bool_or("crowded")
    )


def _compute_shingle_weights(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Replace each text with its ``shingles`` and their normalized weights (``shares``)."""
    for batch in slice_batches(batches):
        keys, counts, offsets = build_shingle_bags(
            batch["text"], similarity.shingle_words
        )
        weights = counts_to_weights(counts)
        normalized_weights = weights / np.repeat(
            np.add.reduceat(weights, offsets[:-1]), np.diff(offsets)
        )
        columns = {
            "shingles": to_list_array(keys, offsets),
            "shares": to_list_array(normalized_weights, offsets),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "class_id": batch["class_id"], **columns}
        )


def _prune_candidates(
    bucket_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop bucket members that cannot reach the similarity threshold with any member of another class."""
    candidates = checkpointed(bucket_members.select("doc_id", "class_id").distinct())
    schema = (
        "doc_id bigint, class_id bigint, shingles array<bigint>, shares array<double>"
    )
    shingles = (
        texts.join(broadcast_if_small(candidates), "doc_id")
        .mapInArrow(partial(_compute_shingle_weights, similarity=similarity), schema)
        .selectExpr(
            "doc_id",
            "class_id",
            "inline(arrays_zip(shingles, shares)) AS (shingle, share)",
        )
    )
    flagged_shingles = shingles.groupBy("shingle").agg(
        F.expr("min(class_id) < max(class_id) AS several")
    )
    cross_class_shingles = checkpointed(
        flagged_shingles.filter("several").select("shingle")
    )
    shared_weights = lookup(
        shingles, broadcast_if_small(cross_class_shingles), "shingle", "left_semi"
    )
    upper_bounds = shared_weights.groupBy("doc_id").agg(F.sum("share").alias("ceiling"))
    eligible_docs = checkpointed(
        upper_bounds.filter(F.col("ceiling") >= similarity.threshold - _EPSILON)
    )
    return lookup(
        bucket_members,
        broadcast_if_small(eligible_docs, "doc_id"),
        "doc_id",
        "left_semi",
    )


def _build_slice_pairs(bucket_members: DataFrame, layout: DataFrame) -> DataFrame:
    """Build one row of ``members`` for each pair of slices to compare within the buckets in ``layout``.

    Documents outside the main class are assigned to a bucket's first slices, and the main class to the rest.
    """
    replicated = lookup(bucket_members, layout, "bucket", "inner").selectExpr(
        "*",
        "if(class_id = main_id, strays + pmod(xxhash64(doc_id), mains), pmod(xxhash64(doc_id), strays)) AS slice",
        "explode(sequence(0L, if(class_id = main_id, strays, strays + mains) - 1)) AS other",
    )
    task_key = F.expr(
        "xxhash64(bucket, least(slice, other), greatest(slice, other)) AS task"
    )
    member = F.expr("struct(slice > other AS second, doc_id, class_id, sketch)")
    grouped = replicated.groupBy(task_key, "band", F.expr("slice = other AS alone"))
    return grouped.agg(F.sort_array(F.collect_list(member)).alias("members")).filter(
        "size(members) > 1"
    )


def _plan_comparisons(
    bucket_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build slice pairs for all buckets, first pruning skewed buckets whose non-main classes exceed one slice."""
    layout = _plan_bucket_layout(bucket_members)
    pairs = _build_slice_pairs(
        bucket_members, broadcast_if_small(layout).filter("NOT crowded")
    )
    if not layout.metrics["crowded"]:
        return pairs
    skewed_members = lookup(
        bucket_members,
        broadcast_if_small(layout).filter("crowded"),
        "bucket",
        "left_semi",
    )
    remaining = _prune_candidates(skewed_members, texts, similarity)
    return pairs.union(
        _build_slice_pairs(
            remaining, broadcast_if_small(_plan_bucket_layout(remaining))
        )
    )


def _filter_pairs_by_sketch(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Yield verification requests for cross-class pairs with similar sketches, only in their first shared band."""
    for batch in batches:
        members = batch["members"].flatten()
        in_second_slice, ids, classes = (
            members.field(name).to_numpy(False)
            for name in ("second", "doc_id", "class_id")
        )
        bands = (
            get_bytes_and_offsets(members.field("sketch"))[0]
            .view(np.uint64)
            .reshape(-1, similarity.bands)
        )
        registers = (bands & _REGISTER_BITS_MASK).view(np.uint8)
        offsets = batch["members"].offsets.to_pylist()
        requests = []
        for row, start, end in zip(
            batch.drop_columns("members").to_pylist(), offsets, offsets[1:]
        ):
            split, partners_by_idx = end - int(in_second_slice[start:end].sum()), {}
            for i in range(start, split):
                scan_start = i + 1 if row["alone"] else split
                first_band = (bands[scan_start:end] == bands[i]).argmax(axis=1)
                candidates = scan_start + np.flatnonzero(
                    (first_band == row["band"])
                    & (classes[scan_start:end] != classes[i])
                )
                match_counts = np.bitwise_count(
                    (registers[candidates] == registers[i]).view(np.uint64)
                ).sum(axis=1)
                candidates = candidates[match_counts >= similarity.plausible_registers]
                if len(candidates):
                    partners_by_idx |= dict.fromkeys(candidates.tolist(), ()) | {
                        i: ids[candidates]
                    }
            requests += [
                (row["task"], ids[i], classes[i], partners)
                for i, partners in partners_by_idx.items()
            ]
        if requests:
            yield pa.record_batch(list(zip(*requests)), schema=_REQUEST_SCHEMA)


def _verify_pairs_in_task(requests: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify the requested pairs by exact similarity, skipping those whose classes this task has already merged."""
    requests = requests.sort_by("doc_id")
    chunks = [
        build_shingle_bags(batch["text"], similarity.shingle_words)
        for batch in slice_batches(requests.to_batches())
    ]
    keys, counts, sizes = map(
        np.concatenate,
        zip(*((chunk.keys, chunk.counts, np.diff(chunk.bounds)) for chunk in chunks)),
    )
    shingles = BagsOfWords(keys, counts, lengths_to_offsets(sizes))
    edges = []
    ids = requests["doc_id"].to_numpy()
    classes = requests["class_id"].to_numpy().copy()

    def get_weighted_shingles(doc_idx: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(*shingles.bounds[doc_idx : doc_idx + 2])
        return keys[entries], counts_to_weights(counts[entries])

    for i, partners in enumerate(requests["partners"]):
        candidates = np.searchsorted(ids, partners.values.to_numpy())
        candidates = candidates[classes[candidates] != classes[i]]
        if len(candidates) > 1:
            candidates = candidates[
                compute_similarity_upper_bounds(shingles, i, candidates).round(9)
                >= similarity.threshold
            ]
        for j in candidates:
            is_cross_class = classes[j] != classes[i]
            if (
                is_cross_class
                and round(
                    probability_jaccard(
                        *get_weighted_shingles(i), *get_weighted_shingles(j)
                    ),
                    9,
                )
                >= similarity.threshold
            ):
                classes[classes == classes[j]] = classes[i]
                edges.append({"doc_id": ids[i], "other_id": ids[j]})
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


def _verify_pairs(
    requests: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges for the verified pairs. Each text is sent to a task once, regardless of how many pairs use it."""
    tasks = lookup(requests, texts, "doc_id", "inner").groupBy("task")
    return tasks.applyInArrow(
        lambda task: _verify_pairs_in_task(task, similarity),
        "doc_id bigint, other_id bigint",
    )


def _find_connected_classes(edges: DataFrame) -> Materialized:
    """Label each ``doc_id`` in ``edges`` with the lowest ID in its connected component as ``class_id``."""
    return checkpointed(connected_components(edges).toDF("doc_id", "class_id"))


def _with_class_id(rows: DataFrame, classes: Materialized) -> DataFrame:
    return lookup(rows, broadcast_if_small(classes), "doc_id").withColumn(
        "class_id", F.expr("nvl(class_id, doc_id)")
    )


def _compute_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "doc_id bigint, digest binary, sketch binary, load bigint"
    sketches = checkpointed(
        select_id_and_text(docs).mapInArrow(
            partial(_sketch_documents, similarity=similarity), schema
        )
    ).rows
    by_digest = sketches.groupBy("digest", "sketch")
    distinct_docs = checkpointed(
        by_digest.agg(F.min("doc_id").alias("doc_id"), F.max("load").alias("load"))
    ).rows
    candidates = checkpointed(_find_candidates(distinct_docs, similarity))
    texts = checkpointed(
        select_id_and_text(docs).join(
            broadcast_if_small(candidates, "doc_id"), "doc_id", "left_semi"
        )
    ).rows
    classes = _find_connected_classes(
        _verify_pairs(_hub_requests(candidates.rows), texts, similarity)
    )

    bucket_members = _with_class_id(candidates.rows, classes).select(
        "doc_id", "class_id", "load", "sketch", F.inline("buckets")
    )
    schema = "task bigint, doc_id bigint, class_id bigint, partners array<bigint>"
    comparisons = _plan_comparisons(bucket_members, texts, similarity)
    requests = comparisons.mapInArrow(
        partial(_filter_pairs_by_sketch, similarity=similarity), schema
    )
    classes = _find_connected_classes(
        classes.rows.union(_verify_pairs(requests, texts, similarity))
    )

    digest_classes = _with_class_id(
        distinct_docs.select("digest", "doc_id"), classes
    ).drop("doc_id")
    return lookup(sketches, digest_classes, "digest").selectExpr(
        "doc_id", "class_id", "doc_id = class_id AS kept"
    )


def find_near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``class_id`` and a ``kept`` flag marking the lowest ``doc_id`` in each class.

    A class is a connected component of pairs whose exact probability Jaccard similarity meets the threshold.
    Words are lowercased. A text shorter than one shingle matches only texts with exactly the same words, so null,
    empty and blank texts form one class. Null and duplicate IDs are handled by ``deduplicate_by_doc_id``.
    """
    return _compute_classes(deduplicate_by_doc_id(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_classes`` marks as ``kept``, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_docs(docs, _compute_classes(docs, similarity).filter("NOT kept"))
