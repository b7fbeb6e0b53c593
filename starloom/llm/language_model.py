"""Score documents with Stupid Backoff (Brants et al., 2007) by joining against hash-partitioned n-gram counts.

A word's score is the relative frequency of the longest n-gram that ends at it and occurs in the corpus,
multiplied by ``backoff`` for each context word dropped. For each n-gram order:

1. Blocks of documents are exploded into distinct n-grams with partial counts. This map-side aggregation emits
   each n-gram once per block, regardless of its frequency.
2. The n-grams are shuffled by hash. Each partition aggregates its shard of the count table and joins it back to
   the n-grams. If a precomputed count table is supplied, it is co-partitioned by the same hash instead.

The counts are then shuffled back to their blocks, where scores are summed per document. N-grams outnumber words,
so they are packed into arrays, one row per (block, partition), and the return shuffle omits the keys.
"""

from __future__ import annotations

from functools import partial, reduce
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    changes,
    to_list_array,
    slice_batches,
    count_unique_values,
)
from starloom.llm.corpus import checkpointed, select_id_and_text, compute_task_count
from starloom.llm.words import ngrams, split_words
from starloom.sources.scratch import Materialized

# A task needs about 150 bytes per block word and 60 per partition n-gram. Larger sizes pack more into each array.
BLOCK_WORDS = 500_000
PARTITION_NGRAMS = 1_000_000
# Number of blocks or partitions that each task processes sequentially.
UNITS_PER_TASK = 6


def _encode_block(
    doc_ids: list[pa.Array], lengths: list[np.ndarray], hashes: list[np.ndarray]
) -> pa.RecordBatch:
    """Dictionary-encode the documents' words into one row, compressing the indices by byte plane."""
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
    ids = pa.concat_arrays(doc_ids)
    columns = {
        "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
        "lengths": to_list_array(np.concatenate(lengths), [0, len(ids)]),
        "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
        "words": [zstandard.compress(planes.tobytes(), 1)],
    }
    return pa.record_batch(columns)


def _encode_blocks(batches: Batches, block_words: int) -> Batches:
    buffer, buffer_size = [], 0
    for batch in slice_batches(batches, size=block_words):
        words = split_words(batch["text"])
        buffer.append(
            (pa.concat_arrays([batch["doc_id"]]), np.diff(words.bounds), words.hashes)
        )
        buffer_size += len(words.hashes) + batch.num_rows
        if buffer_size >= block_words:
            yield _encode_block(*zip(*buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield _encode_block(*zip(*buffer))


def _decode_block(
    blocks: pa.RecordBatch | pa.Table, row_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into its word hashes and document offsets."""
    planes = np.frombuffer(
        zstandard.decompress(blocks["words"][row_idx].as_py()), np.uint8
    ).reshape(4, -1)
    vocabulary = np.frombuffer(blocks["vocabulary"][row_idx].as_py(), np.uint64)
    return vocabulary[planes.T.ravel().view(np.int32)], lengths_to_offsets(
        blocks["lengths"][row_idx].values.to_numpy()
    )


def _partition_block_ngrams(batches: Batches, size: int, partitions: int) -> Batches:
    """Range-partition each block's sorted, distinct n-gram hashes, yielding one row per (block, partition)."""
    for batch in batches:
        for row_idx, block in enumerate(batch["block"].to_pylist()):
            keys, counts = count_unique_values(
                ngrams(*_decode_block(batch, row_idx), size)[0]
            )
            partition_ids = ((keys >> 32) * partitions >> 32).astype(np.int32)
            starts = np.flatnonzero(changes(partition_ids))
            offsets = np.append(starts, len(keys))
            columns = {
                "partition": partition_ids[starts],
                "block": np.full(len(starts), block),
                "ngrams": to_list_array(keys, offsets),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
            yield pa.record_batch(columns)


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()


def _merge_partial_counts(partition: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sum a partition's partial counts by n-gram. Return the count table and each input n-gram's index into it."""
    keys, ngram_indices = np.unique(
        _flatten_to_numpy(partition["ngrams"]), return_inverse=True
    )
    counts = np.bincount(ngram_indices, _flatten_to_numpy(partition["counts"])).astype(
        np.int64
    )
    return pa.table({"ngram": keys, "count": counts}), ngram_indices


def _joined(partition: pa.Table, counts: pa.Table | None) -> pa.Table:
    """Look up each block's n-gram totals in the ``counts`` shard, or aggregate them from the partition if None."""
    if counts is None:
        counts, ngram_indices = _merge_partial_counts(partition)
    else:
        ngram_indices = pc.index_in(
            _flatten_to_numpy(partition["ngrams"]), counts["ngram"]
        )
    totals = counts["count"].take(ngram_indices).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(partition["ngrams"]).to_numpy())
    return partition.select(["block", "partition"]).append_column(
        "totals", to_list_array(totals, offsets)
    )


def _score_block_documents(
    block: pa.Table,
    block_totals: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score a block's documents. With ``leave_one_out``, subtract each document's own counts from the totals."""
    hashes, offsets = _decode_block(block, 0)
    lengths = np.diff(offsets)
    block_totals = block_totals.sort_by("partition")

    def get_corpus_counts(size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position of each n-gram of this size and its count in other documents."""
        keys, doc_indices, starts = ngrams(hashes, offsets, size)
        _, ngram_indices = np.unique(keys, return_inverse=True)
        counts = _flatten_to_numpy(
            block_totals["totals"].filter(block_totals["size"].to_numpy() == size)
        )[ngram_indices]
        if leave_one_out:
            _, inverse, in_doc_counts = np.unique(
                ngram_indices * len(lengths) + doc_indices,
                return_inverse=True,
                return_counts=True,
            )
            counts -= in_doc_counts[inverse]
        return starts + size - 1, counts

    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    _, lower_order_counts = get_corpus_counts(1)
    scores = np.log10(
        np.maximum(lower_order_counts, 1)
        / np.maximum(corpus_words - leave_one_out * lengths, 1)[doc_indices]
    )
    backed_off = np.zeros(len(scores), bool)
    unknown = lower_order_counts == 0
    for size in range(2, order + 1):
        ends, counts = get_corpus_counts(size)
        seen = counts > 0
        scores[ends] += log10(backoff)
        scores[ends[seen]] = np.log10(counts[seen] / lower_order_counts[ends[seen] - 1])
        backed_off[ends], lower_order_counts[ends] = ~seen, counts
    columns = {
        "doc_id": block["doc_ids"][0].values,
        "n_words": lengths,
        "n_backoffs": np.bincount(doc_indices[backed_off], minlength=len(lengths)),
        "n_unknown": np.bincount(doc_indices[unknown], minlength=len(lengths)),
        "log10_score": np.bincount(doc_indices, scores, len(lengths)).astype(float),
    }
    return pa.table(columns)


def _materialize_blocks(docs: DataFrame) -> Materialized:
    schema = (
        "doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, words binary"
    )
    blocks = select_id_and_text(docs).mapInArrow(
        partial(_encode_blocks, block_words=BLOCK_WORDS), schema
    )
    word_count = F.expr(
        "nvl(sum(aggregate(lengths, 0L, (total, length) -> total + length)), 0)"
    )
    return checkpointed(
        blocks.withColumn("block", F.monotonically_increasing_id()), words=word_count
    )


def _group_by_partition(rows: DataFrame, partitions: int) -> GroupedData:
    """Group by partition, assigning partitions to tasks round-robin. Hashing the partition IDs would cause skew."""
    return rows.repartitionById(
        compute_task_count(rows, partitions, UNITS_PER_TASK), "partition"
    ).groupBy("partition")


def _explode_ngrams(blocks: DataFrame, size: int, partitions: int) -> GroupedData:
    schema = "partition int, block bigint, ngrams array<bigint>, counts array<int>"
    exploded = blocks.drop("doc_ids").mapInArrow(
        partial(_partition_block_ngrams, size=size, partitions=partitions), schema
    )
    return _group_by_partition(exploded, partitions)


def count_ngrams(corpus: DataFrame, order: int = 3) -> DataFrame:
    """Count n-grams of up to ``order`` words, returning ``size``, ``ngram`` (the hash) and ``count``.

    Persist the result to score other documents against this corpus. Rows are not deduplicated, and null texts
    produce no n-grams.
    """
    blocks = _materialize_blocks(corpus)
    partitions = compute_task_count(corpus, blocks.metrics["words"], PARTITION_NGRAMS)

    def count_for_size(size: int) -> DataFrame:
        exploded = _explode_ngrams(blocks.rows, size, partitions)
        counts = exploded.applyInArrow(
            lambda partition: _merge_partial_counts(partition)[0],
            "ngram bigint, count bigint",
        )
        return counts.select(F.lit(size).alias("size"), "*")

    return reduce(DataFrame.union, map(count_for_size, range(1, order + 1)))


def compute_backoff_scores(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each row of ``docs`` against a ``count_ngrams`` table, using n-grams of up to ``order`` words.

    If ``counts`` is omitted, scoring is leave-one-out: a row's own n-grams are excluded, but those of duplicate
    rows still count. Words are lowercased and compared by 64-bit hash. N-grams never cross document boundaries,
    so leading words use a shorter context. Out-of-vocabulary words are given a count of 1.

    Returns ``n_words``, the number of backed-off and unknown words, the summed ``log10_score`` and the per-word
    ``perplexity``. Null or blank texts have a score of 0 and a null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be positive, and the backoff above 0 and at most 1"
        )
    blocks = _materialize_blocks(docs)
    leave_one_out = counts is None
    corpus_words = (
        blocks.metrics["words"]
        if leave_one_out
        else counts.filter("size = 1").agg(F.sum("count")).first()[0] or 0
    )
    partitions = compute_task_count(
        docs, max(blocks.metrics["words"], corpus_words), PARTITION_NGRAMS
    )
    partition_id = F.expr(
        f"int(shiftright(shiftrightunsigned(ngram, 32) * {partitions}, 32)) AS partition"
    )

    def compute_totals(size: int) -> DataFrame:
        exploded = _explode_ngrams(blocks.rows, size, partitions)
        schema = "block bigint, partition int, totals array<bigint>"
        if leave_one_out:
            joined = exploded.applyInArrow(
                lambda partition: _joined(partition, None), schema
            )
        else:
            grouped_counts = _group_by_partition(
                counts.filter(F.col("size") == size).select(
                    partition_id, "ngram", "count"
                ),
                partitions,
            )
            joined = exploded.cogroup(grouped_counts).applyInArrow(_joined, schema)
        return checkpointed(joined).rows.withColumn("size", F.lit(size))

    # Process the highest order first: it needs the most disk space, and no other order is checkpointed yet.
    totals = reduce(DataFrame.union, map(compute_totals, range(order, 0, -1)))
    num_tasks = compute_task_count(docs, blocks.row_count, UNITS_PER_TASK)
    grouped_blocks, grouped_totals = (
        df.repartition(num_tasks, "block").groupBy("block")
        for df in (blocks.rows, totals)
    )
    doc_scores = grouped_blocks.cogroup(grouped_totals).applyInArrow(
        lambda block, block_totals: _score_block_documents(
            block, block_totals, order, backoff, corpus_words, leave_one_out
        ),
        "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double",
    )
    return doc_scores.withColumn(
        "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
    )
