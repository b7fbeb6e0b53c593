"""Connected components by iterative graph contraction.

In each iteration, tasks find local components within bounded chunks of edges and label each with its
*root*, the node with the lowest hash. A node with different roots in different chunks creates edges
between those roots, and these edges form the next iteration's graph. The hash is reseeded on every
iteration, so any graph, even one long chain, is expected to shrink by a constant factor each time.
Once the edge count fits into one chunk, a single task computes the remaining components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

EDGES_PER_CHUNK = 2_000_000

_Batches = Iterator[pa.RecordBatch]


def _make_root_finder(
    edges_per_chunk: int, by_hash: bool
) -> Callable[[_Batches], _Batches]:
    """Build the per-chunk union-find function as a closure, so that executors do not need this package installed."""

    def find_chunk_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        sort_keys = endpoints.dictionary
        if by_hash:
            sort_keys = np.empty(len(endpoints.dictionary), np.int64)
            sort_keys[codes] = np.concatenate(
                [
                    batch[side].to_numpy()
                    for side in ("hash_a", "hash_b")
                    for batch in chunk
                ]
            )
        sorted_indices = pc.sort_indices(pa.array(sort_keys)).to_numpy()
        a, b = np.split(np.argsort(sorted_indices)[codes], 2)
        parent = np.arange(len(sort_keys))
        while (needs_merge := parent[a] != parent[b]).any():
            a = parent[a[needs_merge]]
            b = parent[b[needs_merge]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        nodes = endpoints.dictionary.take(sorted_indices)
        return pa.record_batch([nodes, nodes.take(parent)], names=["node", "root"])

    def find_roots(batches: _Batches) -> _Batches:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                num_edges += chunk[-1].num_rows
                if num_edges >= edges_per_chunk:
                    yield find_chunk_roots(chunk)
                    chunk, num_edges = [], 0
        if chunk:
            yield find_chunk_roots(chunk)

    return find_roots


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with the minimum node in its ``component``. ``edges`` has two columns of the same type."""
    graph = materialize(edges.toDF("a", "b"))
    levels = []
    node_type = graph.rows.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}"
    while graph.row_count > edges_per_chunk:
        # Rebalancing colocates a node's edges and splits high-degree nodes across tasks. Sorting ensures
        # that a task retried after executor loss produces the same chunks and roots.
        local_roots = (
            graph.rows.selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .hint("rebalance", "a")
            .sortWithinPartitions("a", "b")
            .selectExpr(
                "*",
                *(f"xxhash64({len(levels)}, {side}) AS hash_{side}" for side in "ab"),
            )
            .mapInArrow(_make_root_finder(edges_per_chunk, by_hash=True), schema)
        )
        # A node has at most one root per chunk.
        level = materialize(
            local_roots.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        ).rows
        levels.append(level.selectExpr("node", "roots[0] AS component"))
        graph = materialize(
            level.selectExpr(
                "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
            ).distinct()
        )
    final_roots = graph.rows.coalesce(1).mapInArrow(
        _make_root_finder(edges_per_chunk, by_hash=False), schema
    )
    labels = final_roots.toDF("node", "component")
    if not levels:
        return labels
    for level in reversed(levels):
        joined_labels = lookup(level, labels.toDF("component", "coarser"), "component")
        labels = joined_labels.selectExpr(
            "node", "coalesce(coarser, component) AS component"
        )
    labels = materialize(labels).rows
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return lookup(labels, min_nodes, "component").selectExpr(
        "node", "least AS component"
    )
