"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each source is assigned a target word count. A running sum of expected copies is computed over its documents,
starting from a random offset, and a document is emitted once for each integer that the sum crosses. Each document
therefore gets its expected number of copies, rounded up or down. Sorting by size makes the rounding errors
cancel, so a source deviates from its target by at most the size of its largest document.

No step requires a whole source to fit in one task or the list of sources to be collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    broadcast_if_small,
    checkpointed,
    deduplicate_by_doc_id,
    sanitize_text,
)
from starloom.llm.words import WORD_PATTERN
from starloom.operators.joins import lookup
from starloom.operators.ordered import OrderedRows

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so copy counts do not depend on partitioning.
_COPIES_TYPE = "decimal(18, 12)"


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    ordered = OrderedRows(
        sources.withColumn("unnamed", F.isnull("source")), [], ["unnamed", "source"]
    ).scan()
    return ordered.select(
        *sources.columns,
        weight_array[((F.col("position") - 1) % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Add ``weight`` and ``target`` columns to a DataFrame of ``source`` and ``source_size``.

    A budget of ``volume`` times the total size is allocated by weight. Each source is capped at ``max_epochs``
    times its own size, and any excess is redistributed to the other sources by weight.
    """
    weighted = checkpointed(_with_weights(sources, weights), size=F.sum("source_size"))
    with_caps = weighted.rows.withColumn(
        "most", F.col("source_size") * float(max_epochs)
    )
    # Water-filling: sources reach their caps in order of cap / weight. Assuming that only the preceding sources
    # are capped gives each row a candidate words-per-weight rate for the rest. The true rate is the maximum.
    eligible = with_caps.filter("weight > 0").withColumn(
        "room", F.expr("most / weight")
    )
    running_totals = OrderedRows(eligible, [], ["room", "source"]).scan(
        sums=["most", "weight"]
    )
    remaining_budget = F.lit(volume * (weighted.metrics["size"] or 0)) - F.expr(
        "running_most - most"
    )
    words_per_weight = running_totals.agg(
        F.max(
            F.try_divide(
                remaining_budget, F.expr("total_weight - running_weight + weight")
            )
        )
    ).first()[0]
    return with_caps.withColumn(
        "target", F.least("most", F.col("weight") * (words_per_weight or 0.0))
    ).drop("most")


def _source_random_offset(seed: int) -> Column:
    """Return a deterministic pseudorandom offset in [0, 1) for each source."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), "source"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32).cast(
        _COPIES_TYPE
    )


def _build_plan(
    docs: DataFrame, weights: Weights, volume: float, max_epochs: float, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, volume, max_epochs) < 0:
        raise ValueError(
            "a mix needs weights, and neither they nor its volume or epochs may be negative"
        )
    word_count = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = checkpointed(
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("source").cast("string"), word_count
        )
    ).rows
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Wrap the source in an array to make the join key null-safe.
    join_key = F.array("source").alias("key")
    targets = checkpointed(
        compute_source_targets(sources, weights, volume, max_epochs).select(
            join_key, "source_size", "target"
        )
    )
    expected_copies = F.expr(
        f"CAST(nvl(try_divide(target, source_size), 0) AS {_COPIES_TYPE})"
    )
    with_targets = lookup(
        doc_sizes.select("*", join_key), broadcast_if_small(targets), "key"
    ).withColumn("expected", expected_copies)
    running_totals = OrderedRows(
        with_targets.drop("key"), ["source"], ["size", "doc_id"]
    ).scan(sums=["expected"])
    cumulative_copies = F.col("running_expected") + _source_random_offset(seed)
    copies = (
        F.floor(cumulative_copies) - F.floor(cumulative_copies - F.col("expected"))
    ).cast("bigint")
    sampled_words = (copies * F.col("size")).alias("taken")
    return running_totals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan for each document: its ``size`` in words, its source's ``source_size`` and
    ``target``, the number of ``copies`` sampled, and their total word count as ``taken``.

    ``weights`` is either a mapping of source to weight (unlisted sources get 0) or a list assigned cyclically to
    the sources in code point order. Null is treated as its own source and sorts last. Null or blank texts have
    size 0, and sources with no words are not sampled. Ties in size are broken by ``doc_id``; null and duplicate
    IDs are handled by ``deduplicate_by_doc_id``. The result is deterministic for a given seed.
    """
    return _build_plan(deduplicate_by_doc_id(docs), weights, volume, max_epochs, seed)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to ``plan_mix``, returning one row per copy.

    ``copy_number`` is the 1-based copy index and overwrites any existing column of that name.
    """
    docs = deduplicate_by_doc_id(docs).drop("copy_number")
    plan = _build_plan(docs, weights, volume, max_epochs, seed)
    copy_counts = checkpointed(
        plan.filter("copies > 0").selectExpr("doc_id", "copies AS copy_number")
    )
    sampled_docs = docs.join(broadcast_if_small(copy_counts), "doc_id")
    return sampled_docs.withColumn(
        "copy_number", F.explode(F.sequence(F.lit(1), "copy_number"))
    )
