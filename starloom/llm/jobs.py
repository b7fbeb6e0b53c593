"""Jobs that run the corpus operators with production settings on the full tables in a source directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.chat import render_per_speaker
from starloom.llm.corpus import read_corpus_table
from starloom.llm.decontamination import detect_contamination
from starloom.llm.language_model import compute_backoff_scores
from starloom.llm.mixing import plan_mix
from starloom.llm.near_duplicates import find_near_duplicate_classes
from starloom.llm.quality_rules import BASE_RULES, apply_rules
from starloom.llm.repeated_spans import remove_repeated_spans
from starloom.llm.secret_scan import NOVEL_KIND, PATTERNS, find_secrets, format_spans
from starloom.llm.site_quality import classify_quality
from starloom.llm.token_counts import count_tokens

MIX = {"weights": (3, 1, 2), "volume": 1.5, "max_epochs": 2}
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    return plan_mix(read_corpus_table(spark, sf_dir, "documents"), **MIX)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return detect_contamination(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte spans and return per-document removal counts and a digest of the rest."""
    return remove_repeated_spans(
        read_corpus_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant, with a loss mask."""
    return render_per_speaker(read_corpus_table(spark, sf_dir, "conversations"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class, using five-word shingles and a similarity of at least 0.8."""
    return find_near_duplicate_classes(read_corpus_table(spark, sf_dir, "documents"))


def trigram_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return compute_backoff_scores(read_corpus_table(spark, sf_dir, "documents"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts by kind, a digest of known-format spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(NOVEL_KIND),
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a length or repetition rule, and whether it passes all rules."""
    base_rule_names = F.lit([rule.name for rule in BASE_RULES])
    return apply_rules(read_corpus_table(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each document for quality and toxicity, using its source as the host and its language as the path."""
    return classify_quality(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(read_corpus_table(spark, sf_dir, "documents"), TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
