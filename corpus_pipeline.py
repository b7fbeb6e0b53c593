"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels`` and ``benchmark``, and processes the
previous stage's full output. Stages preserve all input columns. Null text is treated as empty, rows without a
``doc_id`` are dropped, rows with the same ``doc_id`` count as one document, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_corpus_table
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jobs import MIX
from starloom.llm.mixing import mix_sources
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.secret_scan import redact_secrets
from starloom.llm.site_quality import drop_low_quality
from starloom.sources.scratch import scratch_folder, scratch_scope


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier flags as low quality or toxic."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies get a ``copy_number``."""
    return mix_sources(docs, **MIX)


STAGES = [
    ("quality_classifier", keep_sound),
    ("near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
