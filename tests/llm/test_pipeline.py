"""Tests for each stage of the corpus pipeline. The low-quality text and the password are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from starloom.sources.scratch import create_literal_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    words,
)


def write_corpus(spark, folder, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_literal_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    create_literal_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = Random(19)
    benchmark_text = generate_text(rng, 30)
    texts = {n: generate_text(rng, rng.randint(60, 140)) for n in range(100)}
    texts |= {n: "## ".join(words(rng, 100)) for n in range(100, 130)}
    texts |= {
        200: texts[0],
        201: apply_random_edits(rng, texts[1], 1),
        202: f"{generate_text(rng, 60)} {benchmark_text}",
    }
    texts |= {203: f"{generate_text(rng, 100)} password=abcdefgh", 204: None, 205: ""}
    rows = [
        (doc_id, text, "en", rng.choice(["a", "b", None]))
        for doc_id, text in texts.items()
    ]
    labels = [(n, int(n < 100), 0) for n in range(0, 130, 2)] + [
        (204, 0, 0),
        (205, 0, 0),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[5], (None, benchmark_text)],
        labels,
        [(1, benchmark_text)],
    )


def test_each_stage_affects_only_its_target_documents(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    columns, doc_ids_per_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, planted).write.parquet(f"{planted}/{name}")
        docs = spark.read.parquet(f"{planted}/{name}")
        assert docs.columns == columns
        doc_ids_per_stage.append(sorted(collect_by_doc_id(docs)))
    assert doc_ids_per_stage == [
        [*range(100), *extra_ids]
        for extra_ids in ([200, 201, 202, 203], [202, 203], [203], [203])
    ]
    cleaned = collect_by_doc_id(docs)
    assert cleaned[203].text.endswith(" password=[REDACTED]") and cleaned[
        203
    ].n_chars == len(cleaned[203].text)

    mixed_rows = corpus_pipeline.run(spark, planted).collect()
    assert all(
        row[:-1] == cleaned[row.doc_id][:] and row.copy_number in (1, 2)
        for row in mixed_rows
    )
    word_count = sum(len(row.text.split()) for row in cleaned.values())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * word_count, rel=0.03
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).count()
        == 0
    )
