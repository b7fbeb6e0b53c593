"""Tests for the quality classifier and its site priors. The low-quality text and toxic term ``grobnak`` are synthetic."""

from random import Random

import pytest

from starloom.llm.corpus import read_corpus_table
from starloom.llm.site_quality import (
    URL_HOST,
    URL_PATH,
    QualitySettings,
    classify_quality,
    drop_low_quality,
    site_posteriors,
)
from starloom.sources.scratch import create_literal_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def labels(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, quality int, toxic int")
    )


def compute_posteriors(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return collect_by_doc_id(
        site_posteriors(
            create_literal_df(
                spark,
                rows_with_ids,
                "doc_id bigint, host bigint, path bigint, evidence double",
            )
        )
    )


def test_holdout_predictions_match_labels(spark, large_sample):
    labels_df = read_corpus_table(spark, large_sample, "labels")
    predictions_df = classify_quality(
        read_corpus_table(spark, large_sample, "documents"),
        labels_df.filter("doc_id % 3 > 0"),
    )
    predictions = collect_by_doc_id(predictions_df)
    holdout_rows = labels_df.filter("doc_id % 3 = 0").collect()
    for label, min_accuracy in (((1, 0), 0.99), ((0, 0), 0.98), ((1, 1), 0.95)):
        label_matches = [
            predictions[row.doc_id].kept == (label == (1, 0))
            for row in holdout_rows
            if (row.quality, row.toxic) == label
        ]
        assert sum(label_matches) >= min_accuracy * len(label_matches) > 0, label


def test_uncertain_documents_follow_site_prior_weighted_by_sample_size(spread):
    rng = Random(14)
    quality_rates = {
        (host, path): rng.betavariate(2, 2)
        for host in range(10, 40)
        for path in range(3)
    }
    quality_rates |= {
        (host, path): 0.97 - 0.94 * (host % 2)
        for host in range(40, 60)
        for path in range(3)
    }
    quality_rates |= {
        (1, 0): 0.95,
        (1, 1): 0.95,
        (1, 2): 0.05,
        (2, 0): 0.05,
        (2, 1): 0.05,
    }
    rows = [
        (1, 0, 0.4),
        (1, 2, 0.6),
        (1, 9, 0.5),
        (2, 9, 0.5),
        (3, 0, 0.5),
        (4, 0, 0.5),
        (2, 0, 0.999),
        (4, 0, 0.0),
    ]
    rows += [
        (*site, float(rng.random() < rate))
        for site, rate in quality_rates.items()
        for _ in range(60)
    ]
    posteriors = compute_posteriors(spread, rows)
    (
        good_path,
        bad_path,
        good_host,
        bad_host,
        unknown_host,
        sparse_host,
        high_confidence,
    ) = (posteriors[doc_id].quality for doc_id in range(7))
    assert good_path > 0.8 and bad_path < 0.25 and high_confidence > 0.9
    assert (
        bad_host < sparse_host < unknown_host < good_host
        and unknown_host == pytest.approx(0.5)
    )


def test_random_site_variation_has_little_effect_on_posteriors(spark):
    rng = Random(15)
    posteriors = compute_posteriors(
        spark, [(n % 400, n % 3, rng.random()) for n in range(4000)]
    )
    assert max(abs(row.quality - row.evidence) for row in posteriors.values()) < 0.05


def test_edge_case_rows_and_labels(spark):
    rng = Random(16)
    text_generators = [
        lambda: generate_text(rng, 50),
        lambda: "$$ ".join(words(rng, 50)),
        lambda: f"{generate_text(rng, 50)} Grobnak!",
    ]
    rows = [
        (n, text_generators[n % 3](), *rng.choices(["a", "b", None], k=2))
        for n in range(240)
    ]
    rows += [
        rows[0],
        (None, "no id"),
        (240, generate_text(rng, 100_000)),
        (241, None),
        (242, ""),
    ]
    label_rows = [(n, int(n % 3 != 1), int(n % 3 == 2)) for n in range(200)]
    label_rows += [
        (1, 1, 0),
        (None, 0, 1),
        (999, 0, 0),
        (201, None, None),
        (241, 0, None),
        (242, 0, 0),
    ]
    docs = documents(spark, rows)
    settings = QualitySettings(max_examples=190)
    filtered_df = drop_low_quality(docs, labels(spark, label_rows), settings)
    assert filtered_df.columns == docs.columns
    assert sorted(collect_by_doc_id(filtered_df)) == list(range(0, 241, 3))


def test_nothing_is_rejected_without_examples_of_both_classes(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    assert drop_low_quality(docs, labels(spark, [])).count() == 2
    assert drop_low_quality(docs, labels(spark, [(1, 0, 0)])).count() == 2
    assert (
        classify_quality(documents(spark, []), labels(spark, [(1, 0, 0)])).count() == 0
    )


def test_extracts_host_and_path_from_urls(spark):
    urls_df = create_literal_df(
        spark,
        [("https://Blog.example.com/en/1?a=b",), ("no url",), (None,)],
        "url string",
    )
    assert urls_df.selectExpr(URL_HOST, URL_PATH).collect() == [
        ("blog.example.com", "en"),
        (None, None),
        (None, None),
    ]
