"""Tests for the quality rules. The low-quality texts are synthetic."""

import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq

from starloom.llm import jobs
from starloom.llm.quality_rules import RULES, Rule, apply_rules
from starloom.llm.words import WORD_PATTERN
from tests.comparison import assert_tables_equal
from tests.llm.corpora import (
    VOCABULARY,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    generate_text,
    run_reference_sql,
    words,
)


def reference_counts(text):
    tokens = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    rng = Random(12)
    fragments = ["a "] * 30 + ["😀 ", "\n", "\n", "\r\n", "\x0b", " ", " ", "<#> "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(500)]
    texts += [
        None,
        "a " * 8,
        "a " * 9,
        "x" * 500_000,
        generate_text(rng, 60_000) * 2,
        "a " * 100_000,
    ]
    actual = collect_by_doc_id(apply_rules(documents(spark, enumerate(texts))))
    assert [actual[doc_id][1:6] for doc_id in range(len(texts))] == [
        reference_counts(text or "") for text in texts
    ]


def test_each_rule_flags_only_its_target_text(spark):
    rng = Random(13)
    failing_texts = {
        "too_short": generate_text(rng, 19),
        "repeated_passages": f"{generate_text(rng, 20)} " * 2,
        "word_length": " ".join(
            word * 4 if len(word) > 3 else word for word in words(rng, 60)
        ),
        "symbols": "# ".join(words(rng, 60)) + " of the",
        "capitals": generate_text(rng, 60).upper() + " of the",
        "few_letters": " 12 ".join(words(rng, 60)),
        "few_stop_words": " ".join(rng.sample(VOCABULARY, 60)),
        "stutter": " ".join(f"{word} {word}" for word in words(rng, 60)),
        "repeated_lines": generate_text(rng, 60) + "\nagain" * 5,
        "bullet_lines": "".join(f"- {generate_text(rng, 9)}\n" for _ in range(9)),
        "ellipsis_lines": "".join(f"{generate_text(rng, 9)}...\n" for _ in range(9)),
    }
    assert list(failing_texts) == [rule.name for rule in RULES]
    actual = collect_by_doc_id(
        apply_rules(
            documents(
                spark, enumerate([*failing_texts.values(), generate_text(rng, 20)])
            )
        )
    )
    assert [actual[doc_id].failed_rules for doc_id in sorted(actual)] == [
        *([name] for name in failing_texts),
        [],
    ]
    assert [doc_id for doc_id, row in actual.items() if row.kept] == [
        len(failing_texts)
    ]


def test_custom_rules_on_edge_case_rows(spark):
    docs = documents(
        spark, [(1, "a# b"), (1, "a# b"), (None, "a# b#", None, None), (2, None)]
    )
    result_df = apply_rules(
        docs, [Rule("symbols", "n_symbols", "n_words", most=0.5)]
    ).select("doc_id", "kept")
    assert Counter(map(tuple, result_df.collect())) == {
        (1, True): 2,
        (None, False): 1,
        (2, True): 1,
    }
    assert (
        apply_rules(docs).where("kept").count()
        == apply_rules(documents(spark, [])).count()
        == 0
    )


def test_job_matches_reference_sql_and_labels(spark, sample):
    result_df = jobs.rule_verdicts(spark, sample)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(result_df))
    assert_tables_equal(
        result_df.drop("kept", "failed_rules"), run_reference_sql(sample, "rule_counts")
    )
    actual = collect_by_doc_id(result_df)
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    label_matches = [
        actual[row["doc_id"]].kept == row["quality"]
        for row in labels
        if actual[row["doc_id"]].n_words >= 20
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
