"""Tests that chunked tokenization matches the tokenizer libraries' output for the full text."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import jobs
from starloom.llm.token_counts import Chunking, count_tokens, encode_texts
from tests.llm.corpora import collect_by_doc_id, documents, generate_text, read_texts


def load_reference_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("chunking", [Chunking(7, 1), Chunking(50, 30), Chunking()])
@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_texts_match_reference_across_chunk_sizes(spark, name, chunking):
    rng = Random(17)
    fragments = [
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\n\n ",
        "'",
        "'ll",
        "re",
        "the",
        "é",
        "é",
        "😀",
        "漢字",
        "123",
        "...",
        "İ",
    ]
    fragments += ["<|endoftext|>", "<|endof", "<s>", "a" * 90, " " * 70, " ", "▁", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(400)]
    texts += ["a" * 3000, " " * 3000, "ab" * 900 + " end", generate_text(rng, 400)]
    actual = collect_by_doc_id(
        encode_texts(documents(spark, enumerate(texts)), name, chunking)
    )
    encode = load_reference_encoder(name)
    assert [
        text for doc_id, text in enumerate(texts) if actual[doc_id].ids != encode(text)
    ] == []


def test_edge_case_rows(spark):
    long_text = generate_text(Random(18), 100_000) + "x" * 100_000 + " end"
    rows = [(1, None, None, None), (2, ""), (3, "é"), (3, "é"), (None, long_text)]
    actual = Counter(
        map(tuple, count_tokens(documents(spark, rows), jobs.TOKENIZER).collect())
    )
    expected_long_row = (
        None,
        len(long_text.encode()),
        len(load_reference_encoder(jobs.TOKENIZER)(long_text)),
    )
    assert actual == {(1, 0, 0): 1, (2, 0, 0): 1, (3, 2, 1): 2, expected_long_row: 1}
    assert count_tokens(documents(spark, []), jobs.TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        count_tokens(documents(spark, []), "vocabulary.txt")


def test_job_counts_match_full_text_tokenization(spark, sample):
    actual = collect_by_doc_id(jobs.token_counts(spark, sample))
    encode = load_reference_encoder(jobs.TOKENIZER)
    for doc_id, text in read_texts(sample).items():
        assert actual[doc_id][1:] == (
            len(text.encode()),
            token_count := len(encode(text)),
            token_count > 1024,
        )
