"""Vectorized extraction of words and word n-grams as 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    get_bytes_and_offsets,
    expand_group_indices,
    count_unique_values,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WORD_BYTE = np.array([not bytes([code]).isspace() for code in range(256)])
_IS_TERM_BYTE = np.array([code > 127 or bytes([code]).isalnum() for code in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_BAG_KEY_BITS = 52


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans the slice ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class BagsOfWords(NamedTuple):
    """The distinct keys of each text in a batch, sorted within the text, with their frequencies."""

    keys: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def _split(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    in_word = is_word_byte.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words(
        data,
        starts,
        lengths,
        hash_spans(data, starts, lengths),
        np.searchsorted(starts, offsets),
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace into lowercase words, keeping punctuation."""
    return _split(texts, _IS_WORD_BYTE)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms, so that case and punctuation are ignored."""
    return _split(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " "), _IS_TERM_BYTE
    )


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and first word index of every n-gram of ``size`` words within a text."""
    text_indices, positions = expand_group_indices(
        np.maximum(np.diff(offsets) - size + 1, 0)
    )
    starts = offsets[text_indices] + positions
    num_windows = max(len(hashes) - size + 1, 0)
    rolling_hashes = hashes[:num_windows].copy()
    for shift in range(1, size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[shift : shift + num_windows]
    return mix64(rolling_hashes[starts]), text_indices, starts


def build_bags_of_words(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> BagsOfWords:
    """Count hashes per text, for up to 4,096 texts. The keys are the hashes' upper 52 bits."""
    packed, counts = count_unique_values(
        text_indices.view(np.uint64) << _BAG_KEY_BITS | hashes >> (64 - _BAG_KEY_BITS)
    )
    offsets = np.searchsorted(
        (packed >> _BAG_KEY_BITS).view(np.int64), np.arange(num_texts + 1)
    )
    return BagsOfWords(packed & ((1 << _BAG_KEY_BITS) - 1), counts, offsets)
