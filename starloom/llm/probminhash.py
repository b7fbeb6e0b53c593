"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash sketches (Ertl, 2020).

A shingle's weight is ``1 + log(count)``, where ``count`` is its frequency in the text. If neither text repeats a
shingle, the probability Jaccard similarity equals the standard Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    expand_group_indices,
)
from starloom.llm.words import BagsOfWords, build_bags_of_words, ngrams, split_words


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> BagsOfWords:
    """Build a bag of word shingles per text. Short texts, including empty ones, are padded to a single shingle."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    pad_lengths = np.maximum(shingle_size - word_counts, 0)
    padded_hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
    shingles, text_idx, _ = ngrams(
        padded_hashes, lengths_to_offsets(word_counts + pad_lengths), shingle_size
    )
    return build_bags_of_words(shingles, text_idx, len(texts))


def counts_to_weights(counts: np.ndarray) -> np.ndarray:
    """Convert shingle counts to sublinear term frequency weights."""
    return 1 + np.log(counts)


def probability_jaccard(
    keys_x: np.ndarray, weights_x: np.ndarray, keys_y: np.ndarray, weights_y: np.ndarray
) -> float:
    """Return the sum, over shared keys ``i``, of ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all keys j)``.

    Keys must be in ascending order. Sorting the shared keys by ``x / y`` reduces the inner sums to prefix sums.
    """
    match_idx = np.minimum(np.searchsorted(keys_y, keys_x), len(keys_y) - 1)
    is_shared = keys_y[match_idx] == keys_x
    x = weights_x[is_shared]
    y = weights_y[match_idx[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sums = weights_x.sum() - np.cumsum(x)
    y_prefix_sums = weights_y.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


def compute_similarity_upper_bounds(
    shingles: BagsOfWords, query_idx: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the query text's similarity to each candidate. Bounds are exact if no shingle repeats.

    Each bound is the similarity with all shared shingles merged into one, since merging never lowers similarity.
    """
    query_slice = slice(*shingles.bounds[query_idx : query_idx + 2])
    candidate_idx, positions = expand_group_indices(
        np.diff(shingles.bounds)[candidates]
    )
    entries = shingles.bounds[candidates][candidate_idx] + positions
    keys = shingles.keys[entries]
    x = counts_to_weights(shingles.counts[query_slice])
    y = counts_to_weights(shingles.counts[entries])
    match_idx = (
        pc.index_in(keys, pa.array(shingles.keys[query_slice]))
        .fill_null(len(x))
        .to_numpy()
    )
    x_overlap = np.bincount(candidate_idx, np.append(x, 0)[match_idx]) / x.sum()
    y_overlap = np.bincount(candidate_idx, y * (match_idx < len(x))) / np.bincount(
        candidate_idx, y
    )
    return (
        x_overlap
        * y_overlap
        / np.maximum(
            x_overlap + y_overlap - x_overlap * y_overlap, np.finfo(float).tiny
        )
    )


def compute_sketches(shingles: BagsOfWords, n_registers: int) -> np.ndarray:
    """Compute one hash per text and register. Two texts match in a register with probability equal to their similarity.

    Each shingle generates arrivals from a Poisson process seeded by its hash, with its weight as the rate. Each
    arrival is assigned to a random register, which keeps the shingle with the earliest arrival. A shingle stops
    once its arrival time reaches the maximum over its text's registers, so a text costs about
    ``n_shingles + n_registers * log(n_registers)`` arrivals instead of ``n_shingles * n_registers``.
    """
    n_texts = len(shingles.bounds) - 1
    text_idx, _ = expand_group_indices(np.diff(shingles.bounds))
    seeds = mix64(shingles.keys)
    weights = counts_to_weights(shingles.counts)
    batch_sizes = np.ceil(
        n_registers * weights / np.bincount(text_idx, weights)[text_idx]
    ).astype(np.int64)
    min_times = np.full(n_texts * n_registers, np.inf)
    register_seeds = np.zeros(n_texts * n_registers, np.uint64)
    # Track time in integer ticks so that a shingle's arrivals do not depend on the other texts in the batch.
    last_ticks = np.zeros(len(seeds), np.int64)
    iteration = 0
    while len(seeds):
        shingle_idx, draw_idx = expand_group_indices(batch_sizes)
        arrival_seeds = seeds[shingle_idx]
        draws = mix64(
            arrival_seeds
            + (draw_idx + (iteration * batch_sizes)[shingle_idx]).view(np.uint64)
            * GOLDEN_GAMMA
        )
        interarrival_ticks = (
            np.log(((draws >> 32).view(np.int64) + 0.5) / 2**32) * -(2**32)
        ).astype(np.int64)
        cumulative_ticks = lengths_to_offsets(interarrival_ticks)
        batch_offsets = lengths_to_offsets(batch_sizes)
        ticks = (
            cumulative_ticks[1:]
            + (last_ticks - cumulative_ticks[batch_offsets[:-1]])[shingle_idx]
        )
        arrival_times = ticks / weights[shingle_idx]
        register_idx = (text_idx * n_registers)[shingle_idx] + (
            (draws & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_times, register_idx, arrival_times)
        earliest_idx = np.flatnonzero(min_times[register_idx] == arrival_times)
        register_seeds[register_idx[earliest_idx]] = arrival_seeds[earliest_idx]

        last_idx = batch_offsets[1:] - 1
        active = np.flatnonzero(
            arrival_times[last_idx]
            < min_times.reshape(n_texts, n_registers).max(axis=1)[text_idx]
        )
        seeds = seeds[active]
        weights = weights[active]
        text_idx = text_idx[active]
        batch_sizes = batch_sizes[active]
        last_ticks = ticks[last_idx[active]]
        iteration = iteration + 1
    return mix64(
        register_seeds.reshape(n_texts, n_registers)
        + np.arange(n_registers, dtype=np.uint64)
    )
