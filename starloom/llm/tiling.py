"""Greedy string tiling of two word sequences by running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np

from starloom.llm.arrays import GOLDEN_GAMMA

_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


class _UnmarkedWords:
    """Words not yet covered by a tile, with prefix sums for computing any window's Karp-Rabin hash."""

    def __init__(self, words: np.ndarray, places: np.ndarray) -> None:
        self.words, self.places = words, places
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(len(words), _INVERSE))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all windows of ``length`` contiguous words."""
        starts = np.arange(len(self.words) - length + 1)
        starts = starts[
            self.places[starts + length - 1] - self.places[starts] == length - 1
        ]
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )


def _longest_match(
    item: _UnmarkedWords, doc: _UnmarkedWords, min_length: int, max_length: int
) -> int:
    """Binary search the inclusive range for the longest window length with a hash match. Return 0 if none."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        if set(item.windows(length)[1].tolist()).isdisjoint(
            doc.windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            best_length, min_length = length, length + 1
        length = (min_length + max_length) // 2
    return best_length


def greedy_tiles(
    item_words: np.ndarray,
    doc_words: np.ndarray,
    doc_positions: np.ndarray,
    min_match: int,
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, document start, length), longest first.

    The document may be given in fragments, as words with their ascending ``doc_positions``. Tiles never
    overlap. Ties in length are broken by the earliest position in the item, then in the document.
    """
    item = _UnmarkedWords(item_words, np.arange(len(item_words)))
    doc = _UnmarkedWords(doc_words, doc_positions)
    tiles, max_length = [], len(item_words)
    while length := _longest_match(
        item, doc, min_match, min(max_length, len(item.words), len(doc.words))
    ):
        item_starts, item_hashes = item.windows(length)
        doc_starts, doc_hashes = doc.windows(length)
        starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(doc_starts.tolist(), doc_hashes.tolist()):
            starts_by_hash[window_hash].append(start)
        item_unmarked = np.ones(len(item.words), bool)
        doc_unmarked = np.ones(len(doc.words), bool)
        for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            item_span = slice(start, start + length)
            while starts_by_hash[window_hash] and item_unmarked[item_span].all():
                doc_span = slice(
                    doc_start := starts_by_hash[window_hash].popleft(),
                    doc_start + length,
                )
                if doc_unmarked[doc_span].all() and np.array_equal(
                    item.words[item_span], doc.words[doc_span]
                ):
                    item_unmarked[item_span] = doc_unmarked[doc_span] = False
                    tiles.append(
                        (int(item.places[start]), int(doc.places[doc_start]), length)
                    )
        item = _UnmarkedWords(item.words[item_unmarked], item.places[item_unmarked])
        doc = _UnmarkedWords(doc.words[doc_unmarked], doc.places[doc_unmarked])
        max_length = length - 1
    return tiles
