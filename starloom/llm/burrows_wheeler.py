"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As Egidi and Manzini (2017) showed, it also yields the longest common
prefix (LCP) array and can skip rows that are already in their final position.

Strings are fragments of UTF-8 text, which never contains the byte 255. Each byte's symbol is its value plus one,
and symbol 0 is the string terminator. Terminators compare as distinct and sort in the order of their strings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, changes


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each 64-bit sort key packs the suffix position and as many ranks as fit."""
    num_symbols = len(symbols)
    bits = (num_symbols + 256).bit_length()
    ranks_per_key = 64 // bits - 1
    if ranks_per_key < 2:
        raise ValueError("a shard must be smaller than 2 MB")
    is_terminator = symbols == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, symbols + is_terminator.sum()
    ).astype(np.uint64)
    prefix_length = 1
    while True:
        keys = np.arange(num_symbols, dtype=np.uint64)
        for step in range(ranks_per_key):
            shifted_ranks = ranks[step * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks << bits * (ranks_per_key - step)
        keys.sort()
        suffix_array = (keys & ((1 << bits) - 1)).view(np.int64)
        is_new_rank = changes(keys >> bits)
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank, dtype=np.uint64)
        prefix_length *= ranks_per_key


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of the strings: the symbol preceding each suffix, in sorted suffix order."""
    symbols = np.insert(data + 1, offsets[1:], 0)
    return symbols[_build_suffix_array(symbols) - 1]


class BwtShards:
    """The concatenated BWTs of several shards. A *row* is a suffix, indexed consecutively across all shards."""

    def __init__(self, transforms: Sequence[np.ndarray]) -> None:
        shard_offsets = lengths_to_offsets([len(symbols) for symbols in transforms])
        rows_by_symbol = np.concatenate(
            [
                offset + np.argsort(shard, kind="stable")
                for offset, shard in zip(shard_offsets, transforms)
            ]
        )
        self.symbols = np.concatenate(transforms)
        self._initials = self.symbols[rows_by_symbol]
        self._longer = np.empty(len(rows_by_symbol), np.int64)
        self._longer[rows_by_symbol] = np.arange(len(rows_by_symbol))

    def positions(self, string_ends: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping back from each string's end."""
        suffix_starts = np.empty(len(self.symbols), np.int64)
        rows = np.flatnonzero(self._initials == 0)
        offsets = string_ends
        while len(rows):
            suffix_starts[rows] = offsets
            has_predecessor = self.symbols[rows] != 0
            rows = self._longer[rows[has_predecessor]]
            offsets = offsets[has_predecessor] - 1
        return suffix_starts

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sorted by their first ``depth`` symbols, and each row's LCP length with the previous row.

        ``symbols`` in that order form the merged BWT. Suffixes are never compared directly: each pass reads the shards'
        symbols in the current interleave and buckets the rows by symbol, extending the sorted prefix by one symbol.
        Adjacent rows that are split in pass ``n`` have an LCP of ``n``. Rows that are never split get ``depth``.
        """
        rows = np.argsort(self._initials, kind="stable")
        first_symbols = self._initials[rows]
        is_block_start = changes(first_symbols) | (first_symbols == 0)
        interleave = rows.copy()
        lcp = np.where(is_block_start, 0, depth)
        slots = np.arange(len(rows))
        is_tied = np.ones(len(rows), bool)
        for prefix_length in range(1, depth):
            block_ids = np.cumsum(is_block_start, dtype=np.int32)
            is_singleton = is_block_start & np.append(is_block_start[1:], True)
            resolved_indices = np.flatnonzero(is_singleton)
            interleave[slots[resolved_indices]] = rows[resolved_indices]
            if len(resolved_indices) == len(rows):
                return interleave, lcp
            is_tied[rows[resolved_indices]] = False
            slots = slots[~is_singleton]
            is_block_start = is_block_start[~is_singleton]

            rows = self._longer.take(rows)
            is_active = is_tied.take(rows)
            rows = rows[is_active]
            block_ids = block_ids[is_active]
            sort_order = np.argsort(self._initials.take(rows), kind="stable")
            rows = rows.take(sort_order)
            split_indices = np.flatnonzero(
                changes(block_ids.take(sort_order)) & ~is_block_start
            )
            lcp[slots[split_indices]] = prefix_length
            is_block_start[split_indices] = True
        interleave[slots] = rows
        return interleave, lcp
