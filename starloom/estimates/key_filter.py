"""A blocked Bloom filter of warehouse keys, stored as a table so that it scales beyond one machine.

Each key sets eight bits in a single 256-bit block, so building is one aggregation and probing is one
join. A block and its index take 40 bytes and hold 16 keys, or 2.5 bytes per key, for a false positive
rate of about 1 in 500. There are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.store import TableStore

FILTER_TABLE = "key_filter"
KEYS_PER_BLOCK = 16

_WORDS = range(4)
_KEY_COLUMNS_SQL = "key_type, key_value"


def _with_bloom_bits(keys: DataFrame, block_count: int) -> DataFrame:
    """Add each key's ``block`` index and a two-bit mask for each word in the block."""
    masks = (
        f"shiftleft(1L, int(draw >> {12 * word} & 63)) | shiftleft(1L, int(draw >> {12 * word + 6} & 63)) AS mask{word}"
        for word in _WORDS
    )
    hashed = keys.selectExpr(
        "*",
        f"pmod(xxhash64(1, {_KEY_COLUMNS_SQL}), {block_count}) AS block",
        f"xxhash64(2, {_KEY_COLUMNS_SQL}) AS draw",
    )
    return hashed.selectExpr("*", *masks)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over (``key_type``, ``key_value``) pairs."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, keys: DataFrame) -> KeyBloomFilter:
        """Build a filter from ``keys``, which may contain duplicates."""
        key_count = keys.agg(
            F.expr(f"approx_count_distinct(xxhash64({_KEY_COLUMNS_SQL}))")
        ).first()[0]
        block_count = key_count // KEYS_PER_BLOCK + 1
        words = (F.bit_or(f"mask{word}").alias(f"word{word}") for word in _WORDS)
        return cls(
            _with_bloom_bits(keys, block_count).groupBy("block").agg(*words),
            block_count,
        )

    @classmethod
    def stored_in(cls, store: TableStore) -> KeyBloomFilter:
        """Load the filter previously saved to ``store``."""
        return cls(store.read(FILTER_TABLE), store.note(FILTER_TABLE))

    def save(self, store: TableStore) -> None:
        """Replace the store's filter with this one."""
        store.commit(
            store.prepare(FILTER_TABLE, self.blocks),
            notes={FILTER_TABLE: self.block_count},
        )

    def screen(self, keys: DataFrame) -> DataFrame:
        """Probe the filter and add ``maybe_known``, which is false only for keys that are definitely absent."""
        all_bits_set = " AND ".join(
            f"word{word} & mask{word} <=> mask{word}" for word in _WORDS
        )
        probed = lookup(_with_bloom_bits(keys, self.block_count), self.blocks, "block")
        return probed.selectExpr(*keys.columns, f"{all_bits_set} AS maybe_known")
