"""Bloom filter join of wide rows to a large, rarely matched lookup, shuffling only likely matches.

A Bloom filter of the lookup's keys takes 1.5 bytes per key, so it can be broadcast even when the
lookup itself is far too large. It is a regular table of 64-bit words, built and probed with
DataFrame operations. Each key sets a few bits of one word (Putze, Sanders and Singler, 2007).
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_columns
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import IntSetting
from halfstar.sources.scratch import checkpoint, stage

# Maximum size of a filter shard, each of which is broadcast to every executor.
FILTER_LIMIT = IntSetting("spark.halfstar.filterLimitBytes", 128 * 1024 * 1024)

# Gives a false positive rate of about 1%.
_BITS_PER_KEY = 12
_MAX_BITS_SET_PER_KEY = 6
_BLOCK_WORDS = 64
_BLOCK_BITS = 64 * _BLOCK_WORDS

# Each shard costs one scan of the input. Beyond this limit, a full shuffle would be cheaper.
_MAX_SHARDS = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter checkpointed as ``(_block, _words)`` rows, with ``n_shards`` by block."""

    blocks: DataFrame
    keys: tuple[str, ...]
    n_blocks: int
    n_shards: int
    bits_set: int

    @classmethod
    def of(cls, lookup: Lookup) -> "BloomFilter":
        """Build a filter sized from the lookup's row count.

        A filter larger than ``FILTER_LIMIT`` is sharded. If it exceeds the shard limit too, it uses
        fewer bits per key, which raises the false positive rate but never causes false negatives.
        """
        spark = lookup.rows.sparkSession
        n_keys = max(lookup.n_rows, 1)
        shard_blocks = max(FILTER_LIMIT.of(spark) * 8 // _BLOCK_BITS, 1)
        n_blocks = min(
            math.ceil(n_keys * _BITS_PER_KEY / _BLOCK_BITS), _MAX_SHARDS * shard_blocks
        )
        bits_set = min(
            max(n_blocks * _BLOCK_BITS // (2 * n_keys), 1), _MAX_BITS_SET_PER_KEY
        )

        word_index, mask = _word_index_and_mask(lookup.keys, n_blocks, bits_set)
        zero_words_df = spark.range(n_blocks * _BLOCK_WORDS).selectExpr("id", "0L")
        blocks_df = (
            lookup.rows.select(*aliased_columns(word=word_index, bits=mask))
            .union(zero_words_df)
            .groupBy("word")
            .agg(*aliased_columns(bits="bit_or(bits)"))
            .groupBy(*aliased_columns(_block=f"word DIV {_BLOCK_WORDS}"))
            .agg(
                *aliased_columns(
                    _words="sort_array(collect_list(struct(word, bits))).bits"
                )
            )
        )
        n_shards = math.ceil(n_blocks / shard_blocks)
        return cls(checkpoint(blocks_df), lookup.keys, n_blocks, n_shards, bits_set)

    def test(self, df: DataFrame) -> DataFrame:
        """Add ``_passes`` without a shuffle. It is false only if the key is definitely absent."""
        word_index, mask = _word_index_and_mask(self.keys, self.n_blocks, self.bits_set)
        hashed_df = df.select("*", *aliased_columns(_word=word_index, _bits=mask))
        hashed_df = hashed_df.select(
            "*", *aliased_columns(_block=f"_word DIV {_BLOCK_WORDS}")
        )
        passes = aliased_columns(
            _passes=f"(_words[int(_word % {_BLOCK_WORDS})] & _bits) = _bits"
        )
        shard_id = F.col("_block") % self.n_shards
        shards = (self.blocks.where(shard_id == i) for i in range(self.n_shards))
        joined_dfs = (hashed_df.join(F.broadcast(shard), "_block") for shard in shards)
        return reduce(
            DataFrame.union, (part.select(*df.columns, *passes) for part in joined_dfs)
        )


def attach_with_bloom_filter(
    df: DataFrame, lookup: Lookup, how: str = "left"
) -> DataFrame:
    """Join like ``attach``, but shuffle only the rows that pass a Bloom filter."""
    if lookup.fits_broadcast():
        return attach(df, lookup, how=how)
    probed_df = BloomFilter.of(lookup).test(df)
    joined_df = attach(
        stage(probed_df.where("_passes").drop("_passes")), lookup, how=how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        probed_df.where("NOT _passes").drop("_passes"), allowMissingColumns=True
    )


def _word_index_and_mask(
    keys: tuple[str, ...], n_blocks: int, bits_set: int
) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and its bit mask within that word."""
    columns = ", ".join(keys)
    positions = (
        f"int(shiftright(xxhash64(1, {columns}), {6 * n}) & 63)"
        for n in range(bits_set)
    )
    return (
        f"pmod(xxhash64({columns}), {n_blocks * _BLOCK_WORDS}L)",
        " | ".join(f"shiftleft(1L, {position})" for position in positions),
    )
