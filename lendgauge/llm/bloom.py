"""A blocked Bloom filter, built and probed with Spark expressions.

See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007). Each key hashes to one 512-bit
block (a cache line) and sets one bit in each of its eight words. Blocks are stored one per row, so building the filter
is a bitwise OR aggregation, and a probe is a single table lookup.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.sources.scratch import materialize

WORDS_PER_BLOCK = 8
# 16 bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast bitset at 64 MiB. Above 33 million keys, false positives increase; false negatives never occur.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `n_blocks` blocks. `blocks` stores the index and words of each non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from the `key` column of a materialized DataFrame."""
        n_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, max_blocks)
        words = F.array(*(F.bit_or(_bit_mask(i)) for i in range(WORDS_PER_BLOCK)))
        blocks_df = (
            _with_hash_and_block(keys_df, n_blocks)
            .groupBy("block")
            .agg(words.alias("words"))
        )
        return cls(materialize(blocks_df, "bloom-filter"), n_blocks)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`, without a shuffle.

        Both results have the columns `key` and `row`, a struct of the input columns.
        """
        hashed_df = _with_hash_and_block(
            df.select(F.explode(F.array(key)).alias("key"), F.struct("*").alias("row")),
            self.n_blocks,
        )
        probed_df = hashed_df.join(F.broadcast(self.blocks), "block", "left")
        bit_checks = [
            F.col("words")[i].bitwiseAND(_bit_mask(i)) != 0
            for i in range(WORDS_PER_BLOCK)
        ]
        is_hit = F.least(*bit_checks).eqNullSafe(True)
        return probed_df.filter(is_hit).select("key", "row"), probed_df.filter(
            ~is_hit
        ).select("key", "row")


def _with_hash_and_block(df: DataFrame, n_blocks: int) -> DataFrame:
    hashed_df = df.withColumn("hash", F.xxhash64("key"))
    return hashed_df.withColumn("block", F.pmod(F.xxhash64("hash"), n_blocks))


def _bit_mask(word_index: int) -> Column:
    """Return the key's single-bit mask for one word of its block, selected by six bits of the hash."""
    return F.expr(f"shiftleft(1L, int(shiftright(hash, {6 * word_index}) & 63))")
