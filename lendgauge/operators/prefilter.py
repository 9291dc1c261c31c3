"""Filter out rows with no matching join key before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.columns import aliased_columns

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Maximum filter size. Beyond it, more keys raise the false positive rate, which does not affect the join result.
MAX_WORDS = 1 << 22


def bloom_prefilter(df: DataFrame, build_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose `join_key` is in `build_df`, plus some false positives, using a broadcast Bloom filter of 64-bit words."""
    n_words = min(build_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = f"xxhash64(cast(`{join_key}` as {dict(df.dtypes)[join_key]}))"
    word_index = f"shiftrightunsigned({key_hash}, {6 * BITS_PER_KEY}) % {n_words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * bit}) & 63))"
        for bit in range(BITS_PER_KEY)
    )
    bloom_df = build_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word and (({bit_mask}) & ~_bits) = 0"),
        "left_semi",
    )
