"""Bounded sampling of classifier training data, deterministic across runs and retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def oversample_by_hash(
    df: DataFrame, key_columns: list[str], fraction: Column | float
) -> DataFrame:
    """Hash `key_columns` into a `lot` column and keep about `2 * fraction` of the rows, those with the lowest hashes.

    The caller takes the exact sample size by `lot`. Prefiltering keeps that step small regardless of input size.
    """
    hashed_df = df.withColumn("lot", F.shiftrightunsigned(F.xxhash64(*key_columns), 1))
    return hashed_df.filter(F.col("lot") / 2.0**63 < 2 * fraction)
