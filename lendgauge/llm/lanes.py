"""Route n-grams to filter shards using a bounded number of shuffle rows.

The numbers of text batches and shards both grow with the corpus, so one row per (batch, shard) pair would scale
quadratically. Instead, each batch emits one row per contiguous shard range (the `lane` column), with at most `fan_out`
ranges. When a range spans several shards, an intermediate stage (a relay) rebatches its rows and repartitions them into
narrower ranges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lendgauge.llm.arrays import as_blobs, distinct, from_blobs, find_run_starts
from lendgauge.llm.frequency_filter import hashes_to_keys, keys_to_shards

# Each binary column is a packed array.
SHARD_RANGE_SCHEMA = "lane bigint, tokens binary, phrases binary"
# Each relay group receives about this many shards' worth of data, regardless of the range width.
SHARDS_PER_RELAY = 16
# Fixed per-row overhead, so that empty rows also count toward the batch size.
_ROW_BYTES = 16


@dataclass(frozen=True)
class ShardRanges:
    """A partitioning of a filter's `n_shards` shards into contiguous ranges of `width` shards."""

    n_shards: int
    width: int

    def pack(self, tokens: np.ndarray, phrases: np.ndarray) -> pa.RecordBatch:
        """Pack the sorted `tokens` and `phrases` into one row per non-empty shard range."""
        assignments = [
            keys_to_shards(keys) // self.width
            for keys in (hashes_to_keys(tokens, self.n_shards), phrases)
        ]
        range_ids = distinct(
            np.concatenate([ids[find_run_starts(ids)] for ids in assignments])
        )
        n_tokens, n_phrases = (
            np.diff(ids.searchsorted(range_ids, "right"), prepend=0)
            for ids in assignments
        )
        packed = as_blobs(tokens, n_tokens), as_blobs(
            phrases.astype(self._phrase_type), n_phrases
        )
        return pa.record_batch([range_ids, *packed], ["lane", "tokens", "phrases"])

    def unpack(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a batch into concatenated token and phrase arrays."""
        phrases = from_blobs(batch["phrases"], self._phrase_type)
        if self.width == 1:
            phrases = (
                np.repeat(
                    batch["lane"].to_numpy().view(np.uint64), self.lengths(batch)[1]
                )
                << 32
                | phrases
            )
        return from_blobs(batch["tokens"], np.uint64), phrases

    def lengths(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token and phrase counts of each packed row."""
        token_bytes, phrase_bytes = (
            pc.binary_length(batch[name]).to_numpy() for name in ("tokens", "phrases")
        )
        return token_bytes // 8, phrase_bytes // np.dtype(self._phrase_type).itemsize

    def at_relays(self, packed_df: DataFrame) -> GroupedData:
        """Group packed rows by shard range, salting the key to bound the group size."""
        salt = F.pmod(
            F.xxhash64("tokens", "phrases"), F.lit(-(-self.width // SHARDS_PER_RELAY))
        )
        return packed_df.withColumn("relay", salt).groupBy("lane", "relay")

    @property
    def _phrase_type(self) -> type:
        """The dtype of packed phrase keys. Single-shard ranges omit the redundant shard ID in the high 32 bits."""
        return np.uint32 if self.width == 1 else np.uint64


def plan_shuffles(n_shards: int, fan_out: int) -> list[ShardRanges]:
    """Plan the fewest shuffle stages with a uniform branching factor, from the widest ranges down to single shards."""
    n_stages = next(n for n in count(1) if fan_out**n >= n_shards)
    branching_factor = next(
        factor for factor in count(1) if factor**n_stages >= n_shards
    )
    return [
        ShardRanges(n_shards, branching_factor**level)
        for level in reversed(range(n_stages))
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, splitting after each row where the running size of `columns` reaches another `target_bytes`."""
    pending, carryover_bytes = [], 0
    for batch in filter(len, batches):
        row_sizes = (
            sum(
                pc.binary_length(batch[name]).to_numpy().astype(np.int64)
                for name in columns
            )
            + _ROW_BYTES
        )
        cumulative_bytes = carryover_bytes + np.cumsum(row_sizes)
        start = 0
        for end in (
            np.flatnonzero(np.diff(cumulative_bytes // target_bytes, prepend=0)) + 1
        ):
            output_batch = pa.concat_batches([*pending, batch[start:end]])
            pending = []
            start = end
            yield output_batch
        if start < len(batch):
            pending.append(batch[start:])
        carryover_bytes = cumulative_bytes[-1] % target_bytes
    if pending:
        yield pa.concat_batches(pending)
