"""A log-frequency Bloom filter: approximate counts in a few bits per key, without storing the keys.

See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). A count c is quantised to the level
1 + floor(log2 c), and the key is inserted once for each level from 1 up to that. A lookup probes successive levels
until one misses. The level is never underestimated, and the probability of overestimating it by d decays exponentially
in d.

The filter is partitioned into shards, each an independent filter that a single task can build. A key is a shard ID
followed by 32 hash bits. Across a shard's million keys, the collision rate of those bits is far below the filter's own
false positive rate, so only they need to be sent to the shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from lendgauge.llm.arrays import GOLDEN_GAMMA, find, mix64

# Gives a false positive rate of about 1% per probe.
BITS_PER_INSERTION = 10
# A probe reads this many 64-bit words and tests three bits in each. Keep it low: nearly every read is a cache miss.
WORDS_PER_PROBE = 2
MAX_LEVEL = 63

_LOW_32_BITS_MASK = (1 << 32) - 1
_PATTERN_BITS = 12
_THREE_BIT_MASKS = np.array(
    [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 3)], np.uint64
)
_PATTERNS = _THREE_BIT_MASKS[np.argsort(mix64(_THREE_BIT_MASKS))[: 1 << _PATTERN_BITS]]


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to logarithmic levels."""
    return np.frexp(counts)[1]


def dequantise_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    return np.where(levels > 0, 0.75 * np.exp2(levels, dtype=float) - 0.5, 0)


def hashes_to_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Convert uniformly distributed 64-bit hashes to filter keys. Sorted hashes yield keys sorted by shard."""
    shards = (hashes >> 32) * n_shards >> 32
    return (shards << 32) | (hashes & _LOW_32_BITS_MASK)


def keys_to_shards(keys: np.ndarray) -> np.ndarray:
    """Return the shard ID of each key."""
    return (keys >> 32).view(np.int64)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's bit array, sized for the given distinct keys. Only the low 32 bits of each key are used."""
    levels = quantise_counts(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for word_indices, bitmasks in _iter_probes(keys, level, len(words)):
            np.bitwise_or.at(words, word_indices, bitmasks)
    return words.tobytes()


@dataclass(frozen=True)
class FrequencyFilter:
    """A filter holding some or all of `n_shards` shards, with their sorted IDs and offsets and sizes in `words`."""

    n_shards: int
    shards: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level by repeated membership probes. The level is 0 if the key or its shard is missing."""
        levels = np.zeros(len(keys), np.uint8)
        has_shard, shard_indices = find(self.shards, keys_to_shards(keys))
        active_indices = np.flatnonzero(has_shard)
        for level in range(1, MAX_LEVEL + 1):
            if not len(active_indices):
                break
            hits = np.flatnonzero(
                self._contains(keys[active_indices], level, shard_indices)
            )
            active_indices = active_indices[hits]
            shard_indices = shard_indices[hits]
            levels[active_indices] = level
        return levels

    def _contains(
        self, keys: np.ndarray, level: int, shard_indices: np.ndarray
    ) -> np.ndarray:
        starts = self.starts[shard_indices]
        is_present = np.ones(len(keys), bool)
        for word_indices, bitmasks in _iter_probes(
            keys, level, self.sizes[shard_indices].view(np.uint64)
        ):
            is_present &= (self.words[starts + word_indices] & bitmasks) == bitmasks
        return is_present


def _iter_probes(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bitmasks for the keys at one level, rehashing multiplicatively for each word."""
    hashes = mix64(keys << 32 | level)
    for _ in range(WORDS_PER_PROBE):
        hashes *= GOLDEN_GAMMA
        bitmasks = _PATTERNS[(hashes << 32 >> (64 - _PATTERN_BITS)).view(np.int64)]
        yield ((hashes >> 32) * n_words >> 32).view(np.int64), bitmasks
