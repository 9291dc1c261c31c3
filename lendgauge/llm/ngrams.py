"""Executor-side logic for the n-gram model: n-gram hashing, count lookup and smoothing.

Text is split on ASCII whitespace, with A to Z lowercased, and followed by one end token, which also serves as the
context of a text's first word. Tokens are identified by 64-bit hashes. Higher-order n-grams, called phrases, are only
stored in the frequency filter and are identified by their shorter filter keys.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from lendgauge.llm.arrays import (
    GOLDEN_GAMMA,
    to_struct_array,
    distinct,
    find,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from lendgauge.llm.frequency_filter import (
    FrequencyFilter,
    dequantise_levels,
    hashes_to_keys,
)
from lendgauge.llm.words import split_on_whitespace

# Words never contain whitespace, so this cannot collide with one.
END_TOKEN = b"\n"


@dataclass(frozen=True)
class NgramSettings:
    """Configuration for the n-gram model.

    Attributes:
        order: the maximum n-gram length.
        context_weight: the Jelinek-Mercer interpolation weight of a known context against the next lower order.
        shard_text_bytes: bytes of training text per filter shard, which bounds the size of the task that builds it.
        stretch_bytes: the size of the input chunk over which a task pre-aggregates n-grams before the shuffle.
        fan_out: the maximum number of shuffle rows per chunk. By default one shuffle covers the shards for 34 GB of
            text, and two cover 140 TB. Like `stretch_bytes`, it does not affect scores.
    """

    order: int = 2
    context_weight: float = 0.3
    shard_text_bytes: int = 8 << 20
    stretch_bytes: int = 8 << 20
    fan_out: int = 4096

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")


DEFAULT_NGRAM_SETTINGS = NgramSettings()


@dataclass(frozen=True)
class Ngrams:
    """The hashed n-grams of a batch of texts.

    Attributes:
        tokens: the hash of each token.
        phrases: at `[n - 2, i]`, the filter key of the n-gram that ends at token i.
        is_whole: whether that n-gram lies within a single text.
        lengths: the number of tokens in each text.
    """

    tokens: np.ndarray
    phrases: np.ndarray
    is_whole: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int, n_shards: int) -> "Ngrams":
        """Hash all n-grams of 1 to `order` tokens."""
        hashed = [
            np.fromiter(map(xxh64_intdigest, [*words, END_TOKEN]), np.uint64)
            for words in split_on_whitespace(texts)
        ]
        tokens = np.concatenate(hashed)
        lengths = np.array(list(map(len, hashed)))
        hashes = tokens
        phrases = np.empty((order - 1, len(tokens)), np.uint64)
        for row in range(order - 1):
            hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + tokens)
            phrases[row] = hashes_to_keys(hashes, n_shards)
        return cls(
            tokens,
            phrases,
            concat_ranges(0, lengths) >= np.arange(order - 1)[:, None],
            lengths,
        )

    def questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lookup keys needed for scoring: the distinct tokens and phrases, each sorted ascending."""
        return distinct(self.tokens), distinct(self.phrases.ravel())


class NgramLookupResult(NamedTuple):
    """Exact token counts and quantised frequency levels for the requested tokens and phrases."""

    token_counts: np.ndarray
    token_levels: np.ndarray
    phrase_levels: np.ndarray


@dataclass(frozen=True)
class Counts(FrequencyFilter):
    """Frequency filter shards, with their unigram `tokens` sorted ascending and the exact `token_counts`."""

    tokens: np.ndarray
    token_counts: np.ndarray

    @classmethod
    def of(cls, shards: Iterable[Mapping[str, Any]], n_shards: int) -> "Counts":
        """Build the counts from stored shards, which may be in any order."""
        data, layout, vocabularies = bytearray(), [], {}
        for row in shards:
            layout.append((row["shard"], len(data) // 8, len(row["filter"]) // 8))
            data += row["filter"]
            vocabularies[row["shard"]] = row["vocabulary"]
        shard_ids, starts, sizes = np.array(sorted(layout), np.int64).reshape(-1, 3).T
        vocabulary = np.frombuffer(
            b"".join(map(vocabularies.pop, shard_ids)), np.uint64
        ).reshape(-1, 2)
        tokens = vocabulary[:, 0].copy()
        token_counts = vocabulary[:, 1].astype(np.int64)
        return cls(
            n_shards,
            shard_ids,
            starts,
            sizes,
            np.frombuffer(data, np.uint64),
            tokens,
            token_counts,
        )

    def look_up(self, tokens: np.ndarray, phrases: np.ndarray) -> NgramLookupResult:
        """Return the exact count of each token, and the filter level of each token and phrase."""
        known, vocab_indices = find(self.tokens, tokens)
        token_counts = np.zeros(len(tokens), np.int64)
        token_counts[known] = self.token_counts[vocab_indices]
        return NgramLookupResult(
            token_counts,
            self.levels(hashes_to_keys(tokens, self.n_shards)),
            self.levels(phrases),
        )


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to probabilities. The training corpus has `n_tokens`, or `n_quantised` after quantisation."""

    settings: NgramSettings
    n_tokens: int
    n_quantised: float
    n_distinct: int

    def scores(self, ngrams: Ngrams, lookup: NgramLookupResult) -> pa.StructArray:
        """Return the token counts and both scores of each text, given the lookup result for `ngrams.questions()`."""
        token_indices = np.unique(ngrams.tokens, return_inverse=True)[1]
        phrase_indices = np.unique(ngrams.phrases, return_inverse=True)[1]
        exact_counts = lookup.token_counts[token_indices]
        levels = lookup.token_levels[token_indices]
        probability = (dequantise_levels(levels) + 1) / (
            self.n_quantised + self.n_distinct + 1
        )
        for phrase_levels, is_whole in zip(
            lookup.phrase_levels[phrase_indices], ngrams.is_whole, strict=True
        ):
            context = np.roll(levels, 1) * is_whole
            # An n-gram cannot be more frequent than its prefix or suffix, so capping it removes many false positives.
            levels = np.minimum(phrase_levels, np.minimum(context, levels))
            weight = self.settings.context_weight * (context > 0)
            probability += weight * (
                dequantise_levels(levels) / np.maximum(dequantise_levels(context), 1)
                - probability
            )

        sum_per_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(ngrams.lengths)[:-1]
        )
        return to_struct_array(
            n_tokens=ngrams.lengths,
            n_known=sum_per_text(np.sign(exact_counts)),
            base_score=sum_per_text(
                np.log10((exact_counts + 1) / (self.n_tokens + self.n_distinct + 1))
            ),
            score=sum_per_text(np.log10(np.minimum(probability, 1))),
        )
