"""Score documents with an n-gram language model backed by a log-frequency Bloom filter.

All training n-grams are counted and stored without pruning. Counts are pre-aggregated map-side before the shuffle, so
frequent words do not cause skew. Alongside its filter, each shard stores exact unigram counts, which provide an
add-one smoothed unigram baseline to compare the model against.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.llm.arrays import as_blobs, from_blobs, find_run_starts
from lendgauge.llm.frequency_filter import (
    build_shard,
    dequantise_levels,
    quantise_counts,
)
from lendgauge.llm.lanes import (
    SHARD_RANGE_SCHEMA,
    ShardRanges,
    plan_shuffles,
    rebatch_by_bytes,
)
from lendgauge.llm.ngrams import (
    DEFAULT_NGRAM_SETTINGS,
    NgramLookupResult,
    Counts,
    Ngrams,
    NgramSettings,
    Smoothing,
)
from lendgauge.llm.remote_probes import (
    SERIALIZED_BATCH_SCHEMA,
    ProbeKeys,
    RemoteFilter,
    wrap,
)
from lendgauge.llm.tasks import (
    clean_text,
    expand_struct,
    limit_arrow_batches,
    release_memory,
    broadcast_model,
    make_text_udf,
)
from lendgauge.sources.scratch import materialize_with_totals

_PARTIAL_COUNTS_SCHEMA = (
    f"{SHARD_RANGE_SCHEMA}, token_counts binary, phrase_counts binary"
)
_SHARDS_SCHEMA = """
    shard bigint, filter binary, vocabulary binary, n_bytes bigint, n_tokens bigint, n_quantised double,
    n_distinct bigint"""
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a materialized table of the non-empty shards out of `n_shards`, and their total size."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    smoothing: Smoothing


class _Tally(NamedTuple):
    """Token and phrase keys with their occurrence counts."""

    tokens: np.ndarray
    phrases: np.ndarray
    token_counts: np.ndarray
    phrase_counts: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, lanes: ShardRanges, count_dtype: type
    ) -> "_Tally":
        counts = (
            from_blobs(batch[name], count_dtype).astype(np.uint64)
            for name in ("token_counts", "phrase_counts")
        )
        return cls(*lanes.unpack(batch), *counts)

    def folded(self, *others: "_Tally") -> "_Tally":
        """Merge with `others`, summing counts by key. The resulting keys are unique and sorted ascending."""
        tokens, phrases, token_counts, phrase_counts = map(
            np.concatenate, zip(self, *others, strict=True)
        )
        (tokens, token_counts), (phrases, phrase_counts) = _sum_by_key(
            tokens, token_counts
        ), _sum_by_key(phrases, phrase_counts)
        return _Tally(tokens, phrases, token_counts, phrase_counts)

    def packed(self, lanes: ShardRanges, count_dtype: type) -> pa.RecordBatch:
        batch = lanes.pack(self.tokens, self.phrases)
        for name, lengths in zip(
            ("token_counts", "phrase_counts"), lanes.lengths(batch), strict=True
        ):
            batch = batch.append_column(
                name, as_blobs(getattr(self, name).astype(count_dtype), lengths)
            )
        return batch


def train_language_model(
    documents: DataFrame, settings: NgramSettings = DEFAULT_NGRAM_SETTINGS
) -> LanguageModel:
    """Train a model by counting all n-grams. Null texts are treated as empty, and rows are not deduplicated."""
    limit_arrow_batches(documents.sparkSession)
    texts_df = documents.select(clean_text("text").alias("text"))
    [(text_bytes,)] = documents.select(F.sum(F.octet_length("text"))).collect()
    n_shards = (text_bytes or 0) // settings.shard_text_bytes + 1
    stages = plan_shuffles(n_shards, settings.fan_out)

    # Per-batch counts fit in 32 bits, but the sums in intermediate shuffle stages may not.
    counts_df = texts_df.mapInArrow(
        partial(_count_ngrams, settings, stages[0]), _PARTIAL_COUNTS_SCHEMA
    )
    count_dtype = np.uint32
    for coarse_ranges, fine_ranges in pairwise(stages):
        counts_df = _relayed(
            counts_df, coarse_ranges, fine_ranges, count_dtype, settings.stretch_bytes
        )
        count_dtype = np.uint64
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("n_bytes", "n_tokens", "n_quantised", "n_distinct")
    }
    shards_df, totals = materialize_with_totals(
        _build_shards(counts_df, stages[-1], count_dtype), "language-model", **sum_exprs
    )
    return LanguageModel(
        shards_df, n_shards, totals.pop("n_bytes"), Smoothing(settings, **totals)
    )


def score_documents(
    documents: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and language model scores.

    `score` and `base_score` are the log10 probabilities of the full text under the model and the unigram baseline;
    `perplexity` is derived from `score`. Models up to `max_broadcast_bytes` are broadcast to avoid a shuffle. For
    larger models, the lookup keys are shuffled to the model's shards instead, with identical results.

    A null or empty text is scored as just the end token. Duplicate rows and null ids are scored normally. A model
    trained on no texts gives every token probability 1. Other columns are ignored; empty input gives an empty result.
    """
    score_fn = (
        _score_with_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_with_shuffle
    )
    return score_fn(documents, model).withColumn(
        "perplexity", F.expr("pow(10, -score / n_tokens)")
    )


def _count_ngrams(
    settings: NgramSettings, lanes: ShardRanges, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial token and phrase counts for each batch of text and shard range."""
    for batch in rebatch_by_bytes(batches, settings.stretch_bytes, "text"):
        ngrams = Ngrams.of(batch["text"], settings.order, lanes.n_shards)
        tokens, token_counts = np.unique(ngrams.tokens, return_counts=True)
        phrases, phrase_counts = np.unique(
            ngrams.phrases[ngrams.is_whole], return_counts=True
        )
        yield _Tally(tokens, phrases, token_counts, phrase_counts).packed(
            lanes, np.uint32
        )
    release_memory()


def _relayed(
    counts_df: DataFrame,
    coarse_ranges: ShardRanges,
    fine_ranges: ShardRanges,
    count_dtype: type,
    batch_bytes: int,
) -> DataFrame:
    """Aggregate partial counts batch by batch and repartition them from `coarse_ranges` into `fine_ranges`."""

    def repartition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes, "tokens", "phrases"):
            yield _Tally.of(batch, coarse_ranges, count_dtype).folded().packed(
                fine_ranges, np.uint64
            )

    return coarse_ranges.at_relays(counts_df).applyInArrow(
        repartition_counts, _PARTIAL_COUNTS_SCHEMA
    )


def _build_shards(
    counts_df: DataFrame, lanes: ShardRanges, count_dtype: type
) -> DataFrame:
    """Build each shard's Bloom filter and exact vocabulary from its partial counts.

    Counts are merged incrementally, so a hot key emitted by every task uses no more memory than any other key.
    """

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged_counts = _Tally(*np.zeros((4, 0), np.uint64))
        for batch in batches:
            merged_counts = merged_counts.folded(_Tally.of(batch, lanes, count_dtype))

        tokens, phrases, token_counts, phrase_counts = merged_counts
        bloom_filter = build_shard(
            np.concatenate([tokens, phrases]),
            np.concatenate([token_counts, phrase_counts]),
        )
        vocabulary = np.column_stack([tokens, token_counts])
        shard = {
            "shard": batch["lane"][0].as_py(),
            "filter": bloom_filter,
            "vocabulary": vocabulary.tobytes(),
            "n_bytes": len(bloom_filter) + vocabulary.nbytes,
            "n_tokens": int(token_counts.sum()),
            "n_quantised": float(
                dequantise_levels(quantise_counts(token_counts)).sum()
            ),
            "n_distinct": len(vocabulary),
        }
        yield pa.RecordBatch.from_pylist([shard])

    return counts_df.groupBy("lane").applyInArrow(aggregate_shard, _SHARDS_SCHEMA)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _score_with_broadcast(documents: DataFrame, model: LanguageModel) -> DataFrame:
    get_counts = broadcast_model(
        documents.sparkSession,
        Counts.of(model.shards.toLocalIterator(), model.n_shards),
    )
    smoothing = model.smoothing
    n_shards = model.n_shards

    def score_texts(texts: pa.Array) -> pa.StructArray:
        ngrams = Ngrams.of(texts, smoothing.settings.order, n_shards)
        return smoothing.scores(ngrams, get_counts().look_up(*ngrams.questions()))

    return documents.select(
        "doc_id", expand_struct(make_text_udf(score_texts, _SCORES_SCHEMA)("text"))
    )


def _score_with_shuffle(documents: DataFrame, model: LanguageModel) -> DataFrame:
    smoothing = model.smoothing
    n_shards = model.n_shards
    settings = model.smoothing.settings

    def extract_probe_keys(batch: pa.RecordBatch) -> ProbeKeys:
        return Ngrams.of(batch["text"], settings.order, n_shards).questions()

    def score_batch(
        batch: pa.RecordBatch, lookup_result: NgramLookupResult
    ) -> pa.RecordBatch:
        scores = smoothing.scores(
            Ngrams.of(batch["text"], settings.order, n_shards), lookup_result
        )
        return pa.RecordBatch.from_struct_array(scores).add_column(
            0, "doc_id", batch["doc_id"]
        )

    texts_df = documents.select("doc_id", clean_text("text").alias("text"))
    batches_df = texts_df.mapInArrow(
        partial(wrap, settings.stretch_bytes, ["text"]), SERIALIZED_BATCH_SCHEMA
    )
    remote_filter = RemoteFilter(
        model.shards, plan_shuffles(n_shards, settings.fan_out), settings.stretch_bytes
    )
    return remote_filter.answer(
        batches_df,
        extract_probe_keys,
        score_batch,
        f"doc_id {dict(texts_df.dtypes)['doc_id']}, {_SCORES_SCHEMA}",
    )
