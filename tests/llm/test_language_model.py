from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pytest

from lendgauge.llm import frequency_filter
from lendgauge.llm.frequency_filter import (
    FrequencyFilter,
    build_shard,
    hashes_to_keys,
    quantise_counts,
)
from lendgauge.llm.lanes import plan_shuffles
from lendgauge.llm.language_model import score_documents, train_language_model
from lendgauge.llm.ngrams import NgramSettings
from lendgauge.llm.queries import UNIGRAM_BASELINE_SQL, language_model_scores
from tests.compare import assert_same_frames, assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, connect, documents, generate_text

TRAINING_ROWS = [
    (doc_id, generate_text(60, seed=doc_id % 40, letters="ab")) for doc_id in range(60)
]


def reference_score(text, order, weight=0.3):
    """Score text with an interpolated n-gram model built from dictionaries of quantised counts."""

    def extract_ngrams(text):
        tokens = ("\n", *text.lower().split(), "\n")
        return [
            [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
            for end in range(2, len(tokens) + 1)
        ]

    exact_counts = Counter(
        ngram
        for _, sample in TRAINING_ROWS
        for ngrams in extract_ngrams(sample)
        for ngram in ngrams
    )
    counts = Counter(
        {
            ngram: 0.75 * 2 ** count.bit_length() - 0.5
            for ngram, count in exact_counts.items()
        }
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    score = 0
    for unigram, *higher_order_ngrams in extract_ngrams(text):
        probability = (counts[unigram] + 1) / total
        for ngram in higher_order_ngrams:
            if counts[ngram[:-1]]:
                probability = (
                    weight * counts[ngram] / counts[ngram[:-1]]
                    + (1 - weight) * probability
                )
        score += log10(probability)
    return score


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = hashes_to_keys(
        rng.integers(2**64, size=(2, 20_000), dtype=np.uint64), n_shards=1
    )
    counts = rng.zipf(1.8, len(keys))
    words = np.frombuffer(build_shard(keys, counts), np.uint64)
    bloom = FrequencyFilter(
        1, np.array([0]), np.array([0]), np.array([len(words)]), words
    )
    errors = bloom.levels(keys) - quantise_counts(counts)
    assert (
        errors.min() == 0
        and np.mean(errors > 0) < 0.02
        and np.mean(bloom.levels(absent_keys) > 0) < 0.02
    )
    assert words.nbytes < 3 * len(keys)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model_without_false_positives(
    spark, monkeypatch, order
):
    monkeypatch.setattr(frequency_filter, "BITS_PER_INSERTION", 200)
    model = train_language_model(
        documents(spark, TRAINING_ROWS), NgramSettings(order, shard_text_bytes=3000)
    )
    rows = [
        TRAINING_ROWS[0],
        (100, generate_text(80, seed=100, letters="abc").upper()),
        (101, ""),
        (102, "unseen"),
    ]
    actual = (
        score_documents(documents(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert model.n_shards > 3
    assert_same_rows(
        actual, [(doc_id, reference_score(text, order)) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    ("training", "order"),
    [(TRAINING_ROWS, 3), ([(1, "a " * 9000)], 3), (TRAINING_ROWS, 1)],
    ids=["full shards", "empty shards", "no phrases"],
)
def test_edge_case_scores_match_with_and_without_broadcast(spark, training, order):
    model = train_language_model(
        documents(spark, training), NgramSettings(order, shard_text_bytes=1000)
    )
    documents_df = documents(spark, [*TRAINING_ROWS, *EDGE_CASE_DOCUMENTS])
    scores_df = score_documents(documents_df, model)
    assert_same_frames(
        score_documents(documents_df, model, max_broadcast_bytes=0), scores_df
    )
    assert scores_df.count() == documents_df.count()
    assert {
        row.n_tokens for row in scores_df.filter("doc_id in (901, 902, 903)").collect()
    } == {1}


@pytest.mark.parametrize(
    ("order", "fan_out", "n_hops"), [(3, 20, 2), (2, 5, 3), (1, 20, 2)]
)
def test_multi_stage_shuffle_preserves_model_and_scores(spark, order, fan_out, n_hops):
    single_stage = NgramSettings(order, shard_text_bytes=200)
    multi_stage = replace(single_stage, fan_out=fan_out, stretch_bytes=2000)
    expected, model = (
        train_language_model(documents(spark, TRAINING_ROWS), settings)
        for settings in (single_stage, multi_stage)
    )
    assert len(plan_shuffles(model.n_shards, fan_out)) == n_hops
    assert sorted(model.shards.collect()) == sorted(expected.shards.collect())
    documents_df = documents(spark, [*TRAINING_ROWS, *EDGE_CASE_DOCUMENTS])
    assert_same_frames(
        score_documents(documents_df, model, max_broadcast_bytes=0),
        score_documents(documents_df, expected),
    )


def test_training_handles_edge_case_rows_and_empty_tables(spark):
    model = train_language_model(documents(spark, EDGE_CASE_DOCUMENTS))
    assert model.smoothing.n_tokens == sum(
        len((text or "").encode().split()) + 1 for _, text in EDGE_CASE_DOCUMENTS
    )
    assert score_documents(documents(spark, []), model).collect() == []
    assert (
        score_documents(documents(spark, []), model, max_broadcast_bytes=0).collect()
        == []
    )
    untrained_model = train_language_model(documents(spark, []))
    assert score_documents(
        documents(spark, [(1, "a b")]), untrained_model
    ).collect() == [(1, 3, 0, 0, 0, 1)]


def test_sample_corpus_baseline_matches_sql_and_model_outperforms_it_on_held_out_data(
    spark, data_dir
):
    scores = language_model_scores(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in scores],
        connect(data_dir).sql(UNIGRAM_BASELINE_SQL).fetchall(),
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
