from itertools import pairwise, product

import numpy as np
import pytest

from lendgauge.errors import LendgaugeError
from lendgauge.llm.chain_crf import Lattice
from lendgauge.llm.language_id import (
    CrfSettings,
    identify_languages,
    train_language_crf,
)
from lendgauge.llm.queries import document_languages
from tests.builders import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    connect,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages with overlapping alphabets and the same stop words.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "abклмноé"}
FAST_CRF_SETTINGS = CrfSettings(steps=40)


def generate_language_text(language, n_words, seed=0):
    return generate_text(n_words + 1, seed, ALPHABETS[language]).partition(" ")[2]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, generate_language_text(language, 80, seed), language)
        for seed in range(100, 140)
        for language in ALPHABETS
    ]
    return make_labelled_df(
        spark,
        [
            *rows,
            (1, None, "aa"),
            (2, "123", "dd"),
            (3, "unlabelled", None),
            (None, *rows[0][1:]),
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_crf(training, FAST_CRF_SETTINGS)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    emissions = rng.normal(size=(lengths.sum(), 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        weights = np.exp(
            [
                emissions[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    lattice = Lattice.of(emissions, transitions, lengths)
    assert np.allclose(lattice.marginals(), marginals) and np.allclose(
        lattice.expected_transitions(), transition_counts
    )


def test_detects_code_switching_and_labels_shared_words_from_context(spark, model):
    segments = [
        ("aa", generate_language_text("aa", 14)),
        ("cc", generate_language_text("cc", 9).upper()),
        ("bb", generate_language_text("bb", 44)),
        ("aa", generate_language_text("aa", 9, 1)),
    ]
    text = "😀 " + "; 12, ".join(segment for _, segment in segments) + "!"
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "bb" and row.score == pytest.approx(44 / 76, abs=0.03)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_language_text('aa', 5000)} {generate_language_text('bb', 6000)}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (1, "12 + 3 \u0301")]), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) + 1
    for row in predictions:
        assert (
            (row.lang_pred, row.score) == ("und", 0)
            if row.doc_id in (1, 901, 902, 903)
            else 1 / 3 <= row.score <= 1
        )


def test_model_is_independent_of_partitioning(training, model):
    assert model.languages == list(ALPHABETS)
    assert np.array_equal(
        train_language_crf(training.coalesce(1), FAST_CRF_SETTINGS).weights,
        model.weights,
    )


def test_empty_and_duplicate_texts_do_not_skew_training(spark, training, model):
    text_expr = f"if(id % 2 = 0, '', '{generate_language_text('cc', 80, 100)}') as text"
    noise_df = spark.range(400_000).selectExpr(
        "id as doc_id", text_expr, "'cc' as lang"
    )
    retrained_model = train_language_crf(
        training.select(noise_df.columns).union(noise_df), FAST_CRF_SETTINGS
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_learns_300_languages_from_unsegmented_texts_with_long_shared_prefix(spark):
    scripts = {
        f"l{index}": chr(0x4E00 + 2 * index) + chr(0x4E01 + 2 * index)
        for index in range(300)
    }
    training_df = make_labelled_df(
        spark,
        [
            (0, "a" * 400 + letters * 600, language)
            for language, letters in scripts.items()
        ],
    )
    large_model = train_language_crf(
        training_df, CrfSettings(max_weights=1 << 22, excerpt_chars=12, steps=30)
    )
    assert large_model.weights.size <= 1 << 22
    predictions_df = identify_languages(
        documents(spark, enumerate(letters * 3 for letters in scripts.values())),
        large_model,
    )
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == list(scripts)
    with pytest.raises(LendgaugeError, match="max_languages"):
        train_language_crf(training_df, CrfSettings(max_languages=299))


def test_ties_resolve_to_first_language(spark, training):
    untrained_model = train_language_crf(training, CrfSettings(steps=0))
    [row] = identify_languages(
        documents(spark, [(1, generate_language_text("cc", 5))]), untrained_model
    ).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_handles_zero_or_one_language_and_empty_input(spark, model):
    documents_df = documents(spark, [(1, "some words")])
    assert (
        identify_languages(
            documents_df, train_language_crf(make_labelled_df(spark, []))
        )
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_languages(
            documents_df, train_language_crf(make_labelled_df(spark, [(1, "x", "aa")]))
        )
        .first()
        .lang_pred
        == "aa"
    )
    assert identify_languages(documents(spark, []), model).collect() == []
    assert identify_languages(documents(spark, [(1, None)]), model).collect() == [
        (1, "und", 0, [])
    ]


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    predictions = collect_by_key(document_languages(spark, data_dir), "doc_id")
    labels = (
        connect(data_dir)
        .sql("SELECT doc_id, lang FROM documents WHERE crc32(doc_id::TEXT) % 4 = 2")
        .fetchall()
    )
    assert {doc_id for doc_id, _ in labels} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == language for doc_id, language in labels]
        )
        > 0.97
    )
