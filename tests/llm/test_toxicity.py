"""The insults and group names in these tests are fictional."""

import tracemalloc
from itertools import combinations, product
from pathlib import Path
from random import Random

import numpy as np
import pytest

from lendgauge.llm.factorization_machine import FactorizationMachine, MachineSettings
from lendgauge.llm.queries import toxicity_scores
from lendgauge.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.builders import collect_by_key
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    connect,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)

BENIGN_WORDS = generate_text(500, seed=-4).split()


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, toxic int"))


def generate_benign_text(n_words, seed):
    return " ".join(Random(seed).choices(BENIGN_WORDS, k=n_words))


@pytest.mark.parametrize("passage", [2, 3])
def test_factorization_machine_gradients_match_finite_differences(monkeypatch, passage):
    monkeypatch.setattr("lendgauge.llm.factorization_machine.PASSAGE_FEATURES", passage)
    rng = np.random.default_rng(0)
    examples = [[0, 2, 3], [], [1], [1, 2]]
    targets = np.array([1, 0, 0, 1])
    batch = np.array(sum(examples, [])), np.array(list(map(len, examples)))

    def build_model(params):
        return FactorizationMachine(params[0], params[1:5], params[5:].reshape(4, 2))

    def reference_loss(params):
        bias, weights, factors = vars(build_model(params)).values()
        interactions = [
            sum(factors[a] @ factors[b] for a, b in combinations(x, 2))
            / max(len(x), passage)
            for x in examples
        ]
        logits = [
            bias + weights[x].sum() + passage * interaction
            for x, interaction in zip(examples, interactions, strict=True)
        ]
        return np.logaddexp(0, (1 - 2 * targets) * np.array(logits)).sum()

    base_params = rng.normal(size=13)
    numerical_gradients = [
        (reference_loss(base_params + step) - reference_loss(base_params - step)) / 2e-6
        for step in np.eye(13) * 1e-6
    ]
    assert np.allclose(
        np.hstack(
            [
                np.ravel(gradient)
                for gradient in build_model(base_params).gradients(*batch, targets)
            ]
        ),
        numerical_gradients,
    )


def test_factorization_machine_learns_interactions_that_linear_model_misses(spark):
    # Each word is labelled toxic in half of its occurrences, so no word is predictive on its own.
    pair_labels = {
        ("vermin", "zorbians"): 1,
        ("vermin", "cellars"): 0,
        ("cleanse", "cellars"): 1,
        ("cleanse", "zorbians"): 0,
    }
    cases = list(enumerate(product(range(150), pair_labels.items())))
    rows = [
        (doc_id, f"{first} {generate_text(30, doc_id)} {second}")
        for doc_id, (_, ((first, second), _)) in cases
    ]
    label_rows = [(doc_id, label) for doc_id, (_, (_, label)) in cases]

    def compute_held_out_accuracy(settings):
        model = train_toxicity(
            documents(spark, rows), labels(spark, label_rows[:400]), settings
        )
        return np.mean(
            [
                row.predicted == label_rows[row.doc_id][1]
                for row in score_toxicity(held_out_df, model).collect()
            ]
        )

    held_out_df = documents(spark, rows[400:])
    assert compute_held_out_accuracy(ToxicitySettings()) > 0.95
    assert (
        compute_held_out_accuracy(
            ToxicitySettings(machine=MachineSettings(factor_penalty=1e9))
        )
        <= 0.75
    )


@pytest.mark.parametrize("n_parts", [1, 2])
def test_learns_interactions_between_rare_neutral_words(spark, n_parts):
    # Each of the four words appears in 1% of rows, ranks below hundreds of more frequent words, and is toxic at the base rate.
    pair_labels = {
        "vermin zorbians": 1,
        "vermin cellars": 0,
        "cleanse cellars": 1,
        "cleanse zorbians": 0,
    }
    cases = (
        [*pair_labels.items()] * 60 + [("snarfwit", 1), ("", 0)] * 5880
    ) * n_parts + [*pair_labels.items()] * 25
    rows = [
        (doc_id, f"{generate_benign_text(15, doc_id)} {words}")
        for doc_id, (words, _) in enumerate(cases)
    ]
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(cases)]
    settings = ToxicitySettings(terms_per_task=400_000)
    model = train_toxicity(
        documents(spark, rows), labels(spark, label_rows[:-100]), settings
    )
    predictions = score_toxicity(documents(spark, rows[-100:]), model).collect()
    assert (
        np.mean([row.predicted == label_rows[row.doc_id][1] for row in predictions])
        > 0.95
    )


@pytest.mark.parametrize("n_copies", [130, 1000])
def test_learns_insults_despite_near_duplicates_of_long_toxic_text(spark, n_copies):
    insults = [f"{letter}snarfwit" for letter in "abcdefghijklmnopqrst"]
    suffixes = ([*insults, *[""] * 180]) * 6
    cases = [
        (f"{generate_benign_text(40, seed)} {suffix}", int(suffix != ""))
        for seed, suffix in enumerate(suffixes)
    ]
    original = f"{generate_text(3000, -2)} {insults[0]}"
    cases += [(f"{original} {generate_text(30, seed)}", 1) for seed in range(n_copies)]
    rows, label_rows = (list(enumerate(column)) for column in zip(*cases, strict=True))
    model = train_toxicity(documents(spark, rows), labels(spark, label_rows[200:]))
    predictions = score_toxicity(documents(spark, rows[:200]), model).collect()
    assert (
        sorted((row.doc_id, row.predicted) for row in predictions) == label_rows[:200]
    )


def test_distinguishes_toxic_from_clean_near_duplicates(spark):
    rows = [
        (doc_id, f"{generate_text(200, -3)} {doc_id}" + " snarfwit" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    model = train_toxicity(documents(spark, rows), labels(spark, label_rows[20:]))
    predictions = score_toxicity(documents(spark, rows[:20]), model).collect()
    assert sorted((row.doc_id, row.predicted) for row in predictions) == label_rows[:20]


def test_detects_insult_at_end_of_long_text_and_handles_edge_cases(spark):
    rows = [
        (doc_id, generate_text(50, doc_id) + " Snarfwit!" * (doc_id % 8 == 0))
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)]
    edge_case_labels = [
        (901, 0),
        (902, None),
        (906, 0),
        (907, 0),
        (907, 0),
        (None, 1),
        (5000, 1),
    ]
    model = train_toxicity(
        documents(spark, rows + EDGE_CASE_DOCUMENTS),
        labels(spark, label_rows + edge_case_labels),
    )

    test_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (1, f"{LONG_TEXT} “SNARFWIT”")])
    scores = score_toxicity(test_df, model).collect()
    assert [row.doc_id for row in scores if row.predicted] == [1]
    assert len(scores) == test_df.count() and all(0 <= row.score <= 1 for row in scores)
    filtered_df = drop_toxic(test_df, model)
    assert filtered_df.columns == test_df.columns and filtered_df.count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_model_size_and_driver_memory_stay_bounded_as_text_length_grows(spark):
    settings = ToxicitySettings(
        hash_bits=14, terms_per_task=500_000, machine=MachineSettings(steps=2)
    )

    def measure_peak_bytes(n_words: int) -> int:
        text_expr = f"array_join(transform(sequence(1, {n_words}), n -> hex(xxhash64(id, n))), ' ') as text"
        df = spark.range(300).selectExpr(
            "id as doc_id", text_expr, "int(id % 2) as toxic"
        )
        tracemalloc.start()
        model = train_toxicity(df, df, settings)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(model.terms) <= 1 << 14
        return peak

    assert measure_peak_bytes(300) * 1.5 > measure_peak_bytes(3000)


def test_handles_no_labels_single_class_and_empty_input(spark):
    df = documents(spark, [(1, "some words"), (2, "more words")])
    untrained_model = train_toxicity(df, labels(spark, []))
    assert {row[1:] for row in score_toxicity(df, untrained_model).collect()} == {
        (0.5, 0)
    }
    assert (
        drop_toxic(df, train_toxicity(df, labels(spark, [(1, 0), (2, 0)]))).count() == 2
    )
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    corpus_dir = str(Path(data_dir).with_name("sf0.1"))
    scores = collect_by_key(toxicity_scores(spark, corpus_dir), "doc_id")
    label_rows = (
        connect(corpus_dir)
        .sql("SELECT doc_id, toxic FROM labels WHERE crc32(doc_id::TEXT) % 3 = 1")
        .fetchall()
    )
    assert all(scores[doc_id].held_out for doc_id, _ in label_rows)
    assert (
        np.mean([scores[doc_id].predicted for doc_id, toxic in label_rows if toxic])
        > 0.8
    )
    assert (
        np.mean([scores[doc_id].predicted for doc_id, toxic in label_rows if not toxic])
        < 0.01
    )
