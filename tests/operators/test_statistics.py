from random import Random

import pytest

from lendgauge.functions.literals import create_literal_df
from lendgauge.operators.correlation import pearson, spearman_matrix
from lendgauge.operators.gini import exact_gini
from tests import brute_force
from tests.builders import collect_by_key, evaluate_expression


def test_gini_matches_pairwise_reference(spark, as_if_large):
    rng = Random(2)
    groups = {
        "random": [
            (rng.choice([None, 3, rng.randint(0, 60)]), rng.random() < 0.3)
            for _ in range(400)
        ],
        "separated": [(1, False), (2, False), (3, True), (4, True)],
        "reversed": [(1, True), (None, True), (3, False)],
        "tied": [(1, False), (1, True)],
        "one outcome": [(1, True), (2, True)],
    }
    rows = [
        (name, *row) for name, observations in groups.items() for row in observations
    ]
    actual = collect_by_key(
        exact_gini(
            create_literal_df(spark, rows, "name string, x int, is_bad boolean"),
            "x",
            ["name"],
        ),
        "name",
    )
    assert {name: row.gini for name, row in actual.items()} == pytest.approx(
        {name: brute_force.gini(observations) for name, observations in groups.items()}
    )


def test_spearman_ranks_pairwise_complete_observations(spark, as_if_large):
    rng = Random(3)
    base = [rng.randint(0, 40) for _ in range(200)]
    columns = {
        "base": base,
        "noisy": [rng.choice([None, x + rng.randint(0, 20)]) for x in base],
        "flag": [rng.choice([None, int(x < 10), int(x < 10)]) for x in base],
        "constant": [5] * len(base),
        "absent": [None] * len(base),
    }
    rows = zip(range(len(base)), *columns.values(), strict=True)
    df = create_literal_df(
        spark, rows, ", ".join(f"{name} int" for name in ["id", *columns])
    )
    pairs = spearman_matrix(df, list(columns), "id").collect()
    assert len(pairs) == 10
    for col_a, col_b, n, spearman in pairs:
        assert n == sum(
            None not in pair
            for pair in zip(columns[col_a], columns[col_b], strict=True)
        )
        assert spearman == pytest.approx(
            brute_force.spearman(columns[col_a], columns[col_b])
        )


def test_spearman_drops_nulls_before_ranking(spark):
    df = create_literal_df(
        spark, [(1, 1, 1), (2, 2, None), (3, 3, 2), (4, 4, 3)], "id int, x int, y int"
    )
    assert spearman_matrix(df, ["x", "y"], "id").collect() == [("x", "y", 3, 1.0)]


def test_pearson_is_null_for_constant_column(spark):
    assert evaluate_expression(
        spark, pearson("a", "b"), "a int, b int", [(1, 3), (2, 2), (3, 1)]
    ) == [-1.0]
    assert evaluate_expression(
        spark, pearson("a", "b"), "a int, b int", [(1, 5), (2, 5)]
    ) == [None]
