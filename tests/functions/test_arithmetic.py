from bisect import bisect_left
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest

from lendgauge.functions.arithmetic import (
    count_below,
    map_by_threshold,
    money_array_sum,
    ratio,
    rounded_ratio,
)
from tests.builders import evaluate_expression


def round_half_away(value: Fraction, places: int) -> float:
    units = floor(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(units if value >= 0 else -units, 10**places))


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_rounded_ratio_is_exact_at_and_near_rounding_ties(spark, places):
    rng, multiplier = Random(places), 10**20
    pairs = [
        (rng.randint(-(10**6), 10**6), rng.choice([8, -16, 200, 3044, 20_000]))
        for _ in range(300)
    ]
    pairs += [
        (sign * (7 * multiplier + offset), 2 * 10**places * multiplier)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    actual = evaluate_expression(
        spark,
        rounded_ratio("a", "b", places),
        "a decimal(38,0), b decimal(38,0)",
        pairs,
    )
    assert actual == [round_half_away(Fraction(a, b), places) for a, b in pairs]


def test_ratios_are_null_for_zero_divisor_or_null_operand(spark):
    for expression in (ratio("a", "b"), rounded_ratio("a", "b", 2)):
        assert (
            evaluate_expression(
                spark, expression, "a int, b int", [(1, 0), (None, 2), (1, None)]
            )
            == [None] * 3
        )


def test_map_by_threshold_uses_inclusive_lower_bounds(spark):
    grade_expr = map_by_threshold(
        "score", [(80, "A"), (70, "B"), (60, "C"), (40, "D")], "E"
    )
    scores = [(85.0,), (60.0,), (59.9,), (10.0,), (None,)]
    assert evaluate_expression(spark, grade_expr, "score double", scores) == [
        "A",
        "C",
        "D",
        "E",
        None,
    ]


def test_count_below_matches_bisect_left(spark):
    rows = [
        (value, edges)
        for edges in ([], [3], [1, 3, 3, 3, 8], list(range(8)))
        for value in range(-1, 10)
    ]
    actual = evaluate_expression(
        spark, count_below("value", "edges", 8), "value int, edges array<int>", rows
    )
    assert actual == [bisect_left(edges, value) for value, edges in rows]


def test_money_array_sum_treats_nulls_as_zero(spark):
    rows = [([Decimal("1.25"), None, Decimal(2)],), ([],), (None,)]
    assert evaluate_expression(
        spark, money_array_sum("amounts"), "amounts array<decimal(12,2)>", rows
    ) == [Decimal("3.25"), 0, 0]
