"""Text function and SQL literal tests. All names and ids are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from lendgauge.functions import text
from lendgauge.functions.literals import literal, create_literal_df
from tests.builders import evaluate_expression


def test_normalizes_text_for_comparison(spark):
    assert evaluate_expression(
        spark, text.normalize_text("a"), "a string", [(" ŽOFIE\t\n Test ",), ("\r",)]
    ) == ["žofie test", ""]
    assert evaluate_expression(
        spark, text.to_upper_alphanumeric("a"), "a string", [("ab-12 é",)]
    ) == ["AB12"]


def test_mask_text_preserves_length_and_fully_masks_short_ids(spark):
    ids = [("123456789",), ("🙂2345",), ("1234",), ("",)]
    assert evaluate_expression(spark, text.mask_text("a", 4), "a string", ids) == [
        "*****6789",
        "*2345",
        "****",
        "",
    ]


@pytest.mark.parametrize(
    "value",
    [
        "it's \\n \\% ${spark.app.name} \n ≤ 🙂",
        0.1 + 0.2,
        -1e-300,
        -(2**63),
        True,
        None,
        Decimal("-0.0000000000000000000001"),
        date(1996, 2, 29),
        [[1, 2], [3]],
        {"a": 1.5},
    ],
)
def test_literals_round_trip(spark, value):
    assert spark.sql(f"select {literal(value)}").first()[0] == value


def test_create_literal_df_accepts_sequences_mappings_and_empty_input(spark):
    assert create_literal_df(
        spark, [(1, "x"), {"a": 2}], "a int, b string"
    ).collect() == [(1, "x"), (2, None)]
    assert create_literal_df(spark, [], "a int").collect() == []
