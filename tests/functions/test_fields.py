"""Raw field parsing tests. All malformed values are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product

from lendgauge.functions import fields
from tests.builders import evaluate_expression


def assert_parses_to(spark, expression, expected):
    actual = evaluate_expression(
        spark, expression, "raw string", [(raw,) for raw in expected]
    )
    assert dict(zip(expected, actual, strict=True)) == expected


def test_text_trims_only_ascii_whitespace_and_non_breaking_spaces(spark):
    expected = {
        " a b\t": "a b",
        "\xa0x\r\n": "x",
        "\u2003x": "\u2003x",
        " \v\f": None,
        "": None,
        None: None,
        "0": "0",
    }
    assert_parses_to(spark, fields.text("raw"), expected)
    assert_parses_to(
        spark, fields.text("raw", placeholder="0"), {" 0 ": None, "00": "00"}
    )


def test_label_is_case_sensitive_and_keeps_unmapped_codes(spark):
    expected = {
        "SANKC. UROK": "penalty",
        " SANKC. UROK\t": "penalty",
        "sankc. urok ": "sankc. urok",
        " ": None,
    }
    assert_parses_to(spark, fields.label("raw", {"SANKC. UROK": "penalty"}), expected)


def test_decimal_number_is_null_for_malformed_or_overflowing_values(spark):
    valid = ["12", "-0.5", "\xa0 7.25\v", "9999999999.99", "0" * 50 + "1"]
    invalid = [
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "1 250,50",
        "1\xa0250",
        "10000000000",
        "-",
        "?",
        "",
        "٣",
        "1\x00",
    ]
    expected = {raw: Decimal(raw) for raw in valid} | dict.fromkeys([*invalid, None])
    assert_parses_to(spark, fields.decimal_number("raw"), expected)


def test_whole_number_is_null_for_malformed_or_overflowing_values(spark):
    expected = {
        " -12\n": -12,
        "007": 7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "12.0": None,
        "+1": None,
    }
    assert_parses_to(spark, fields.whole_number("raw"), expected)


def test_short_date_assumes_1900s_and_ignores_trailing_characters(spark):
    expected = {
        "930705": date(1993, 7, 5),
        "\xa0 930705 00:00:00": date(1993, 7, 5),
        "9307051": date(1993, 7, 5),
        "000101": date(1900, 1, 1),
        "960229": date(1996, 2, 29),
        **dict.fromkeys(["000229", "970229", "931301", "930700", "93075", "", None]),
    }
    assert_parses_to(spark, fields.short_date("raw"), expected)


def test_short_date_requires_six_ascii_digits(spark):
    def parse(raw):
        return (
            datetime.strptime(f"19{raw}", "%Y%m%d").date()
            if re.fullmatch("[0-9]{6}", raw)
            else None
        )

    assert_parses_to(
        spark,
        fields.short_date("raw"),
        {raw: parse(raw) for raw in map("".join, product("1 T-+", repeat=6))},
    )


def test_parses_date_and_gender_from_birth_number(spark):
    birth_dates = {
        "706213": date(1970, 12, 13),
        "450204/123": date(1945, 2, 4),
        " 725229": date(1972, 2, 29),
    }
    assert_parses_to(
        spark,
        fields.birth_date("raw"),
        birth_dates | dict.fromkeys(["705013", "706313", "701313", "7062", "x"]),
    )
    assert_parses_to(
        spark, fields.gender("raw"), {"706213": "F", "450204": "M", "x": None}
    )
