"""Ratio, rounding and step function expressions that handle ties and halfway values exactly."""

from collections.abc import Iterable
from typing import Any

from lendgauge.functions.literals import literal

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"
# Wide enough for products of row counts, which overflow 64 bits on large portfolios.
BIG_INTEGER_TYPE = "decimal(38,0)"

_QUOTIENT_SCALE = 6


def to_big_integer(count: str) -> str:
    """Cast a count to a type wide enough to multiply by another count without overflow."""
    return f"cast({count} as {BIG_INTEGER_TYPE})"


def to_cents(amount: str) -> str:
    """Convert a monetary amount to integer cents."""
    return to_big_integer(f"({amount}) * 100")


def money_sum(amount: str) -> str:
    """Sum a monetary amount across rows, returning 0 for empty or all-null input."""
    return f"cast(coalesce(sum({amount}), 0) as {MONEY_TOTAL_TYPE})"


def count_sum(count: str) -> str:
    """Sum partial counts across rows, returning 0 for empty or all-null input."""
    return f"coalesce(sum({count}), 0)"


def money_array_sum(amounts: str) -> str:
    """Sum an array of amounts, treating null elements and a null array as 0."""
    zero = f"cast(0 as {MONEY_TOTAL_TYPE})"
    merge_lambda = (
        f"(total, amount) -> cast(total + coalesce(amount, 0) as {MONEY_TOTAL_TYPE})"
    )
    return f"coalesce(aggregate({amounts}, {zero}, {merge_lambda}), {zero})"


def positive_or_null(value: str) -> str:
    """Return the value if it is positive, otherwise null."""
    return f"if({value} > 0, {value}, null)"


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null on division by zero.

    For integer inputs, equal fractions produce identical doubles, so they tie when ranked.
    """
    return f"try_divide(double({numerator}), double({denominator}))"


def rounded_ratio(
    numerator: str, denominator: str | int, scale: int, data_type: str = "double"
) -> str:
    """Divide two counts or amounts, rounding half away from zero to `scale` decimal places (at most six).

    Spark rounds a quotient of wide decimals to six places. The divisor is scaled so that this is the only rounding,
    since double rounding could round up a value just below the midpoint. The result is null on division by zero.
    """
    scale_factor = 10 ** (_QUOTIENT_SCALE - scale)
    quotient = f"try_divide(cast({numerator} as decimal(38,2)), cast({denominator} as decimal(30,2)) * {scale_factor})"
    return f"cast(round({quotient} * {scale_factor}, {scale}) as {data_type})"


def map_by_threshold(value: str, steps: Iterable[tuple[Any, Any]], default: Any) -> str:
    """Map `value` using the first literal `(threshold, result)` step it meets, else to `default`. Nulls stay null."""
    when_clauses = " ".join(
        f"when {value} >= {literal(threshold)} then {literal(result)}"
        for threshold, result in steps
    )
    return f"case {when_clauses} when {value} is not null then {literal(default)} end"


def count_below(value: str, sorted_array: str, max_length: int) -> str:
    """Count the elements of an ascending array that are strictly less than `value`, using binary search."""
    strides = literal(
        [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]
    )
    search_step = f"(found, stride) -> if(get({sorted_array}, found + stride - 1) < {value}, found + stride, found)"
    return f"aggregate({strides}, 0, {search_step})"
