"""Read the untyped fields of a bank extract. Whatever cannot be read becomes null; nothing raises."""

from collections.abc import Mapping

from lendgauge.functions.literals import literal

NO_BREAK_SPACE = "\xa0"
PADDING = " \t\n\v\f\r" + NO_BREAK_SPACE
# Birth numbers of women carry the month plus 50.
FEMALE_MONTH_OFFSET = 50


def text(field: str, placeholder: str | None = None) -> str:
    """The text without padding; null if nothing is left, or only the `placeholder` that stands for no value."""
    value = f"nullif({_trim_padding(field)}, '')"
    return f"nullif({value}, {literal(placeholder)})" if placeholder else value


def label(field: str, labels: Mapping[str, str]) -> str:
    """The label of a code. Unlisted codes stay as they are, and case matters.

    Nearly all codes are written cleanly, so the field is looked up once before any trimming.
    """
    lookups = (
        f"try_element_at({literal(labels)}, {code})"
        for code in (field, _trim_padding(field))
    )
    return f"coalesce({', '.join(lookups)}, {text(field)})"


def whole_number(field: str, data_type: str = "int") -> str:
    """An optional minus and digits."""
    return _parse_number(field, "-?[0-9]++", data_type)


def decimal_number(field: str, precision: int = 12) -> str:
    """An optional minus, digits and up to two decimals after a point."""
    return _parse_number(
        field, r"-?[0-9]++(?:\.[0-9][0-9]?)?", f"decimal({precision},2)"
    )


def short_date(field: str) -> str:
    """A `YYMMDD` date of the 1900s; anything after the six digits, such as a time, is ignored."""
    digits = f"trim(leading {literal(PADDING)} from {field})"
    # The cast rejects anything but digits, except in the last place, where it would tolerate a blank or a `T`.
    day = (
        f"if(substr({digits}, 6, 1) between '0' and '9', substr({digits}, 5, 2), null)"
    )
    return f"try_cast(concat('19', substr({digits}, 1, 2), '-', substr({digits}, 3, 2), '-', {day}) as date)"


def birth_date(birth_number: str) -> str:
    """The date inside a birth number."""
    digits = _birth_digits(birth_number)
    month = f"{_birth_month(digits)} - {FEMALE_MONTH_OFFSET} * int({_birth_month(digits)} > {FEMALE_MONTH_OFFSET})"
    return f"try_cast(concat('19', substr({digits}, 1, 2), '-', {month}, '-', substr({digits}, 5, 2)) as date)"


def gender(birth_number: str) -> str:
    """`F` or `M`, as a birth number tells."""
    is_female = f"{_birth_month(_birth_digits(birth_number))} > {FEMALE_MONTH_OFFSET}"
    return f"case {is_female} when true then 'F' when false then 'M' end"


def _trim_padding(field: str) -> str:
    return f"btrim({field}, {literal(PADDING)})"


def _parse_number(field: str, pattern: str, data_type: str) -> str:
    """The cast skips ASCII padding by itself, and the pattern keeps out the other notations that it would accept."""
    padded = literal(rf"\A[{PADDING}]*+{pattern}[{PADDING}]*+\z")
    return f"if({field} rlike {padded}, try_cast(replace({field}, '{NO_BREAK_SPACE}') as {data_type}), null)"


def _birth_digits(birth_number: str) -> str:
    return f"regexp_substr({_trim_padding(birth_number)}, '^[0-9]{{6}}')"


def _birth_month(digits: str) -> str:
    return f"int(substr({digits}, 3, 2))"
