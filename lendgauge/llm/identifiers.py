"""Find identifiers in a text: format-validated PII, other candidates, and their context patterns.

Offsets are in code points, and end offsets are exclusive. Every search runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[int, int]

# Allowed candidate lengths in characters. Shorter tokens are mostly years and amounts, and longer ones encoded data.
CANDIDATE_LENGTHS = range(6, 129)
CONTEXT_CHARS = 48

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind avoids retrying the match at every digit of a long number.
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")

# Matches a token from its first digit, at sign or underscore. Spaces and parentheses may separate digit groups.
_CANDIDATE_TAIL = re.compile(
    r"[0-9@_](?:[\w@]+|[.+/-](?=\w)|(?<=[0-9])\)?[ -]\(?(?=[0-9]))*", re.ASCII
)
_CANDIDATE_HEAD_CHARS = string.ascii_letters + ".+-"
_WORD_THEN_GAP = re.compile(r"\w+\W*")
_GAP_THEN_WORD = re.compile(r"\W*\w+")
_ALPHANUMERICS = re.compile(r"[A-Za-z0-9]+")
_DIGITS_AS_ZERO = str.maketrans(string.digits, "0" * 10)


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan back for the local part. Trying a local part at every letter would be quadratic."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = _find_run_start(
            text, min_start, domain.start(), _EMAIL_LOCAL_PART_CHARS
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield start, domain.end()
        min_start = domain.end() if has_local_part else domain.start()


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _DOTTED_QUAD.finditer(text):
        octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _DIGIT_GROUPS.finditer(text):
        digits = _NON_DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _find_phone_numbers(text: str) -> Iterator[Span]:
    matches = _INTERNATIONAL_NUMBER.finditer(text)
    return (
        match.span()
        for match in matches
        if 9 <= len(_NON_DIGITS.sub("", match[0])) <= 15
    )


# PII types validated by format. Each validator finds the leftmost non-overlapping matches and drops invalid ones.
VALIDATORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}


def find_mentions(text: str) -> list[tuple[str | None, int, int]]:
    """Return (PII type, start, end) for each validated identifier, plus candidates that overlap none (type None)."""
    validated = [
        (pii_type, *span)
        for pii_type, find_spans in VALIDATORS.items()
        for span in find_spans(text)
    ]
    is_covered = bytearray(len(text))
    for _, start, end in validated:
        is_covered[start:end] = b"\1" * (end - start)
    return validated + [
        (None, start, end)
        for start, end in _candidates(text)
        if not any(is_covered[start:end])
    ]


def _candidates(text: str) -> Iterator[Span]:
    min_start = 0
    for tail in _CANDIDATE_TAIL.finditer(text):
        token = text[
            _find_run_start(
                text, min_start, tail.start(), _CANDIDATE_HEAD_CHARS
            ) : tail.end()
        ].lstrip(".-")
        min_start = tail.end()
        if len(token) in CANDIDATE_LENGTHS:
            yield tail.end() - len(token), tail.end()


def _find_run_start(text: str, min_start: int, end: int, allowed_chars: str) -> int:
    """Return the start offset of the run of `allowed_chars` ending at `end`, no earlier than `min_start`."""
    return min_start + len(text[min_start:end].rstrip(allowed_chars))


def patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a mention, with the context lowercased and its digits replaced by zeros.

    In `call me on <*>`, `on <*>` and `<*> today` the slot matches any identifier. In `on <d3-d4>` and `<d3-d4> today`
    it matches only identifiers of that shape.
    """
    before = _WORD_THEN_GAP.findall(
        _normalize_context(text[max(start - CONTEXT_CHARS, 0) : start])
    )
    after = _GAP_THEN_WORD.match(_normalize_context(text[end : end + CONTEXT_CHARS]))
    slots = "<*>", f"<{_ALPHANUMERICS.sub(_encode_run_shape, text[start:end])}>"
    raw_patterns = [
        f"{''.join(before[-n_words:])} <*>"
        for n_words in (2, 3)
        if len(before) >= n_words
    ]
    raw_patterns += [f"{before[-1]} {slot}" for slot in slots if before]
    raw_patterns += [f"{slot} {after[0]}" for slot in slots if after]
    return [" ".join(pattern.split()) for pattern in raw_patterns]


def _normalize_context(context: str) -> str:
    return context.lower().translate(_DIGITS_AS_ZERO)


def _encode_run_shape(run: re.Match) -> str:
    return (
        "a" if run[0].isalpha() else f"{'d' if run[0].isdigit() else 'x'}{len(run[0])}"
    )
