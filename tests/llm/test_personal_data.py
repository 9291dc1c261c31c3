"""All addresses, numbers and names in these tests are synthetic."""

import re
from hashlib import sha256

from hypothesis import example, given, settings
from hypothesis import strategies as st

from lendgauge.llm.identifiers import find_mentions, patterns
from lendgauge.llm.personal_data import BootstrapSettings, find_personal_data
from lendgauge.llm.queries import personal_data_spans
from lendgauge.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_df, generate_text


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    digits = extract_digits(match)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_matches(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_unvalidated_spans(spark, texts: list[str], **options) -> dict[str, str]:
    """Run PII detection and map the text of each unvalidated span to its kind."""
    rows = find_personal_data(
        documents(spark, enumerate(texts)), **options
    ).documents.collect()
    return {
        texts[row.doc_id][s.start : s.end]: s.kind
        for row in rows
        for s in row.spans
        if not s.validated
    }


def embed_in_text(phrases: list[str]) -> list[str]:
    return [
        f"{generate_text(12, n)} {phrase} {generate_text(12, -n).partition(' ')[2]}"
        for n, phrase in enumerate(phrases, 1)
    ]


TEXT_FRAGMENTS = [*"aé😀@.-_ +()\n01", "25", "256", "4111", "1111", "b.c", "1.2"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@example("a@b.c_d@e.f @g.h@i.j x@y@z.w")
@example("1.2.3.4.5.6.7.8 256.1.1.1.1 0000255.0.0.1")
@example(
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, +4222222222222"
)
def test_validated_identifiers_match_reference(text):
    assert [
        mention for mention in find_mentions(text) if mention[0]
    ] == reference_matches(text)


def test_long_runs_are_searched_in_one_pass():
    for fragment in ("a", "7", "1.", "@", "+1", "a@", "1 "):
        assert (
            "email",
            200_000 * len(fragment) + 1,
            200_000 * len(fragment) + 6,
        ) in find_mentions(fragment * 200_000 + ";a@b.c")


def test_patterns_include_context_words_and_token_shape():
    assert set(patterns("Please CALL me  on: 555-0134, today", 20, 28)) == {
        *("call me on: <*>", "me on: <*>", "on: <*>", "<*> , today"),
        *("on: <d3-d4>", "<d3-d4> , today"),
    }


def test_bootstrapping_discovers_new_identifiers_each_round(spark, as_if_large):
    local_numbers = [f"555-01{i:02}" for i in range(16)]
    texts = embed_in_text(
        [f"ring me on +1 202 555 02{i:02}" for i in range(60)]
        + [f"ring me on {number}" for number in local_numbers]
        + [f"his pager is {number}" for number in [*local_numbers, "PG-77341"]]
        + ["or try PG-77341"]
        + [f"see part number XK-{4000 + i}" for i in range(30)]
        + [f"see part number +1 202 555 03{i:02}" for i in range(10)]
    )
    expected_first_round = dict.fromkeys(local_numbers, "phone")
    assert (
        detect_unvalidated_spans(spark, texts, settings=BootstrapSettings(max_rounds=1))
        == expected_first_round
    )
    result = find_personal_data(documents(spark, enumerate(texts)))
    spans_by_text = {texts[row.doc_id]: row.spans for row in result.documents.collect()}
    assert all(bool(spans_by_text[text]) != ("XK-" in text) for text in texts)
    assert all(
        span.kind == "phone" for spans in spans_by_text.values() for span in spans
    )
    first_round_by_pattern = dict(
        result.patterns.groupBy("pattern").min("round").collect()
    )
    assert (
        first_round_by_pattern["ring me on <*>"],
        first_round_by_pattern["his pager is <*>"],
    ) == (1, 2)


def test_bootstrapping_ignores_duplicates_and_ambiguous_contexts(spark):
    duplicate_texts = ["write to ann@example.org soon"] * 100 + [
        "write to AB-123456 soon"
    ]
    ambiguous_phrases = [
        f"found {entity}"
        for n in range(20)
        for entity in (f"u{n}@example.org", f"10.0.0.{n}")
    ]
    assert (
        detect_unvalidated_spans(
            spark,
            duplicate_texts + embed_in_text([*ambiguous_phrases, "found CD-654321"]),
        )
        == {}
    )


def test_custom_seeds_bootstrap_new_entity_kind(spark):
    customer_ids = [f"C{90210 + 7 * i}" for i in range(14)]
    seeds_df = make_df(
        spark,
        [(customer_id, "customer") for customer_id in [*customer_ids[:12], None]],
        "entity string, kind string",
    )
    texts = embed_in_text(
        [f"customer no. {customer_id}" for customer_id in customer_ids]
    )
    assert detect_unvalidated_spans(spark, texts, seeds=seeds_df) == dict.fromkeys(
        customer_ids, "customer"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *[(1, "😀 +4222222222222 a@10.0.0.1")] * 2]
    actual = find_personal_data(documents(spark, rows)).documents.collect()
    assert sorted(map(str, (row.doc_id for row in actual))) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    overlapping_spans = [
        ("email", 17, 27),
        ("ip", 19, 27),
        ("card", 3, 16),
        ("phone", 2, 16),
    ]
    assert all(
        [span[:3] for span in row.spans]
        == (overlapping_spans if row.doc_id == 1 else [])
        for row in actual
    )
    assert find_personal_data(documents(spark, [])).documents.collect() == []


def test_sample_corpus_matches_reference(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    actual = personal_data_spans(spark, data_dir).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        expected = reference_matches(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in FORMATS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
