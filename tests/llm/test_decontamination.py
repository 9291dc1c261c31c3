import re

import pytest

from lendgauge.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    find_contamination,
)
from lendgauge.llm.queries import benchmark_leaks
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    connect,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(length, seed=item_id))
    for item_id, length in enumerate([3, 5, 9, 14, 24, 24, 54, 104, 304])
]


def items(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id bigint, text string"))


def reference_contamination(document_rows, item_rows):
    def make_shingles(words, width):
        return set(zip(*(words[start:] for start in range(width)), strict=False))

    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    tokenized_items = [
        (item_id, words)
        for item_id, text in set(item_rows)
        if (words := tokenize(text))
    ]
    for doc_id, text in document_rows:
        doc_shingles = {
            width: make_shingles(tokenize(text), width)
            for width in {min(len(words), 5) for _, words in tokenized_items}
        }
        for item_id, words in tokenized_items:
            item_shingles = make_shingles(words, min(len(words), 5))
            n_shared = len(item_shingles & doc_shingles[min(len(words), 5)])
            if 5 * n_shared >= 4 * len(item_shingles):
                yield doc_id, item_id, n_shared, len(item_shingles), n_shared / len(
                    item_shingles
                )


def make_contaminated_documents():
    """Yield documents of several sizes that embed each benchmark item.

    Items appear in full, truncated to the containment threshold, one word short of it, and split into two halves.
    """
    for size in (0, 30, 1000, 20_000):
        for item_id, text in BENCHMARK_ITEMS:
            words = text.split()
            prefix = generate_text(size, seed=1000 + item_id)
            suffix = generate_text(size, seed=2000 + item_id)
            min_words = 4 - (len(words) - 4) * -4 // 5
            midpoint = len(words) // 2
            yield f'{prefix} "{text.upper().replace(" ", ", ")}" {suffix}'
            yield " ".join([prefix, *words[:min_words], "zzz", suffix])
            yield " ".join([prefix, *words[: min_words - 1], "zzz", suffix])
            yield " ".join([*words[:midpoint], "zzz", prefix, *words[midpoint:]])


@pytest.mark.parametrize(
    "settings", [ContainmentSettings(), ContainmentSettings(block_shingles=200)]
)
def test_contamination_matches_brute_force(spark, settings):
    rows = list(enumerate(make_contaminated_documents()))
    expected = list(reference_contamination(rows, BENCHMARK_ITEMS))
    assert 0.8 in {row[-1] for row in expected} and len(expected) < len(rows)
    assert_same_rows(
        find_contamination(
            documents(spark, rows), items(spark, BENCHMARK_ITEMS), settings
        ).collect(),
        expected,
    )

    clean_df = drop_contaminated(
        documents(spark, rows), items(spark, BENCHMARK_ITEMS), settings
    )
    assert {row.doc_id for row in clean_df.select("doc_id").collect()} == set(
        range(len(rows))
    ) - {r[0] for r in expected}
    assert clean_df.columns == documents(spark, []).columns


def test_signatures_are_longer_for_smaller_items_and_larger_documents():
    bits = ContainmentSettings().signature_bits
    assert bits(4, 15) > bits(4, 9) > bits(8, 9)
    assert 2 ** bits(8, 15) <= 2**15 / 8


def test_handles_edge_case_documents_and_benchmark_items(spark):
    tail = " ".join(LONG_TEXT.split()[-20:])
    edge_case_items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, tail),
        (4, tail),
        (5, tail),
        (None, generate_text(40, seed=907)),
    ]
    actual = find_contamination(
        documents(spark, EDGE_CASE_DOCUMENTS), items(spark, edge_case_items)
    ).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(906, 4), (906, 5), (907, None), (907, None)]
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), items(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_DOCUMENTS), items(spark, [])
    ).count() == len(EDGE_CASE_DOCUMENTS)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    conn = connect(data_dir)
    tables = (
        conn.sql(query).fetchall()
        for query in ("SELECT doc_id, text FROM documents", "FROM benchmark")
    )
    expected = list(reference_contamination(*tables))
    assert expected
    assert_same_rows(benchmark_leaks(spark, data_dir).collect(), expected)
