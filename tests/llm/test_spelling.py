"""The misspellings in these tests are synthetic."""

import random
import re
from bisect import bisect_right
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from lendgauge.llm import trie
from lendgauge.llm.spelling import count_words, group_variants, word_occurrences
from lendgauge.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    with_conflicting_columns,
)


def reference_variant_groups(counts: dict[str, int]) -> list[tuple]:
    alphabet = set("".join(counts))

    def find_one_edit_neighbours(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = (
            prefix + char + suffix[skip:]
            for prefix, suffix in splits
            for char in ["", *alphabet]
            for skip in (0, 1)
        )
        return {edit for edit in edits if edit in counts} - {word}

    neighbours = {
        word: sorted(
            find_one_edit_neighbours(word), key=lambda other: (-counts[other], other)
        )
        for word in counts
    }
    corrections = {
        word: candidates[0]
        for word, candidates in neighbours.items()
        if candidates and counts[candidates[0]] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def collect_variant_groups(spark, rows) -> list:
    words_df = with_conflicting_columns(
        make_df(spark, rows, "word string, n bigint")
    ).selectExpr("*", "1 as rank", "2 as form")
    return group_variants(words_df).collect()


def reference_word_counts(texts) -> dict[str, int]:
    counts = Counter(
        word.encode().lower().decode()
        for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    return {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}


def test_sample_corpus_matches_reference(spark, data_dir):
    documents_df = read_table(spark, data_dir, "documents")
    actual = group_variants(count_words(word_occurrences(documents_df))).collect()
    assert_same_rows(
        actual,
        reference_variant_groups(
            reference_word_counts(row.text for row in documents_df.collect())
        ),
    )
    assert any(row.form for row in actual)


def test_dense_vocabulary_matches_reference_across_many_slices(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(trie, "WORDS_PER_SLICE", 7)
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abé😀", k=rng.randint(0, 7))): 10 ** rng.randint(0, 7)
        for _ in range(1500)
    }
    assert_same_rows(
        collect_variant_groups(spark, counts.items()), reference_variant_groups(counts)
    )


def test_handles_chains_ties_doubled_letters_and_frequency_ratio(spark):
    chain = [("q" * (length + 1), 10**length) for length in range(12)]
    ties = [
        ("grey", 50),
        ("gray", 20),
        ("gray", 30),
        ("gry", 5),
        ("groy", 6),
        (None, 9),
        ("gruy", None),
        ("griy", 0),
    ]
    actual = {
        row.word: row[1:]
        for row in collect_variant_groups(
            spark, [*chain, *ties, ("balloon", 10), ("baloon", 1)]
        )
    }
    assert actual["q"] == ("qq", "q" * 12, 1, 1, 10)
    assert actual["gry"] == ("gray", "gray", 5, 3, 50)
    assert actual["groy"] == (None, "groy", 6, 3, None)
    assert actual["baloon"] == ("balloon", "balloon", 1, 1, 10)
    assert len(actual) == 18


def test_handles_very_long_words_and_empty_input(spark):
    long_word = "xy" * 20_000
    typo = long_word[:777] + long_word[778:]
    actual = {
        row.word: row.form
        for row in collect_variant_groups(
            spark, [(long_word, 20), (typo, 2), ("z" * 50_000, 2)]
        )
    }
    assert actual == {long_word: None, typo: long_word, "z" * 50_000: None}
    assert (
        group_variants(count_words(word_occurrences(documents(spark, [])))).collect()
        == []
    )


def test_word_counts_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (
            1,
            "ÉCOLIERS Écoliers écoliers; straßen7straßen shorter-shorter sixsix sixsix",
        ),
    ]
    counts = dict(count_words(word_occurrences(documents(spark, rows))).collect())
    assert counts == reference_word_counts(text for _, text in rows)
    assert counts["Écoliers"] == counts["straßen"] == counts["shorter"] == 2


@given(
    st.sets(st.text("abc", max_size=6)),
    st.sets(st.text("abc", max_size=4)),
    st.integers(1, 3),
)
def test_trie_node_ids_are_consistent_across_tasks_and_cover_shared_prefixes(
    words, boundaries, n_tasks
):
    boundaries, paths = sorted({"", *boundaries}), {}
    for task in range(n_tasks):
        task_words = sorted(
            word for word in words if bisect_right(boundaries, word) % n_tasks == task
        )
        paths.update(
            zip(task_words, list(trie.trie_paths(task_words, boundaries)), strict=True)
        )
    nodes = {
        (word[:depth], node)
        for word, path in paths.items()
        for depth, node in enumerate(path)
    }
    assert (
        len(nodes)
        == len({prefix for prefix, _ in nodes})
        == len({node for _, node in nodes})
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(len(word) + 1)
    )
    assert all(
        len(path) > len(word) or prefix_counts[word[: len(path)]] == 1
        for word, path in paths.items()
    )
