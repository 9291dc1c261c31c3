import random
import re
from collections import Counter

from lendgauge.llm.quality import WORD, Threshold, assess_quality, drop_low_quality
from lendgauge.llm.queries import BASE_QUALITY_SQL, quality_verdicts
from lendgauge.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    connect,
    documents,
    get_physical_plan,
    generate_text,
)

WORDS = generate_text(100, seed=1).split()
LINES = [generate_text(6, seed) for seed in range(12)]


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_failed_rules(spark, texts, *rules):
    return [
        row.failed_rules
        for row in sorted(
            assess_quality(documents(spark, enumerate(texts)), *rules).collect()
        )
    ]


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "a\n",
        "b ",
        "😀#\u00a0 ",
        "\n",
        " \r\n",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(150)]
    rows += [*EDGE_CASE_DOCUMENTS, (999, "x y " * 100_000)]
    metrics_df = assess_quality(documents(spark, rows))
    metrics_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics_df.collect(),
        [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows],
    )


def test_each_rule_flags_matching_low_quality_text(spark):
    failing_text_by_rule = {
        "too_short": " ".join(WORDS[:19]),
        "repeated_passages": " ".join(WORDS[:84] + WORDS[1:17]),
        "word_length": " ".join(word if len(word) < 4 else word * 4 for word in WORDS),
        "symbols": " ".join(WORDS) + "$" * 11,
        "few_stop_words": " ".join(word for word in WORDS if len(word) > 3),
        "few_alphabetic_words": " ".join(
            f"{word} {i}00" for i, word in enumerate(WORDS)
        ),
        "shouting": " ".join(WORDS[:30]).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in WORDS),
        "repeated_lines": "\n".join(
            [*WORDS[:3], " ".join(WORDS), *random.Random(0).choices(WORDS[:3], k=7)]
        ),
        "bullet_lines": "\n".join(f"- {line}" for line in LINES),
        "cut_off_lines": "\n".join(f"{line}..." for line in LINES),
    }
    assert get_failed_rules(spark, failing_text_by_rule.values()) == [
        [name] for name in failing_text_by_rule
    ]


def test_thresholds_are_inclusive(spark):
    texts = [
        " ".join(WORDS[:20]),
        " ".join(WORDS[:85] + WORDS[1:16]),
        " ".join(WORDS) + "$" * 10,
        "\n".join(LINES),
    ]
    assert get_failed_rules(spark, texts) == [[]] * 4


def test_custom_thresholds_replace_defaults(spark):
    assert get_failed_rules(
        spark, ["a b", "a b c"], [Threshold("wordy", "n_words", high=2)]
    ) == [[], ["wordy"]]
    assert get_failed_rules(spark, [None], []) == [[]]


def test_filter_preserves_schema_and_handles_edge_cases_and_empty_input(spark):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    assert drop_low_quality(df).dtypes == df.dtypes
    assert_same_rows(
        drop_low_quality(df).select("doc_id").collect(), zip([906, 907, 907, None])
    )
    assert assess_quality(documents(spark, [])).collect() == []


def test_plan_has_no_shuffle_explode_or_udf_and_tokenizes_once(spark, data_dir):
    for transform in (assess_quality, drop_low_quality):
        plan = get_physical_plan(transform(read_table(spark, data_dir, "documents")))
        assert not re.search("Exchange|Generate|Python|Arrow", plan)
        assert plan.partition("FileScan")[0].count(f"{WORD}, 0)") == 1


def test_sample_corpus_matches_reference_sql_and_labels(spark, data_dir):
    verdicts = quality_verdicts(spark, data_dir).collect()
    conn = connect(data_dir)
    assert_same_rows(
        [row[:7] for row in verdicts], conn.sql(BASE_QUALITY_SQL).fetchall()
    )
    labels = dict(conn.sql("SELECT doc_id, quality FROM labels").fetchall())
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in verdicts
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches) and not any(
        row.kept and row.base_failed for row in verdicts
    )
