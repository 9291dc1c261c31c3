"""Threshold-based quality rules, compiled into a single projection of built-in Spark functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. Each document is evaluated independently,
so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au ce dans de du en est et il la le les ne par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class Threshold:
    """A rule requiring `measure`, or its ratio to the metric `per`, to be between `low` and `high` inclusive.

    A zero denominator passes. So do documents with fewer than `from_words` words, where a ratio would be too noisy.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        """Return whether a document's `metrics` struct violates this rule."""
        value = (
            F.try_divide(metrics[self.measure], metrics[self.per])
            if self.per
            else metrics[self.measure]
        )
        out_of_range = (value < F.lit(self.low)) | (value > F.lit(self.high))
        return (metrics["n_words"] >= self.from_words) & out_of_range.eqNullSafe(True)


# Minimum requirements for usable text in any corpus.
BASE_RULES = (
    Threshold("too_short", "n_words", low=20),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", high=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Threshold("word_length", "word_chars", per="n_words", low=2.5, high=12),
    Threshold("symbols", "n_symbols", per="n_words", high=0.1),
    Threshold("few_stop_words", "n_stop_words", per="n_words", low=0.02, from_words=50),
    Threshold("few_alphabetic_words", "n_alphabetic_words", per="n_words", low=0.6),
    Threshold("shouting", "n_shouted_words", per="n_words", high=0.5),
    Threshold("stuttering", "n_stuttered_words", per="n_words", high=0.3),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Threshold("cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.5),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Threshold] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, all metrics, the `failed_rules` names and `kept` (true if no rule failed) for each row.

    Null or empty text has no words, so all its metrics are 0. Duplicate rows and null ids get no special handling.
    Other columns are ignored, and empty input returns an empty result.
    """
    evaluated_df = documents.select(
        "doc_id", _evaluate_rules(F.col("text"), rules, stop_words).alias("judgement")
    )
    passed = F.size("judgement.failed_rules") == 0
    return evaluated_df.select(
        "doc_id", "judgement.measures.*", "judgement.failed_rules", passed.alias("kept")
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Threshold] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all input columns."""
    return documents.filter(
        F.size(_evaluate_rules(F.col("text"), rules, stop_words)["failed_rules"]) == 0
    )


def _evaluate_rules(
    text: Column, rules: Sequence[Threshold], stop_words: Sequence[str]
) -> Column:
    def apply_rules(metrics: Column) -> Column:
        failed_names = F.array(
            *(F.when(rule.is_broken(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            metrics.alias("measures"),
            F.array_compact(failed_names).alias("failed_rules"),
        )

    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = _evaluate_once(
        words,
        lambda words: _evaluate_once(
            lines, lambda lines: _compute_measures(text, words, lines, stop_words)
        ),
    )
    return _evaluate_once(metrics, apply_rules)


def _compute_measures(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    """Build a struct of all metrics a `Threshold` can reference. Blank lines are not counted."""
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_stop_words": _count(words, lambda word: word.isin(stop_word_variants)),
        "n_alphabetic_words": _count(words, lambda word: word.rlike(r"\p{L}")),
        "n_shouted_words": F.regexp_count(text, F.lit(r"\p{Lu}{2}\S*")),
        "n_stuttered_words": _count(words, lambda word, i: word == F.get(words, i - 1)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": _count(lines, lambda line: line.rlike(r"^\s*[-*•]\s")),
        "n_ellipsis_lines": _count(
            lines, lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once in the text.

    Most texts short-circuit because their window hashes are all distinct. Otherwise the windows are sorted to make
    duplicates adjacent, and each duplicate window contributes the words not already covered by the previous one.
    """
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, WINDOW_WORDS), " ").alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                F.get(windows, i - 1)["text"], F.get(windows, i + 1)["text"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    exact_count = _evaluate_once(
        _evaluate_once(
            F.sort_array(F.transform(starts, build_window)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(exact_count)
    )


def _count(items: Column, condition: Callable[..., Column]) -> Column:
    return F.size(F.filter(items, condition))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    A named column is not enough: the optimizer may inline its expression into a lambda that runs once per word.
    """
    return F.transform(F.array(value), func)[0]
