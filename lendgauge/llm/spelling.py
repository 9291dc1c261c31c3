"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Every node in the trie of all words, and in the trie of the reversed words, gets an id. A word with one position deleted
or inserted is then encoded as a pair of node ids: the prefix before that position and the suffix after it. Two words
are at edit distance 1 if and only if they share such a pair, so no candidate verification is needed. See Belazzougui,
"Faster and Space-Optimal Edit Distance 1 Dictionary" (2009).

Words that share a pair differ in one character, so each group is bounded by the alphabet size plus one. A group's size
and most frequent word are computed without enumerating word pairs.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.columns import column_mapping, aliased_columns, named_struct
from lendgauge.llm.tasks import clean_text
from lendgauge.llm.trie import sample_range_boundaries, with_trie_path
from lendgauge.operators.ranking import with_positions
from lendgauge.operators.skew import salted_join
from lendgauge.sources.scratch import materialize, materialize_with_totals

# ASCII letters and the upper quarter of Latin-1, as a character class.
LETTERS = "[A-Za-zÀ-ÿ]"
# Shorter words are mostly one edit away from other real words.
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10


def word_occurrences(
    documents: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` letters, with A-Z lowercased.

    Texts are never truncated, and null or empty text yields no words. Duplicate rows and null ids get no special
    handling. Other columns are ignored.
    """
    matches = F.explode(
        F.regexp_extract_all(
            clean_text("text"), F.lit(f"{letter_pattern}{{{min_length},}}"), 0
        )
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", matches.alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    occurrences_df: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    long_words_df = occurrences_df.filter(F.length("word") >= min_length)
    return (
        long_words_df.groupBy("word")
        .agg(*aliased_columns(n="count(*)"))
        .filter(f"n >= {min_count}")
    )


def group_variants(words_df: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Return the canonical `form`, `root`, count `n`, neighbour count `n_near` and `form_n` of each distinct `word`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. `form` is a word's most
    frequent neighbour, with ties broken by code-point order, and `form_n` is its count. Both are null unless it is at
    least `min_ratio` times as frequent as the word. `root` is the end of the chain of forms, possibly the word itself.

    Words may be of any length, including empty. Counts of duplicate words are summed, and rows without a word or a
    positive count are dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more common than its variants, or they could lead in a circle"
        )
    counts_df = (
        words_df.filter("word is not null and n > 0")
        .groupBy("word")
        .agg(*aliased_columns(n="sum(n)"))
    )
    counts_df, totals = materialize_with_totals(
        counts_df, "words", n_words="count(*)", spread="nvl(max(n) / min(n), 1)"
    )
    # Words with a lower rank are preferred as canonical forms.
    ranked_df = with_positions(counts_df, [F.desc("n"), "word"]).selectExpr(
        "position as rank", "word", "n"
    )

    paths_df = ranked_df.select("rank", "word")
    for name, trie_key in {
        "prefixes": F.col("word"),
        "suffixes": F.reverse("word"),
    }.items():
        paths_df = with_trie_path(
            paths_df,
            trie_key,
            name,
            sample_range_boundaries(counts_df, trie_key, totals["n_words"]),
        )
    form_exprs = {
        name: f"if(form_n >= {min_ratio} * n, {name}, null)"
        for name in ("form", "form_n")
    }
    forms_df = (
        _aggregate_neighbours(_build_node_pairs(paths_df))
        .join(ranked_df.toDF("best", "form", "form_n"), "best")
        .join(ranked_df, "rank", "right")
        .select("word", "n", *aliased_columns(n_near="nvl(n_near, 0)", **form_exprs))
    )
    forms_df = materialize(forms_df, "forms")
    roots_df = _resolve_roots(
        forms_df.filter("form is not null").selectExpr("word", "form as root"),
        min_ratio,
        totals["spread"],
    )
    resolved_df = forms_df.join(roots_df, "word", "left")
    return resolved_df.selectExpr(
        "word", "form", "nvl(root, word) as root", "n", "n_near", "form_n"
    )


def _build_node_pairs(paths_df: DataFrame) -> DataFrame:
    """Return a (`rank`, `prefix`, `suffix`) row for each deletion (`skips`) and insertion position in each word.

    Deleting any letter of a run such as "ll" gives the same shorter word, so the first is flagged as `leading`.
    """

    def build_entries_sql(n_deleted: int, leading_expr: str) -> str:
        suffix = f"get(suffixes, size(letters) - at - {n_deleted})"
        entry = named_struct(
            prefix="node", suffix=suffix, skips=f"{n_deleted} > 0", leading=leading_expr
        )
        return f"filter(transform(prefixes, (node, at) -> {entry}), entry -> entry.suffix is not null)"

    deletions = build_entries_sql(
        1, "get(letters, at) is distinct from get(letters, at - 1)"
    )
    insertions = build_entries_sql(0, "false")
    letters_df = paths_df.withColumns(
        column_mapping(letters="slice(split(word, ''), 1, length(word))")
    )
    return letters_df.selectExpr("rank", f"inline(concat({deletions}, {insertions}))")


def _aggregate_neighbours(pairs_df: DataFrame) -> DataFrame:
    """For each `rank` with neighbours, return their count `n_near` and the minimum rank `best`, including its own."""
    pair_window = "over (partition by prefix, suffix)"
    pair_stats = column_mapping(
        n_skipping=f"count_if(skips) {pair_window}",
        n_leading=f"count_if(leading) {pair_window}",
        n_inserting=f"count_if(not skips) {pair_window}",
        best=f"min(rank) {pair_window}",
    )
    neighbour_count = (
        "sum(if(skips, n_skipping - 1 + if(leading, n_inserting, 0), n_leading))"
    )
    shared_pairs_df = pairs_df.withColumns(pair_stats).filter(
        "n_skipping + n_inserting > 1"
    )
    return shared_pairs_df.groupBy("rank").agg(
        *aliased_columns(n_near=neighbour_count, best="min(best)")
    )


def _resolve_roots(
    edges_df: DataFrame, min_ratio: float, max_count_ratio: float
) -> DataFrame:
    """Resolve each word's `root` to the end of its chain of forms by pointer jumping.

    Counts grow by a factor of at least `min_ratio` per step, so `max_count_ratio` (the highest count divided by the
    lowest) bounds the chain length.
    """
    n_steps = 1
    while min_ratio**n_steps < max_count_ratio:
        next_hop_df = salted_join(
            edges_df, edges_df.toDF("root", "beyond"), ["root"], "word", "left"
        )
        edges_df = materialize(
            next_hop_df.selectExpr("word", "nvl(beyond, root) as root"), "roots"
        )
        n_steps = 2 * n_steps
    return edges_df
