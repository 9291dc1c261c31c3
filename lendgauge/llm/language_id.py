"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, character n-grams, word hash and lexicon label. Learned transition scores let
ambiguous words take the language of their context while still detecting code-switching. Training only needs
document-level labels: mixed-language sequences are synthesised by concatenating excerpts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.errors import LendgaugeError
from lendgauge.functions.literals import literal
from lendgauge.llm.arrays import (
    to_list_array,
    to_struct_array,
    find,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    find_run_starts,
    sum_by_group,
)
from lendgauge.llm.chain_crf import Lattice
from lendgauge.llm.sampling import oversample_by_hash
from lendgauge.llm.tasks import (
    clean_text,
    expand_struct,
    broadcast_model,
    make_text_udf,
)
from lendgauge.llm.words import LETTERS, Words

UNDETERMINED = "und"
MAX_FEATURE_BITS = 18
AFFIX_LETTERS = 4
# Inference is vectorised across sequences, so larger chunks than usual need fewer steps per word. A chunk holds one
# score per letter and language, so the chunk size is scaled down above CHUNK_LANGUAGES languages.
CHUNK_BYTES, CHUNK_LANGUAGES = 2 << 20, 8

# Multiplier for 32-bit Fibonacci hashing: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class CrfSettings:
    """Model size limits, sampling limits and training hyperparameters.

    Attributes:
        max_languages: maximum number of distinct labels. More raise an error, as they are unlikely to be languages.
        max_weights: model size limit, in four-byte weights. With many languages, hash buckets are reduced to fit.
        documents_per_language, excerpts_per_document, excerpt_words, excerpt_chars: upper bounds on the sample.
        excerpts_per_sequence, sequences_per_step: excerpts concatenated per training sequence, and the batch size.
        steps, learning_rate, l2: AdaGrad hyperparameters for maximising the conditional log-likelihood.
    """

    max_languages: int = 4096
    max_weights: int = 1 << 24
    documents_per_language: int = 1000
    excerpts_per_document: int = 8
    excerpt_words: int = 40
    excerpt_chars: int = 400
    excerpts_per_sequence: int = 3
    sequences_per_step: int = 64
    steps: int = 200
    learning_rate: float = 0.15
    l2: float = 0.01


DEFAULT_CRF_SETTINGS = CrfSettings()


@dataclass(frozen=True)
class LanguageCrf:
    """A trained language identification CRF.

    Attributes:
        weights: feature-by-language weight matrix. Hashed features come first, then one row per lexicon label.
        transitions: transition scores from the language of one word to the language of the next.
        lexicon, lexicon_languages: sorted hashes of frequent words, and the language in which each has the highest
            relative frequency.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_languages: np.ndarray

    def features(self, words: Words) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return row indices into `weights` for the per-letter n-grams, in word order, and the per-word features."""
        letter_indices = np.flatnonzero(words.codes)
        ngrams = [words.codes[letter_indices] * _HASH_MULTIPLIER]
        for neighbour_indices in (letter_indices + 1, letter_indices - 1):
            ngrams.append(
                (ngrams[-1] + (ngrams[-1] >> 15) + words.codes[neighbour_indices])
                * _HASH_MULTIPLIER
            )

        hashes = words.hashes()
        in_lexicon, lexicon_indices = find(self.lexicon, hashes)
        lexicon_labels = np.full(len(hashes), len(self.languages))
        lexicon_labels[in_lexicon] = self.lexicon_languages[lexicon_indices]
        feature_hashes = [
            hashes,
            *words.prefixes(AFFIX_LETTERS),
            *words.suffixes(AFFIX_LETTERS),
        ]
        hash_bits = (len(self.weights) - len(self.languages) - 1).bit_length() - 1
        word_features = [
            (feature >> (64 - hash_bits)).view(np.int64) for feature in feature_hashes
        ]
        return [ngram >> (32 - hash_bits) for ngram in ngrams], [
            *word_features,
            lexicon_labels + (1 << hash_bits),
        ]

    def emissions(
        self,
        words: Words,
        letter_features: list[np.ndarray],
        word_features: list[np.ndarray],
    ) -> np.ndarray:
        """Compute the emission score for each word and language from the output of `features`."""
        letter_scores = sum(
            self.weights.take(indices, axis=0) for indices in letter_features
        )
        word_scores = sum(
            self.weights.take(indices, axis=0) for indices in word_features
        )
        return word_scores + np.add.reduceat(
            letter_scores, lengths_to_offsets(words.ends - words.starts)[:-1]
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict `lang_pred`, `score` and `spans` for each text."""
        words = Words.of(texts, LETTERS)
        emissions = self.emissions(words, *self.features(words))
        marginals = Lattice.of(emissions, self.transitions, words.lengths).marginals()
        text_indices = lengths_to_row_indices(words.lengths)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        lang_fractions = (
            sum_by_group(text_indices, marginals, len(texts))
            / np.maximum(words.lengths, 1)[:, None]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )

        labels = marginals.argmax(axis=1)
        first_words = find_run_starts(text_indices * len(lang_names) + labels)
        last_words = np.append(first_words, len(labels))[1:] - 1
        text_offsets = words.text_starts[text_indices[first_words]]
        spans = to_struct_array(
            start=words.starts[first_words] - text_offsets,
            end=words.ends[last_words] - text_offsets,
            lang=lang_names.take(labels[first_words]),
        )
        return to_struct_array(
            lang_pred=lang_names.take(
                np.where(has_letter, lang_fractions.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(lang_fractions.max(axis=1), 1) * has_letter,
            spans=to_list_array(
                spans, np.bincount(text_indices[first_words], minlength=len(texts))
            ),
        )


def identify_languages(documents: DataFrame, model: LanguageCrf) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for each row, predicted from its full text only.

    `lang_pred` is the language with the highest expected fraction of words, with ties broken alphabetically, and
    `score` is that fraction. `spans` are runs of words with the same most likely language, given as zero-based code
    point offsets `start` and `end` plus `lang`. Null texts and texts without letters get `und` with score 0. Duplicate
    rows and null ids are labelled normally. Other columns are ignored, and empty input gives an empty result.
    """
    get_model = broadcast_model(documents.sparkSession, model)
    chunk_bytes = (
        CHUNK_BYTES * CHUNK_LANGUAGES // max(len(model.languages), CHUNK_LANGUAGES)
    )
    identify_udf = make_text_udf(
        lambda texts: get_model().identify(texts), _RESULT_SCHEMA, chunk_bytes
    )
    return documents.select("doc_id", expand_struct(identify_udf("text")))


def train_language_crf(
    documents: DataFrame, settings: CrfSettings = DEFAULT_CRF_SETTINGS
) -> LanguageCrf:
    """Train the CRF on a bounded sample of rows with a non-null `lang` and at least one letter in `text`.

    Texts are deduplicated, and the sample is independent of row order. If no rows qualify, the model only predicts
    `und`. Raises `LendgaugeError` if there are more than `max_languages` distinct labels.
    """
    sample = _sample_excerpts(documents, settings)
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    excerpts = sample["excerpt"].combine_chunks()
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    hash_bits = min(
        (settings.max_weights // len(languages)).bit_length() - 1, MAX_FEATURE_BITS
    )
    weights = np.zeros(
        ((1 << hash_bits) + len(languages) + 1, len(languages)), np.float32
    )
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    # Hold out half of the excerpts from the lexicon, or label leakage would make the model over-rely on it.
    model = LanguageCrf(
        languages,
        weights,
        transitions,
        *_build_lexicon(excerpts[::2], labels[::2], len(languages)),
    )
    if len(languages) > 1:
        _maximise_likelihood(model, excerpts, labels, settings)
    return model


def _sample_excerpts(documents: DataFrame, settings: CrfSettings) -> pa.Table:
    """Sample (`lang`, `excerpt`) rows of random offset and length from a similar number of documents per language."""
    texts_df = documents.select("lang", clean_text("text").alias("text"))
    valid_df = texts_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(settings.max_languages + 1)
    )
    if len(counts) > settings.max_languages:
        raise LendgaugeError(
            f"The documents carry more than max_languages = {settings.max_languages} labels"
        )

    fractions = {
        language: settings.documents_per_language / count
        for language, count in counts.items()
    } or {"": 0.0}
    candidates_df = oversample_by_hash(
        valid_df, ["text"], F.expr(f"{literal(fractions)}[lang]")
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sampled_df = candidates_df.withColumn("rank", rank).filter(
        F.col("rank") <= settings.documents_per_language
    )

    # Excerpts start at any character, to cover texts without spaces. The first word may be truncated, so it is dropped
    # when there are more than two.
    substring_expr = f"substr(text, pmod(hash(lot, number), length(text)) + 1, {settings.excerpt_chars})"
    n_words_expr = f"pmod(hash(number, lot), {settings.excerpt_words}) + 1"
    excerpts_df = (
        sampled_df.selectExpr(
            "*", f"explode(sequence(1, {settings.excerpts_per_document})) as number"
        )
        .selectExpr(
            "lang", "lot", "number", rf"split({substring_expr}, '\\s+') as words"
        )
        .selectExpr(
            "lang",
            f"array_join(slice(words, if(size(words) > 2, 2, 1), {n_words_expr}), ' ') as excerpt",
        )
    )
    return excerpts_df.toArrow().sort_by(
        [("lang", "ascending"), ("excerpt", "ascending")]
    )


def _build_lexicon(
    excerpts: pa.Array, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of words seen at least three times, and each word's top language by relative frequency."""
    words = Words.of(excerpts, LETTERS)
    hashes = words.hashes()
    word_labels = np.repeat(labels, words.lengths)
    lexicon, occurrences = np.unique(hashes, return_counts=True)
    lexicon = lexicon[occurrences >= 3]
    in_lexicon, lexicon_indices = find(lexicon, hashes)
    counts = np.zeros((len(lexicon), n_languages))
    np.add.at(counts, (lexicon_indices, word_labels[in_lexicon]), 1)
    return lexicon, (
        counts / (np.bincount(word_labels, minlength=n_languages) + 1)
    ).argmax(axis=1)


def _maximise_likelihood(
    model: LanguageCrf, excerpts: pa.Array, labels: np.ndarray, settings: CrfSettings
) -> None:
    """Update weights and transitions in place with AdaGrad on mini-batches of randomly concatenated excerpts."""
    rng = np.random.default_rng(0)
    weight_sq_grad_sum = np.ones_like(model.weights)
    transition_sq_grad_sum = np.ones_like(model.transitions)
    for _ in range(settings.steps):
        batch_indices = rng.integers(
            len(excerpts),
            size=settings.sequences_per_step * settings.excerpts_per_sequence,
        )
        words = Words.of(excerpts.take(batch_indices), LETTERS)
        lengths = words.lengths.reshape(settings.sequences_per_step, -1).sum(axis=1)
        rows, weight_grad, transition_grad = gradients(
            model, words, np.repeat(labels[batch_indices], words.lengths), lengths
        )

        weight_grad += settings.l2 * model.weights[rows]
        weight_sq_grad_sum[rows] += weight_grad**2
        model.weights[rows] -= (
            settings.learning_rate * weight_grad / np.sqrt(weight_sq_grad_sum[rows])
        )
        transition_sq_grad_sum += transition_grad**2
        model.transitions[:] -= (
            settings.learning_rate * transition_grad / np.sqrt(transition_sq_grad_sum)
        )


def gradients(
    model: LanguageCrf, words: Words, labels: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the active weight rows, their gradient and the transition gradient (expected minus observed counts)."""
    letter_features, word_features = model.features(words)
    lattice = Lattice.of(
        model.emissions(words, letter_features, word_features),
        model.transitions,
        lengths,
    )
    residuals = lattice.marginals()
    residuals[np.arange(len(labels)), labels] -= 1

    word_indices = [lengths_to_row_indices(words.ends - words.starts)] * len(
        letter_features
    ) + [np.arange(len(labels))] * len(word_features)
    rows, inverse = np.unique(
        np.concatenate(letter_features + word_features), return_inverse=True
    )
    transition_grad = lattice.expected_transitions()
    next_indices = np.flatnonzero(concat_ranges(0, lengths))
    np.subtract.at(transition_grad, (labels[next_indices - 1], labels[next_indices]), 1)
    return (
        rows,
        sum_by_group(inverse, residuals[np.concatenate(word_indices)], len(rows)),
        transition_grad,
    )
