"""Score texts for toxicity with a factorization machine over hashed terms.

Unlike a linear model, a factorization machine learns pairwise interactions, so a harsh word and the mention of a group
can be harmless separately but toxic together. Features are binary indicators for words and their stems, so a few insults
weigh as much in a long text as in a short one. Feature hashing avoids vocabulary pruning and bounds the model size by
the number of hash buckets, regardless of the corpus.

Training examples stay on the executors. They are split into partitions with a bounded number of terms, and training runs
sequentially: each task fits one partition and checkpoints the state for the next. Averaging models trained in parallel
would not work: their latent factors are rotated differently, so the mean loses the pairwise interactions.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.literals import create_literal_df
from lendgauge.llm.arrays import (
    as_blobs,
    to_struct_array,
    distinct,
    find,
    from_blobs,
    mix64,
    lengths_to_row_indices,
)
from lendgauge.llm.factorization_machine import (
    DEFAULT_MACHINE_SETTINGS,
    FactorizationMachine,
    MachineSettings,
    partial_fit,
    sum_by_feature,
    init_training_state,
)
from lendgauge.llm.near_copies import (
    N_BINS,
    compute_sample_weights,
    compute_minhash_sketches,
)
from lendgauge.llm.sampling import oversample_by_hash
from lendgauge.llm.tasks import (
    clean_text,
    expand_struct,
    broadcast_model,
    make_text_udf,
)
from lendgauge.llm.words import Words
from lendgauge.operators.shaping import union_by_name
from lendgauge.sources.scratch import materialize, materialize_with_totals

THRESHOLD = 0.7
# Word prefixes of these lengths serve as stems, which covers word forms missing from the training data.
STEM_LENGTHS = (5, 7)
# Each group of near-duplicates is downsampled to about this many examples.
MAX_COPIES = 32

# Sentinel bucket whose weight holds the bias in the checkpointed state.
_BIAS_BUCKET = -1
# Each state row holds a chunk of up to this many sorted buckets. Each binary column is a packed array.
_STATE = "piece int, buckets binary, parameters binary, sums binary"
_BUCKETS_PER_PIECE = 1 << 14


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits and hyperparameters for the model and its training.

    Attributes:
        hash_bits: log2 of the number of hash buckets. With eight factors, each active bucket takes 40 bytes.
        max_examples: maximum number of labelled documents to randomly sample for training.
        terms_per_task: approximate limit on distinct terms per example, summed over a task's examples.
        min_chi_square: chi-square score at which a term counts as informative and its weight is regularized less.
    """

    hash_bits: int = 22
    max_examples: int = 50_000
    terms_per_task: int = 5_000_000
    min_chi_square: float = 20.0
    machine: MachineSettings = DEFAULT_MACHINE_SETTINGS


DEFAULT_TOXICITY = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel(FactorizationMachine):
    """A factorization machine whose features are `terms`: the sorted active buckets of a `hash_bits`-bit hash space."""

    terms: np.ndarray
    hash_bits: int

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_indices, terms = _hash_terms(texts, self.hash_bits)
        is_known, feature_indices = find(self.terms, terms.astype(self.terms.dtype))
        return pa.array(
            self.probabilities(
                *_group_features_by_text(
                    text_indices[is_known], feature_indices, len(texts)
                )
            )
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, full-text `score` from 0 to 1, and `predicted` (1 if `score >= threshold`).

    Null or empty texts are scored from the bias alone. Duplicate rows and null ids are scored like any other. Other
    columns are ignored, and empty input gives an empty result.
    """
    scored = documents.select(
        "doc_id",
        expand_struct(F.struct(_build_score_column(documents, model).alias("score"))),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` flags, keeping all columns. Requires no shuffle."""
    return documents.filter(_build_score_column(documents, model) < threshold)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = DEFAULT_TOXICITY,
) -> ToxicityModel:
    """Fit the model to a bounded sample of labelled documents. `labels` has `doc_id` and `toxic` (0 or 1).

    Null labels and labels without a document are ignored, and conflicting labels resolve to 1. Texts are deduplicated
    per label, and near-duplicates share the weight of one example. The model does not depend on row order. With no
    labels, every score is 0.5.
    """
    examples = materialize(
        _encode_examples(
            _sample_examples(documents, labels, settings.max_examples), settings
        ),
        "examples",
    )
    assignments, n_partitions = _assign_partitions(examples, settings)
    partitioned = examples.join(F.broadcast(assignments), "row_no").select(
        "part", "lot", "terms", "toxic", "share"
    )
    partitioned = materialize(
        partitioned.repartitionById(n_partitions, "part"), "parts"
    )

    partition_settings = replace(
        settings, machine=settings.machine.for_one_of(n_partitions)
    )
    state = create_literal_df(documents.sparkSession, [], _STATE)
    for partition_id in range(n_partitions):
        task_input = union_by_name(
            [partitioned.filter(f"part = {partition_id}"), state]
        ).coalesce(1)
        state = materialize(
            task_input.mapInArrow(
                partial(_train_partition, partition_settings), _STATE
            ),
            "toxicity-model",
        )

    terms, parameters = _fetch_parameters(state)
    weights = parameters[1:, 0].copy()
    factors = np.asfortranarray(parameters[1:, 1:])
    return ToxicityModel(
        parameters[0, 0].item(), weights, factors, terms[1:], settings.hash_bits
    )


def _build_score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    get_model = broadcast_model(documents.sparkSession, model)
    return make_text_udf(lambda texts: get_model().scores(texts), "double")("text")


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids and return their `text` and `toxic` without shuffling any text."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic) > 0) as toxic"))
    )
    matched = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    matched, totals = materialize_with_totals(matched, "labels", n="count(*)")
    sampled = (
        oversample_by_hash(matched, ["doc_id"], max_examples / max(totals["n"], 1))
        .orderBy("lot")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return labelled.select(clean_text("text").alias("text"), "toxic")


def _encode_examples(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Encode each example as hashed `terms`, a MinHash `sketch`, `toxic`, `row_no` and the deduplication hash `lot`."""

    def encode(texts: pa.Array) -> pa.Array:
        hashed = *_hash_terms(texts, settings.hash_bits), len(texts)
        return to_struct_array(
            terms=as_blobs(*_group_features_by_text(*hashed)),
            sketch=as_blobs(
                compute_minhash_sketches(*hashed), np.ones(len(texts), int)
            ),
        )

    encoded = expand_struct(
        make_text_udf(encode, "struct<terms: binary, sketch: binary>")("text")
    )
    encoded_df = examples.select(
        encoded, "toxic", F.xxhash64("text", "toxic").alias("lot")
    )
    return encoded_df.withColumn("row_no", F.monotonically_increasing_id())


def _assign_partitions(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[DataFrame, int]:
    """Return the partition (`part`) and sample weight (`share`) of each selected `row_no`, and the partition count.

    Partitions are stratified by label. The driver collects only a few hundred bytes per example, regardless of its length.
    """
    metadata = examples.select(
        "lot",
        "row_no",
        "toxic",
        "sketch",
        (F.octet_length("terms") / 4).alias("n_terms"),
    )
    # Reapply the limit because one id can have several texts.
    sampled = (
        metadata.dropDuplicates(["lot"])
        .orderBy("lot")
        .limit(settings.max_examples)
        .toArrow()
    )
    hashes, row_ids, toxic, n_terms = (
        sampled[name].to_numpy() for name in ("lot", "row_no", "toxic", "n_terms")
    )
    sample_weights = compute_sample_weights(
        from_blobs(sampled["sketch"].combine_chunks(), np.int32).reshape(-1, N_BINS),
        toxic,
    )

    keep_probs = np.minimum(sample_weights * MAX_COPIES, 1)
    selected = np.flatnonzero(mix64(hashes.view(np.uint64)) / 2.0**64 <= keep_probs)
    selected = selected[np.lexsort([n_terms[selected], toxic[selected]])]
    n_partitions = int(
        max(
            min(n_terms[selected].sum() // settings.terms_per_task + 1, len(selected)),
            1,
        )
    )
    partition_ids = np.arange(len(selected), dtype=np.int32) % n_partitions
    assignments = pa.table(
        {
            "row_no": row_ids[selected],
            "part": partition_ids,
            "share": (sample_weights / keep_probs)[selected],
        }
    )
    return examples.sparkSession.createDataFrame(assignments), n_partitions


def _train_partition(
    settings: ToxicitySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resume training on one partition and yield the new state. Only buckets that repeat in the partition are trained."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    n_factors = settings.machine.n_factors
    example_rows = sorted(
        (row for row in rows if row["piece"] is None), key=lambda row: row["lot"]
    )
    state_chunks = {row["piece"]: row for row in rows if row["piece"] is not None}
    examples = [np.frombuffer(row["terms"], np.int32) for row in example_rows]
    toxic = np.array([row["toxic"] for row in example_rows], int)
    sample_weights = np.array([row["share"] for row in example_rows])
    terms, counts = np.unique(
        np.concatenate([np.int32([_BIAS_BUCKET, _BIAS_BUCKET]), *examples]),
        return_counts=True,
    )
    terms = terms[counts > 1]

    previous_buckets = {
        chunk_id: np.frombuffer(row["buckets"], np.int32)
        for chunk_id, row in state_chunks.items()
    }
    buckets = distinct(np.concatenate([terms, *previous_buckets.values()]))
    state = init_training_state(buckets, n_factors)
    state[0, 0] = np.log(
        (sample_weights[toxic == 1].sum() + 1) / (sample_weights[toxic == 0].sum() + 1)
    )
    for chunk_id, chunk_buckets in previous_buckets.items():
        values = (
            np.frombuffer(state_chunks[chunk_id].pop(column), np.float32)
            for column in ("parameters", "sums")
        )
        state[buckets.searchsorted(chunk_buckets)] = np.hstack(
            [array.reshape(len(chunk_buckets), -1) for array in values]
        )

    features = [find(terms[1:], example)[1].astype(np.int32) for example in examples]
    state_indices = buckets.searchsorted(terms)
    is_informative = (
        _compute_chi_square_scores(features, toxic, sample_weights, len(terms) - 1)
        >= settings.min_chi_square
    )
    active_state = state.T.take(state_indices, axis=1).T
    partial_fit(
        active_state, features, toxic, sample_weights, is_informative, settings.machine
    )
    state[state_indices] = active_state

    for chunk_id, start in enumerate(range(0, len(buckets), _BUCKETS_PER_PIECE)):
        chunk = slice(start, start + _BUCKETS_PER_PIECE)
        arrays = {
            "buckets": buckets[chunk],
            "parameters": state[chunk, : n_factors + 1],
            "sums": state[chunk, n_factors + 1 :],
        }
        yield pa.record_batch(
            {"piece": np.int32([chunk_id])}
            | {name: [data.tobytes()] for name, data in arrays.items()}
        )


def _fetch_parameters(state: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the active buckets (bias first) and their weights and factors. The JVM holds one of eight partitions at a time."""
    chunks = sorted(
        state.select("piece", "buckets", "parameters")
        .repartitionById(8, "piece")
        .toLocalIterator()
    )
    buckets = np.frombuffer(b"".join(chunk.buckets for chunk in chunks), np.int32)
    return buckets, np.frombuffer(
        b"".join(chunk.parameters for chunk in chunks), np.float32
    ).reshape(len(buckets), -1)


def _compute_chi_square_scores(
    examples: list[np.ndarray],
    toxic: np.ndarray,
    sample_weights: np.ndarray,
    n_terms: int,
) -> np.ndarray:
    """Return each term's chi-square score against the label, or 0 if it occurs only in one text and its near-duplicates."""
    total_weight = max(sample_weights.sum(), 1)
    n, n_toxic = (
        sum_by_feature(examples, weights, n_terms)
        for weights in (sample_weights, sample_weights * toxic)
    )
    toxic_rate = (sample_weights * toxic).sum() / total_weight
    variance = n * toxic_rate * (1 - toxic_rate) * (1 - n / total_weight)
    return np.divide(
        (n_toxic - n * toxic_rate) ** 2,
        variance,
        out=np.zeros(n_terms),
        where=(variance > 0) & (n.round() > 1),
    )


def _hash_terms(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each text's distinct words and stems, sorted by bucket."""
    words = Words.of(texts)
    text_indices = [lengths_to_row_indices(words.lengths)]
    hashes = [words.hashes()]
    prefixes = words.prefixes(max(STEM_LENGTHS))
    for length in STEM_LENGTHS:
        has_stem = words.ends - words.starts >= length
        text_indices.append(text_indices[0][has_stem])
        hashes.append(prefixes[length - 1][has_stem])
    terms = (np.concatenate(hashes) >> (64 - hash_bits)).view(np.int64)
    terms, text_indices = np.divmod(
        distinct(terms * len(texts) + np.concatenate(text_indices)), len(texts)
    )
    return text_indices, terms


def _group_features_by_text(
    text_indices: np.ndarray, features: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 32-bit features, sorted by text and then feature, and the feature count per text."""
    return np.sort(text_indices << 32 | features).astype(np.int32), np.bincount(
        text_indices, minlength=n_texts
    )
