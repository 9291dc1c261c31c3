"""Batch token sequences by length to minimise padding.

Every sequence is padded to the upper boundary of its bucket, so a trainer sees only a few shapes. The boundaries that
minimise padding are found by dynamic programming over the length histogram. Within a bucket, sequences are put in a
seeded random order and split into batches that fill a token budget.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.errors import LendgaugeError
from lendgauge.functions.literals import literal
from lendgauge.llm.arrays import lengths_to_offsets
from lendgauge.llm.tasks import expand_struct, release_memory, make_text_udf
from lendgauge.llm.tokenizer import encode_document
from lendgauge.operators.ranking import with_positions
from lendgauge.sources.scratch import materialize_with_totals


@dataclass(frozen=True)
class PackingSettings:
    """The maximum bucket count, the maximum tokens per batch including padding, and the random ordering seed."""

    n_buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0


DEFAULT_PACKING_SETTINGS = PackingSettings()


def split_documents(
    documents: DataFrame,
    tokenizer: tiktoken.Encoding,
    max_length: int = 4096,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each full text and split it into sequences: `doc_id`, `part`, `token_start` and `n_tokens`.

    A text longer than `max_length` is split into multiple parts, never truncated. With `with_ids`, each sequence also
    includes its `token_ids`. A null or empty text yields only the end-of-text token. Duplicate rows and null ids each
    get their own sequences. Other columns are ignored, and empty input returns an empty result.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        if with_ids:
            # JVM memory use peaks in the downstream sort of the ids, so idle workers must release theirs by then.
            release_memory()
        encoded = (
            encode_document(broadcast_tokenizer.value, text)
            for text in texts.to_pylist()
        )
        rows = [(len(ids), ids if with_ids else None) for ids in encoded]
        return pa.array(
            rows, pa.struct({"length": pa.int32(), "ids": pa.list_(pa.int32())})
        )

    encoded_df = documents.select(
        "doc_id",
        expand_struct(make_text_udf(encode, "length int, ids array<int>")("text")),
    )
    starts_expr = (
        f"posexplode(sequence(0, length - 1, {max_length})) as (part, token_start)"
    )
    token_id_exprs = (
        [f"slice(ids, token_start + 1, {max_length}) as token_ids"] if with_ids else []
    )
    return encoded_df.selectExpr("*", starts_expr).selectExpr(
        "doc_id",
        "part",
        "token_start",
        f"least(length - token_start, {max_length}) as n_tokens",
        *token_id_exprs,
    )


def pack(
    sequences: DataFrame, settings: PackingSettings = DEFAULT_PACKING_SETTINGS
) -> DataFrame:
    """Assign rows to batches by `n_tokens`, adding `bucket`, `padded_length`, `batch_id` and the `slot` in the batch.

    Existing columns with those names are replaced. Only the last batch in a bucket can be partial, and batch ids are
    contiguous from 0. The result is independent of input partitioning. Duplicate rows each take a slot, and a null
    length counts as 1. A sequence longer than the token budget raises an error. Empty input produces no batches.
    """
    df = sequences.select(
        F.struct("*").alias("row"),
        F.greatest("n_tokens", F.lit(1)).alias("length"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    df, totals = materialize_with_totals(
        df, "sequences", longest="coalesce(max(length), 0)"
    )
    if totals["longest"] > settings.token_budget:
        raise LendgaugeError(
            f"A sequence of {totals['longest']} tokens exceeds the budget of {settings.token_budget}"
        )

    # Safe to collect: the number of distinct lengths is bounded by the token budget.
    lengths, counts = np.array(
        sorted(df.groupBy("length").count().collect()) or [(1, 0)]
    ).T
    boundaries = find_optimal_boundaries(lengths, counts, settings.n_buckets)
    batch_sizes = settings.token_budget // boundaries
    bucket_sizes = np.diff(
        lengths_to_offsets(counts)[lengths.searchsorted(boundaries, "right")], prepend=0
    )
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))

    def index_by_bucket(values: np.ndarray) -> str:
        return f"{literal(values.tolist())}[bucket]"

    bucket_expr = (
        f"size(filter({literal(boundaries.tolist())}, boundary -> boundary < length))"
    )
    bucketed_df = df.selectExpr(
        "row",
        "row_no",
        f"{bucket_expr} as bucket",
        f"xxhash64({settings.seed}, row) as lot",
    )
    batch_exprs = {
        "bucket": "bucket",
        "padded_length": index_by_bucket(boundaries),
        "batch_id": f"{index_by_bucket(batch_offsets)} + (position - 1) div {index_by_bucket(batch_sizes)}",
        "slot": f"int((position - 1) % {index_by_bucket(batch_sizes)})",
    }
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in sequences.columns
        if name not in batch_exprs
    )
    ranked_df = with_positions(bucketed_df, ["lot", "row_no"], by="bucket")
    return ranked_df.select(
        *passthrough_cols,
        *(F.expr(expr).alias(name) for name, expr in batch_exprs.items()),
    )


def collate(packed_df: DataFrame, pad_id: int) -> DataFrame:
    """Collate packed sequences with `token_ids` into one row per batch: `batch_id`, `input_ids` and unpadded `lengths`.

    The number of ids in a row never exceeds the token budget.
    """
    padded_ids = (
        f"concat(token_ids, array_repeat({pad_id}, padded_length - size(token_ids)))"
    )
    batch = F.expr(
        f"sort_array(collect_list(struct(slot, n_tokens, {padded_ids} as ids)))"
    )
    return packed_df.groupBy("batch_id").agg(
        batch["ids"].alias("input_ids"), batch["n_tokens"].alias("lengths")
    )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return up to `n_buckets` upper boundaries that minimise padding for a histogram of ascending distinct `lengths`.

    Ties are broken in favour of the widest last bucket, then the widest second-to-last bucket, and so on.
    """
    n_buckets = min(n_buckets, len(lengths))
    prefix_sums = lengths_to_offsets(counts)
    # costs[k, j] is the minimum token count, including padding, for the j shortest lengths in k buckets.
    costs = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    costs[0, 0] = 0
    last_start = np.zeros_like(costs)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = costs[:-1, :end] + length * (
            prefix_sums[end] - prefix_sums[:end]
        )
        last_start[1:, end] = candidate_costs.argmin(axis=1)
        costs[1:, end] = candidate_costs[np.arange(n_buckets), last_start[1:, end]]

    ends = [len(lengths)]
    for bucket in range(n_buckets, 1, -1):
        ends.append(last_start[bucket, ends[-1]])
    return lengths[np.array(ends[::-1]) - 1]
