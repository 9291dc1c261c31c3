"""Helpers for processing text in Python inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lendgauge.llm.arrays import find_run_starts

# Working memory is a small multiple of this, or of the longest text if that is larger.
CHUNK_BYTES = 1 << 20
# Spark's default is up to 64 MiB per batch, and the executor and its Python worker each hold several copies.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000

Model = TypeVar("Model")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one. Does not affect results."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def release_memory() -> None:
    """Return unused memory to the OS. Workers outlive their tasks and would otherwise retain memory the JVM needs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def clean_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most `chunk_bytes` in size excluding its first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    return (
        slice(start, end)
        for start, end in pairwise([*find_run_starts(chunk_ids), len(texts)])
    )


def make_text_udf(
    process_chunk: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from `process_chunk`, which maps a chunk of non-null texts to one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_chunk(texts[chunk])
                for chunk in iter_chunk_slices(texts, chunk_bytes)
            ]
        )

    limit_arrow_batches(SparkSession.active())
    text_udf = F.arrow_udf(process_batch, result_type)
    return lambda text: text_udf(clean_text(text))


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns. Unlike with `.*`, a downstream filter does not recompute it."""
    return F.inline(F.array(struct_col))


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of arrays and plain values, and return a function that reconstructs it inside a task."""
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)
