"""Assign trie node ids for a vocabulary of any size, without building the whole trie on one machine.

The sorted vocabulary is range-partitioned using a bounded sample of words as boundaries. The words under a node are
contiguous in sort order, so a node either falls within one range or is a prefix of a boundary. The former get their ids
from their range as it streams through its words. The latter derive their ids from the boundary, so all ranges agree on
them without coordination. Two prefixes therefore have the same id if and only if they are equal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, pairwise, tee
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from lendgauge.llm.sampling import oversample_by_hash

WORDS_PER_SLICE = 2_000
# Limits on the sample and broadcast sizes. They only affect how balanced the ranges are.
MAX_BOUNDARIES = 1 << 14
MAX_BOUNDARY_CHARS = 128
SAMPLES_PER_BOUNDARY = 32

# A node id stores its range id above this many low bits. Boundary nodes have lower ids than any range's nodes.
_NODE_BITS = 44


def sample_range_boundaries(
    words: DataFrame, word_col: Column, n_words: int
) -> list[str]:
    """Return sorted boundaries that split about `n_words` distinct words into balanced ranges. The first is empty."""
    sample_size = (
        min(n_words // WORDS_PER_SLICE + 1, MAX_BOUNDARIES) * SAMPLES_PER_BOUNDARY
    )
    sampled = oversample_by_hash(
        words.select(word_col.alias("spelling")),
        ["spelling"],
        sample_size / max(n_words, 1),
    )
    prefixes = (
        sampled.orderBy("lot")
        .limit(sample_size)
        .select(F.substring("spelling", 1, MAX_BOUNDARY_CHARS))
    )
    sorted_prefixes = sorted(prefix for (prefix,) in prefixes.collect())
    return sorted({"", *sorted_prefixes[SAMPLES_PER_BOUNDARY::SAMPLES_PER_BOUNDARY]})


def with_trie_path(
    words: DataFrame, word_col: Column, name: str, boundaries: Sequence[str]
) -> DataFrame:
    """Add the column `name` with the trie node ids for the prefixes of length 0, 1, 2 ... of each row's `word_col`.

    Words must be distinct and non-null. A path is truncated once no other word can share the prefix.
    """
    spark = words.sparkSession
    keyed = words.withColumn("_spelling", word_col)
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    def get_range_ids(word_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(
                partial(bisect_right, broadcast_boundaries.value),
                word_batch.to_pylist(),
            ),
            pa.int32(),
        )

    def append_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookahead, batches = tee(batches)
        paths = trie_paths(
            chain.from_iterable(batch["_spelling"].to_pylist() for batch in lookahead),
            broadcast_boundaries.value,
        )
        for batch in batches:
            batch_paths = pa.array(
                list(islice(paths, len(batch))), pa.list_(pa.int64())
            )
            yield batch.drop_columns("_spelling").append_column(name, batch_paths)

    n_partitions = min(
        len(boundaries), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = keyed.withColumn(
        "_slice", F.arrow_udf(get_range_ids, "int")("_spelling")
    ).repartitionById(n_partitions, "_slice")
    schema = StructType([*words.schema, StructField(name, ArrayType(LongType()))])
    return (
        partitioned.drop("_slice")
        .sortWithinPartitions("_spelling")
        .mapInArrow(append_paths, schema)
    )


def trie_paths(
    ascending: Iterable[str], boundaries: Sequence[str]
) -> Iterator[list[int]]:
    """Yield each word's trie path. Words must cover whole ranges; `boundaries` must be sorted, the empty string first."""
    for range_id, words in groupby(ascending, partial(bisect_right, boundaries)):
        prev_word = boundaries[range_id - 1]
        upper_boundary = boundaries[range_id] if range_id < len(boundaries) else ""
        path, next_node_id = [], range_id << _NODE_BITS
        for word, next_word in pairwise(chain(words, [upper_boundary])):
            prev_prefix_len = len(commonprefix([prev_word, word]))
            next_prefix_len = len(commonprefix([word, next_word]))
            path = path[: prev_prefix_len + 1]
            for depth in range(len(path), max(prev_prefix_len, next_prefix_len) + 1):
                boundary_node_id = (
                    _find_boundary_node(word[:depth], boundaries)
                    if depth <= MAX_BOUNDARY_CHARS
                    else None
                )
                path.append(
                    next_node_id if boundary_node_id is None else boundary_node_id
                )
                next_node_id += 1
            prev_word = word
            yield path


def _find_boundary_node(prefix: str, boundaries: Sequence[str]) -> int | None:
    """Return the node id derived from the first boundary that starts with `prefix`, or None if there is none."""
    index = bisect_left(boundaries, prefix)
    is_boundary_prefix = index < len(boundaries) and boundaries[index].startswith(
        prefix
    )
    return (
        index * (MAX_BOUNDARY_CHARS + 1) + len(prefix) if is_boundary_prefix else None
    )
