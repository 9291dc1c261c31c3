"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search, so exact duplicates
do not add to its cost.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendgauge.llm.bloom import BlockedBloomFilter
from lendgauge.llm.pigeonhole import find_hamming_edges
from lendgauge.llm.tasks import make_text_udf
from lendgauge.llm.words import split_on_whitespace
from lendgauge.operators.components import find_min_reachable_nodes
from lendgauge.operators.skew import salted_join
from lendgauge.sources.scratch import materialize

SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, maximum Hamming distance between matching fingerprints, and number of bit partitions.

    `n_partitions` only affects performance. By default it is derived from the number of fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 3
    n_partitions: int | None = None


DEFAULT_SIMHASH = SimHashSettings()


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows
    with a null id are matched too, but `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _assign_components(documents, settings).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH
) -> DataFrame:
    """Keep the row with the minimum id in each of the `near_duplicate_groups`, preserving all input columns.

    Rows with the same id and text are deduplicated. Distinct texts that share a group's minimum id are all kept. Only
    rows whose key has a row to drop, plus a few Bloom filter false positives, are shuffled.
    """
    row_key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    key_stats_df = (
        _assign_components(documents, settings, row_key.alias("key"))
        .groupBy("key")
        .agg(
            F.expr("any(doc_id <=> component_id) as stays"),
            F.count("*").alias("n_rows"),
        )
    )
    duplicate_keys_df = materialize(
        key_stats_df.filter("not stays or n_rows > 1").drop("n_rows"), "duplicates"
    )
    candidates_df, unique_df = BlockedBloomFilter.of(duplicate_keys_df).split(
        documents, row_key
    )
    deduped_df = candidates_df.dropDuplicates(["key"]).join(
        duplicate_keys_df.filter("not stays"), "key", "left_anti"
    )
    return unique_df.union(deduped_df).select("row.*")


def fingerprint(
    text: Column | str, shingle_words: int = DEFAULT_SIMHASH.shingle_words
) -> Column:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts, and a text with fewer
    than `shingle_words` words is treated as a single shingle.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = []
    for words in split_on_whitespace(texts):
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        fingerprint_bits.append(bit_counts > len(hashes) // 2)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _assign_components(
    documents: DataFrame, settings: SimHashSettings, *extra_columns: Column
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `extra_columns` for each row."""
    fingerprint_col = fingerprint("text", settings.shingle_words).alias("fingerprint")
    row_id = F.monotonically_increasing_id().alias("row_no")
    fingerprints_df = materialize(
        documents.select("doc_id", fingerprint_col, row_id, *extra_columns),
        "fingerprints",
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprint-classes",
    )

    edges_df = find_hamming_edges(
        nodes_df, settings.max_distance, settings.n_partitions
    )
    roots_df = find_min_reachable_nodes(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    node_roots_df = nodes_df.join(roots_df, "fingerprint", "left").withColumn(
        "lowest", F.coalesce("lowest", "fingerprint")
    )
    component_ids_df = node_roots_df.groupBy("lowest").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = salted_join(
        node_roots_df, component_ids_df, ["lowest"], "fingerprint", keys_from=roots_df
    ).select("fingerprint", "component_id")
    return salted_join(
        fingerprints_df,
        materialize(components_df, "components"),
        ["fingerprint"],
        "row_no",
    )
