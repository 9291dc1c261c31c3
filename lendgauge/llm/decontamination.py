"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

See Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (2016). MinHash estimates Jaccard similarity, which is tiny
for a short item inside a long document, so both items and documents are partitioned by size. For each partition pair,
the containment threshold is converted to a lower bound on Jaccard similarity, which determines the signature length.
An item that shares a signature value with a document is a candidate, and is verified against its full shingle set.

Signatures use one permutation hashing (Li, Owen and Zhang, 2012): the hash range is split into equal bins, and each set
keeps its minimum hash per bin. Longer signatures are supersets of shorter ones, so a single index serves every length.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    distinct,
    find,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from lendgauge.llm.tasks import expand_struct, broadcast_model, make_text_udf
from lendgauge.llm.words import Words
from lendgauge.operators.ranking import with_running_totals
from lendgauge.operators.shaping import union_by_name
from lendgauge.sources.scratch import materialize, materialize_with_totals

# Size class c covers sets of 2^(c-1) to 2^c - 1 shingles. Texts are under 2 GiB, so 32 classes are enough.
_SIZE_CLASSES = 32


@dataclass(frozen=True)
class ContainmentSettings:
    """Match criteria and search parameters for contamination detection.

    Attributes:
        shingle_words: the number of words per shingle. Shorter items are matched as a single phrase.
        threshold: the minimum fraction of an item's distinct shingles that a document must contain.
        miss_rate: the worst-case false negative rate, for the smallest item of a partition contained exactly at the
            threshold in the largest document of a partition. The rate is lower for any other pair.
        block_shingles: the broadcast size limit, at 32 bytes per shingle. Larger benchmarks are searched in blocks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    block_shingles: int = 4_000_000

    def signature_bits(self, item_class: int, document_class: int) -> int:
        """Return log2 of the number of signature bins required for this pair of size classes."""
        min_shared = max(math.ceil(self.threshold * 2 ** (item_class - 1)), 1)
        min_jaccard = min_shared / (2**document_class + 2**item_class - min_shared)
        for bits in range(1, 64):
            shingles_per_bin = min_shared / min_jaccard / 2**bits
            prob_not_bin_min = 1 + math.expm1(-shingles_per_bin) / shingles_per_bin
            if prob_not_bin_min**min_shared <= self.miss_rate:
                return bits
        return 64


DEFAULT_CONTAINMENT_SETTINGS = ContainmentSettings()


def find_contamination(
    documents_df: DataFrame,
    items_df: DataFrame,
    settings: ContainmentSettings = DEFAULT_CONTAINMENT_SETTINGS,
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `item_id`, `n_shared`, `n_shingles` and `containment`.

    `items_df` holds the benchmark's `item_id` and `text`. Words are case-insensitive runs of letters and digits. Texts
    that are null or have no words never match, on either side. Items are deduplicated, but duplicate documents are
    each reported. Other columns are ignored, and empty input produces an empty result.
    """
    matches_df = union_by_name(
        documents_df.select("doc_id", F.inline(matcher("text")))
        for matcher in _build_item_matchers(items_df, settings)
    )
    return matches_df.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def drop_contaminated(
    documents_df: DataFrame,
    items_df: DataFrame,
    settings: ContainmentSettings = DEFAULT_CONTAINMENT_SETTINGS,
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, preserving all columns. Documents are not shuffled."""
    for block_index, matcher in enumerate(_build_item_matchers(items_df, settings)):
        # Materialize between blocks so that a task does not load several indexes at once.
        remaining_df = (
            materialize(documents_df, "decontaminated") if block_index else documents_df
        )
        documents_df = remaining_df.filter(F.size(matcher("text")) == 0)
    return documents_df


@dataclass(frozen=True)
class Ensemble:
    """MinHash indexes for one block of benchmark items.

    Attributes:
        item_ids, shingles, edges: the item IDs, their sorted shingles, and the offsets delimiting each item's shingles.
        indexes: keyed by shingle width and item size class, the sorted signature values for all signature lengths,
            their `_xor_adjacent_hashes` values, and their item indices.
        bin_widths: the hash bin width for each item size class and document size class.
    """

    item_ids: pa.Array
    shingles: np.ndarray
    edges: np.ndarray
    indexes: dict[int, dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]
    bin_widths: dict[int, list[int]]
    threshold: float

    @classmethod
    def of(cls, items: pa.Table, settings: ContainmentSettings) -> "Ensemble":
        """Build the indexes from rows of `item_id`, shingle `width` and a non-empty list of `shingles`."""
        shingles = pc.list_flatten(items["shingles"]).to_numpy().view(np.uint64)
        sizes = pc.list_value_length(items["shingles"]).to_numpy()
        widths = items["width"].to_numpy()
        offsets = lengths_to_offsets(sizes)
        item_indices = lengths_to_row_indices(sizes)
        size_classes = np.frexp(sizes)[1]
        xor_deltas = _xor_adjacent_hashes(shingles, offsets[:-1])

        indexes, bin_widths = {}, {}
        for width, size_class in set(
            zip(widths.tolist(), size_classes.tolist(), strict=True)
        ):
            positions = np.flatnonzero(
                ((widths == width) & (size_classes == size_class))[item_indices]
            )
            positions = positions[np.argsort(shingles[positions])]
            indexes.setdefault(width, {})[size_class] = (
                shingles[positions],
                xor_deltas[positions],
                item_indices[positions],
            )
            signature_bits = (
                settings.signature_bits(size_class, doc_class)
                for doc_class in range(_SIZE_CLASSES)
            )
            bin_widths[size_class] = [1 << (64 - bits) for bits in signature_bits]
        return cls(
            items["item_id"].combine_chunks(),
            shingles,
            offsets,
            indexes,
            bin_widths,
            settings.threshold,
        )

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the items contained in each text, as structs of `item_id`, `n_shared` and `n_shingles`."""
        matches, match_counts = [], []
        for words in _hash_words_per_text(texts):
            doc_matches = [
                match
                for width in self.indexes
                for match in self._contained(_hash_shingles(words, width), width)
            ]
            matches += doc_matches
            match_counts.append(len(doc_matches))
        item_indices, n_shared, sizes = np.array(matches, np.int64).reshape(-1, 3).T
        return to_list_array(
            to_struct_array(
                item_id=self.item_ids.take(item_indices),
                n_shared=n_shared,
                n_shingles=sizes,
            ),
            match_counts,
        )

    def _contained(self, doc_shingles: np.ndarray, width: int) -> list[list[int]]:
        """Return the candidate items whose exact containment in the document meets the threshold."""
        candidates = self._candidates(doc_shingles, width)
        if not len(candidates):
            return []
        sizes = self.edges[candidates + 1] - self.edges[candidates]
        is_shared, _ = find(
            doc_shingles, self.shingles[concat_ranges(self.edges[candidates], sizes)]
        )
        n_shared = np.bincount(
            lengths_to_row_indices(sizes)[is_shared], minlength=len(candidates)
        )
        return np.column_stack([candidates, n_shared, sizes])[
            n_shared / sizes >= self.threshold
        ].tolist()

    def _candidates(self, doc_shingles: np.ndarray, width: int) -> np.ndarray:
        """Return the indices of the items whose signature matches the document's in at least one bin."""
        candidates = [np.zeros(0, np.int64)]
        doc_xor_deltas = _xor_adjacent_hashes(doc_shingles, slice(0, 1))
        for item_class, (hashes, item_xor_deltas, item_indices) in self.indexes[
            width
        ].items():
            bin_width = self.bin_widths[item_class][len(doc_shingles).bit_length()]
            signature = doc_shingles[doc_xor_deltas >= bin_width]
            is_hit, starts = find(hashes, signature)
            if len(starts):
                hits = concat_ranges(
                    starts, hashes.searchsorted(signature[is_hit], "right") - starts
                )
                candidates.append(
                    item_indices[hits][item_xor_deltas[hits] >= bin_width]
                )
        return distinct(np.concatenate(candidates))


def _build_item_matchers(
    items_df: DataFrame, settings: ContainmentSettings
) -> Iterator[Callable[[str], Column]]:
    """Build one UDF per block of items, listing the items that a text contains. There is always at least one block."""
    shingle_udf = make_text_udf(
        partial(_shingle_items, settings.shingle_words),
        "width int, shingles array<bigint>",
    )
    shingles_df = (
        items_df.select("item_id", "text")
        .distinct()
        .select("item_id", expand_struct(shingle_udf("text")))
    )
    non_empty_df = shingles_df.withColumn("n", F.size("shingles")).filter("n > 0")
    non_empty_df, totals = materialize_with_totals(
        non_empty_df, "benchmark-shingles", n="sum(n)"
    )
    offset_df = with_running_totals(non_empty_df, "xxhash64(item_id, shingles)", ["n"])
    match_type = f"array<struct<item_id: {dict(shingles_df.dtypes)['item_id']}, n_shared: bigint, n_shingles: bigint>>"

    def build_block_matcher(start: int) -> Callable[[str], Column]:
        block_df = offset_df.filter(
            F.col("n_before").between(start, start + settings.block_shingles - 1)
        )
        get_ensemble = broadcast_model(
            items_df.sparkSession, Ensemble.of(block_df.toArrow(), settings)
        )
        return make_text_udf(lambda texts: get_ensemble().search(texts), match_type)

    return map(build_block_matcher, range(0, totals["n"] or 1, settings.block_shingles))


def _shingle_items(shingle_words: int, texts: pa.Array) -> pa.StructArray:
    word_hashes = _hash_words_per_text(texts)
    widths = np.clip([len(words) for words in word_hashes], 1, shingle_words).astype(
        np.int32
    )
    shingle_sets = list(map(_hash_shingles, word_hashes, widths))
    return to_struct_array(
        width=widths,
        shingles=to_list_array(
            np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
        ),
    )


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    return np.split(words.hashes(), lengths_to_offsets(words.lengths)[1:-1])


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct hashes of all `width`-word shingles, in ascending order."""
    n_shingles = max(len(words) - width + 1, 0)
    hashes = words[:n_shingles]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + words[offset : offset + n_shingles]
    return distinct(mix64(hashes))


def _xor_adjacent_hashes(
    shingles: np.ndarray, set_starts: np.ndarray | slice
) -> np.ndarray:
    """XOR each hash with its predecessor in its sorted set. A result of at least the bin width marks a bin minimum."""
    xor_deltas = shingles.copy()
    xor_deltas[1:] ^= shingles[:-1]
    xor_deltas[set_starts] = (1 << 64) - 1
    return xor_deltas
