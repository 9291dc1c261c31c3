"""Link 64-bit fingerprints within a small Hamming distance, using the generalised pigeonhole principle.

See Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into m partitions and assign them
thresholds that sum to `distance - m + 1`, where -1 means that a partition is skipped. For any such allocation, two
fingerprints within `distance` are within the threshold in at least one partition. Each fingerprint can therefore use
its lowest-cost allocation and avoid partitions in which its bit pattern is frequent. Correlated bits are grouped to
concentrate this skew in a few partitions. Cost estimates affect only performance, so no match is missed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.concurrency import map_concurrently
from lendgauge.llm.arrays import to_list_array, distinct, concat_ranges, find_run_starts
from lendgauge.llm.tasks import broadcast_model
from lendgauge.operators.skew import HotKeys, JoinSide, add_grid_salts

BITS = 64
# The maximum width of a partition slice. Bit patterns are counted exactly within each slice.
SLICE_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100
# Buckets are verified in groups of about this many indexed fingerprints. Larger buckets are split by grid salting.
GROUP_ROWS = 1024
PAIRS_PER_BATCH = 1 << 20


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Return edges `(high, low)` with the same connected components as all pairs within Hamming `distance`.

    Expects a materialized table with distinct values of `fingerprint`. Each group of buckets yields a spanning forest
    of its verified pairs, so the edge count scales with the number of fingerprints rather than pairs. `n_partitions`
    defaults to the lowest-cost value for the number of fingerprints.
    """
    count = fingerprints.count()
    partitions = group_bits(
        _compute_bit_correlations(fingerprints, count),
        n_partitions or choose_partition_count(count, distance),
    )
    get_plan = broadcast_model(
        fingerprints.sparkSession,
        _build_probe_plan(fingerprints, partitions, count, distance),
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from get_plan().probes(batch["fingerprint"].to_numpy())

    def verify_candidates(probes: pa.Table, index: pa.Table) -> pa.Table:
        return build_spanning_forest(probes, index, distance)

    # The masks are disjoint, so the masked bits alone serve as the bucket key.
    buckets = F.explode(
        F.array(
            *(F.col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in partitions)
        )
    )
    sides = [
        fingerprints.select("fingerprint").mapInArrow(
            generate_probes, "bucket bigint, fingerprint bigint"
        ),
        fingerprints.select(buckets.alias("bucket"), "fingerprint"),
    ]
    hot_keys = map_concurrently(
        fingerprints.sparkSession,
        lambda side: HotKeys.count(side, ["bucket"], GROUP_ROWS),
        sides,
    )
    *sides, salts = add_grid_salts(
        *(
            JoinSide(df, keys, "fingerprint")
            for df, keys in zip(sides, hot_keys, strict=True)
        )
    )

    n_groups = count * len(partitions) // GROUP_ROWS + 1
    cell_dfs = (
        df.select(F.xxhash64("bucket", *salts).alias("cell"), "fingerprint")
        for df in sides
    )
    probes, index = (
        df.withColumn("group", F.pmod("cell", n_groups)).groupBy("group")
        for df in cell_dfs
    )
    return probes.cogroup(index).applyInArrow(
        verify_candidates, "high bigint, low bigint"
    )


def choose_partition_count(count: int, distance: int) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. Larger inputs favour fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        budgets = [
            len(range(part, distance + 1, n_partitions)) for part in range(n_partitions)
        ]
        return sum(_hamming_ball_size(width, budget - 1) for budget in budgets) * (
            PROBE_COST + count / 2**width
        )

    return min(range(1, min(distance + 1, BITS) + 1), key=estimate_cost)


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Split the bits into partitions of near-equal size, greedily adding the most correlated unassigned bit to each."""
    affinity = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        members = []
        for _ in range(len(unassigned) // remaining):
            scores = affinity[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(int(scores.argmax())))
        partitions.append(members)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid `thresholds[partition, fingerprint]` by dynamic programming over the partitions.

    `costs[partition, budget, fingerprint]` is the cost of the threshold `budget - 1`. A fingerprint's budgets must sum
    to the maximum budget, `distance + 1`.
    """
    n_partitions, n_budgets, count = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[total::-1] + cost[: total + 1] for total in range(n_budgets)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])

    budgets = np.empty((n_partitions, count), np.int64)
    remaining = np.full(count, n_budgets - 1)
    for partition in range(n_partitions - 1, 0, -1):
        budgets[partition] = choices[partition - 1][remaining, np.arange(count)]
        remaining = remaining - budgets[partition]
    budgets[0] = remaining
    return budgets - 1


@dataclass(frozen=True)
class ProbePlan:
    """The statistics a task needs to choose thresholds. Its size is independent of the number of fingerprints.

    Attributes:
        neighbours: for each slice of each partition, at `[d, pattern]`, the fraction of all `count` fingerprints whose
            bits in that slice are at Hamming distance exactly d from the pattern.
    """

    partitions: list[list[int]]
    neighbours: list[list[np.ndarray]]
    count: int
    distance: int

    def probes(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """For each fingerprint, yield every `bucket` that lies within its threshold in some partition."""
        for bits, thresholds in zip(
            self.partitions, self.thresholds(fingerprints), strict=True
        ):
            for n_flipped in range(thresholds.max(initial=-1) + 1):
                queries = fingerprints[thresholds >= n_flipped]
                flip_masks = np.array(
                    [_bit_mask(flipped) for flipped in combinations(bits, n_flipped)],
                    np.int64,
                )
                buckets = np.bitwise_xor.outer(
                    queries & _bit_mask(bits), flip_masks
                ).ravel()
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "fingerprint": np.repeat(queries, len(flip_masks)),
                    }
                )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds per partition and fingerprint that minimise total probe and verification cost."""
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for partition, bits in enumerate(self.partitions):
            n_probes = np.array(
                [
                    _hamming_ball_size(len(bits), radius)
                    for radius in range(self.distance + 1)
                ],
                float,
            )
            costs[partition, 1:] = (
                self._candidates(partition, fingerprints)
                + PROBE_COST * n_probes[:, None]
            )
        return allocate_thresholds(costs)

    def _candidates(self, partition: int, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the number of candidates per threshold and fingerprint, assuming the slices are independent."""
        fractions = np.zeros((self.distance + 1, len(fingerprints)))
        fractions[0] = 1
        for bits, neighbours in zip(
            _split_into_slices(self.partitions[partition]),
            self.neighbours[partition],
            strict=True,
        ):
            slice_fractions = neighbours[:, _extract_bit_patterns(fingerprints, bits)]
            fractions = np.stack(
                [
                    (fractions[d::-1] * slice_fractions[: d + 1]).sum(axis=0)
                    for d in range(self.distance + 1)
                ]
            )
        return self.count * fractions.cumsum(axis=0)


def build_spanning_forest(probes: pa.Table, index: pa.Table, distance: int) -> pa.Table:
    """Verify probes against the indexed fingerprints in their `cell`, and link each match to its component's minimum."""
    index = index.sort_by("cell")
    index_cells = index["cell"].to_numpy()
    probe_cells = probes["cell"].to_numpy()
    indexed = index["fingerprint"].to_numpy()
    queries = probes["fingerprint"].to_numpy()
    starts = index_cells.searchsorted(probe_cells)
    n_candidates = index_cells.searchsorted(probe_cells, "right") - starts

    nodes = distinct(np.concatenate([indexed, queries]))
    roots = np.arange(len(nodes))
    for batch in np.split(
        np.arange(len(queries)),
        find_run_starts(n_candidates.cumsum() // PAIRS_PER_BATCH)[1:],
    ):
        left = np.repeat(queries[batch], n_candidates[batch])
        right = indexed[concat_ranges(starts[batch], n_candidates[batch])]
        is_match = (left > right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= distance
        )
        roots = _merged(
            roots,
            nodes.searchsorted(left[is_match]),
            nodes.searchsorted(right[is_match]),
        )
    component_min = nodes[roots]
    return pa.table(
        {
            "high": nodes[nodes != component_min],
            "low": component_min[nodes != component_min],
        }
    )


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find over the given pairs. `roots` holds the smallest member of each node's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _compute_bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Compute the pairwise bit correlation matrix over all fingerprints, with 0 where a bit is constant."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {
                "bit": np.arange(BITS),
                "together": to_list_array(cooccurrences.ravel(), [BITS] * BITS),
            }
        )

    partial_df = fingerprints.select("fingerprint").mapInArrow(
        count_cooccurrences, "bit bigint, together array<double>"
    )
    sums = F.expr(f"array({', '.join(f'sum(together[{bit}])' for bit in range(BITS))})")
    joint_probs = np.zeros((BITS, BITS))
    for bit, cooccurrences in partial_df.groupBy("bit").agg(sums).collect():
        joint_probs[bit] = np.array(cooccurrences) / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    return np.divide(
        covariance,
        std_products,
        out=np.zeros_like(std_products),
        where=std_products > 0,
    )


def _build_probe_plan(
    fingerprints: DataFrame, partitions: list[list[int]], count: int, distance: int
) -> ProbePlan:
    """Build a probe plan from each slice's bit pattern histogram, collecting at most 2^`SLICE_BITS` rows per slice."""
    masks = F.array(
        *(
            F.lit(_bit_mask(bits)).cast("bigint")
            for partition in partitions
            for bits in _split_into_slices(partition)
        )
    )
    masked_df = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    histogram = (
        masked_df.groupBy("mask", F.expr("fingerprint & mask as value"))
        .count()
        .toArrow()
    )
    row_masks, values, counts = (column.to_numpy() for column in histogram.columns)

    def compute_neighbours(bits: list[int]) -> np.ndarray:
        in_slice = row_masks == _bit_mask(bits)
        patterns = np.arange(1 << len(bits))
        fractions = np.zeros((distance + 1, len(patterns)), np.float32)
        fractions[0, _extract_bit_patterns(values[in_slice], bits)] = counts[
            in_slice
        ] / max(count, 1)
        for position in range(len(bits)):
            fractions[1:] += fractions[:-1, patterns ^ (1 << position)]
        return fractions

    return ProbePlan(
        partitions,
        [
            list(map(compute_neighbours, _split_into_slices(bits)))
            for bits in partitions
        ],
        count,
        distance,
    )


def _split_into_slices(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + SLICE_BITS] for start in range(0, len(bits), SLICE_BITS)
    ]


def _extract_bit_patterns(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into contiguous low-order bits."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_size(width: int, threshold: int) -> int:
    """Count the patterns of `width` bits within Hamming distance `threshold` of a given pattern."""
    return sum(math.comb(width, n_flipped) for n_flipped in range(threshold + 1))
