import random
import re
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import xxhash

from lendgauge.llm import pigeonhole
from lendgauge.llm.queries import simhash_groups
from lendgauge.llm.simhash import drop_near_duplicates, near_duplicate_groups
from lendgauge.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    connect,
    documents,
    make_df,
    generate_text,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_component_ids(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(n_nodes)))


def find_close_pairs(fingerprints, max_distance=3):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(values[:i] ^ value) <= max_distance)
        for i, value in enumerate(values)
    )
    return [(i, j) for j, indices in enumerate(neighbours) for i in indices.tolist()]


def generate_clustered_fingerprints():
    """Generate a dense cluster, a chain, pairs at Hamming distances 0-6, and random values sharing a 32-bit prefix."""
    rng, values = random.Random(0), set()

    def flip_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    centre, chain_value = rng.getrandbits(64), rng.getrandbits(64)
    values.update(
        flip_bits(centre, rng.randint(0, 4), bit_width=14) for _ in range(600)
    )
    values.update(chain_value := flip_bits(chain_value, 3) for _ in range(40))
    values.update(centre >> 32 << 32 | rng.getrandbits(32) for _ in range(300))
    for i in range(300):
        values.update([value := rng.getrandbits(64), flip_bits(value, i % 7)])
    return sorted(
        value - 2**64 * (value >> 63) for value in values | {0, 1 << 63, 2**64 - 1}
    )


@pytest.mark.parametrize(
    ("distance", "n_partitions"), [(3, None), (3, 3), (3, 2), (3, 6), (5, 4), (1, 1)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, n_partitions
):
    monkeypatch.setattr(pigeonhole, "GROUP_ROWS", 200)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = materialize(
        make_df(spark, zip(fingerprints), "fingerprint bigint"), "test"
    )
    edges = (
        pigeonhole.find_hamming_edges(fingerprints_df, distance, n_partitions)
        .distinct()
        .collect()
    )
    pairs = find_close_pairs(fingerprints, distance)
    node_ids = {fingerprint: i for i, fingerprint in enumerate(fingerprints)}
    assert reference_component_ids(
        len(fingerprints), [map(node_ids.get, edge) for edge in edges]
    ) == reference_component_ids(len(fingerprints), pairs)
    assert len(edges) < len(pairs)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    for i in range(50):
        valid_allocations = (
            allocation
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        )
        min_cost = min(
            costs[range(3), allocation, i].sum() for allocation in valid_allocations
        )
        assert costs[range(3), thresholds[:, i] + 1, i].sum() == pytest.approx(min_cost)


def test_skipping_skewed_partition_increases_another_threshold():
    uniform = np.full((4, 1 << 16), 1e-9)
    skewed = np.ones((4, 1 << 16))
    partitions = np.arange(64).reshape(4, 16).tolist()
    plan = pigeonhole.ProbePlan(
        partitions, [[uniform], [skewed], [uniform], [uniform]], count=10**6, distance=3
    )
    thresholds = plan.thresholds(np.array([5])).ravel().tolist()
    assert thresholds[1] == -1 and sorted(thresholds) == [-1, 0, 0, 1]


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    partitions = pigeonhole.group_bits(
        np.where(group_ids[:, None] == group_ids, -0.6, 0.01), 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        pigeonhole.choose_partition_count(count, 3) for count in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "One"),
        (2, "one\ttwo"),
        (3, "ONE  TWO "),
        (4, "É é É"),
    ]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    canonical_ids = {902: 901, 903: 901, 3: 2}
    expected = [
        (doc_id, plain_fingerprint(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        expected,
    )


def test_deduplication_keeps_one_row_per_group_under_skew(spark, as_if_large):
    text = generate_text(3000, seed=1)
    duplicates = [(doc_id, text) for doc_id in range(100)] + [
        (doc_id, f"{text} {doc_id}") for doc_id in range(100, 110)
    ]
    df = documents(spark, [*duplicates, *EDGE_CASE_DOCUMENTS, (None, text)])
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        zip([0, 901, 904, 905, 906, 907, None]),
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, data_dir):
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    ids, texts = zip(
        *connect(data_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall(),
        strict=True,
    )
    fingerprints = list(map(plain_fingerprint, texts))
    group_ids = [
        ids[root]
        for root in reference_component_ids(len(ids), find_close_pairs(fingerprints))
    ]
    assert len(set(group_ids)) < len(set(fingerprints))
    expected = zip(ids, map("{:016x}".format, fingerprints), group_ids, strict=True)
    assert_same_rows(simhash_groups(spark, data_dir).collect(), expected)
