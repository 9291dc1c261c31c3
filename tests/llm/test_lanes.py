import numpy as np
import pyarrow as pa
import pytest

from lendgauge.llm.arrays import distinct
from lendgauge.llm.frequency_filter import hashes_to_keys
from lendgauge.llm.lanes import (
    SHARDS_PER_RELAY,
    ShardRanges,
    plan_shuffles,
    rebatch_by_bytes,
)
from lendgauge.llm.ngrams import DEFAULT_NGRAM_SETTINGS, NgramSettings


def generate_keys(n_keys, n_shards, seed=0):
    token_hashes, ngram_hashes = np.random.default_rng(seed).integers(
        2**64, size=(2, n_keys), dtype=np.uint64
    )
    return distinct(token_hashes), distinct(hashes_to_keys(ngram_hashes, n_shards))


@pytest.mark.parametrize("n_shards", [1, 2, 64, 65, 4096, 4097, 12_500_000])
def test_packing_bounds_row_count_and_preserves_keys_at_each_shuffle(n_shards):
    keys = generate_keys(50_000, n_shards)
    for shard_ranges in plan_shuffles(n_shards, fan_out=64):
        packed = shard_ranges.pack(*keys)
        assert len(packed) <= 64
        assert all(map(np.array_equal, shard_ranges.unpack(packed), keys))
        keys = shard_ranges.unpack(packed[:1])
    assert shard_ranges.width == 1


@pytest.mark.parametrize(
    ("text_bytes", "n_hops"), [(0, 1), (30 * 10**9, 1), (100 * 10**12, 2)]
)
def test_default_settings_need_few_shuffles(text_bytes, n_hops):
    assert (
        len(
            plan_shuffles(
                text_bytes // DEFAULT_NGRAM_SETTINGS.shard_text_bytes + 1,
                DEFAULT_NGRAM_SETTINGS.fan_out,
            )
        )
        == n_hops
    )


def test_wide_shard_range_is_split_into_balanced_groups(spark):
    shard_ranges = ShardRanges(
        n_shards=4 * SHARDS_PER_RELAY, width=4 * SHARDS_PER_RELAY
    )
    packed = pa.Table.from_batches(
        [
            shard_ranges.pack(*generate_keys(5, shard_ranges.n_shards, seed))
            for seed in range(400)
        ]
    )
    group_sizes = [
        row["count"]
        for row in shard_ranges.at_relays(spark.createDataFrame(packed))
        .count()
        .collect()
    ]
    assert len(group_sizes) == 4 and max(group_sizes) < 140


def test_rebatching_is_independent_of_input_batch_boundaries():
    texts = ["a" * 34, "", "b" * 34, "c" * 500, *[""] * 9, "d"]
    input_batch = pa.record_batch({"text": texts})
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes([input_batch], 100, "text")
    ]
    assert rebatched == [texts[:3], texts[3:4], texts[4:9], texts[9:]]
    small_batches = [
        input_batch[:0],
        *(input_batch[start : start + 1] for start in range(len(input_batch))),
    ]
    assert [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(small_batches, 100, "text")
    ] == rebatched
    assert list(rebatch_by_bytes([], 100, "text")) == []


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        NgramSettings(fan_out=1)
