import pytest

from lendgauge.operators import skew
from lendgauge.operators.prefilter import bloom_prefilter
from lendgauge.operators.sizing import fits_broadcast
from lendgauge.operators.skew import HotKeys, JoinSide, grid_join, salted_join
from tests.compare import assert_same_frames


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half of the rows have key 0, a quarter key 1, and an eighth a null key."""
    key_expr = "case when id % 2 = 0 then 0 when id % 4 = 1 then 1 when id % 8 = 3 then null else id end"
    return spark.range(800).selectExpr("id", f"{key_expr} as key")


@pytest.fixture
def lookup(spark):
    return spark.range(600).selectExpr("int(id % 400) as key", "id as label")


def test_only_frequent_keys_are_detected_as_hot(rows, as_if_large):
    hot_df, non_hot_df = HotKeys.find(rows, ["key"]).split(rows, "id")
    assert {row.key for row in hot_df.collect()} == {0, 1, None}
    assert_same_frames(hot_df.union(non_hot_df), rows)


def test_hot_key_detection_skips_small_inputs(rows):
    assert not HotKeys.find(rows, ["key"])


@pytest.mark.parametrize("key", ["id", "id % 2"])
@pytest.mark.parametrize("n_rows", [0, 100_000])
def test_hot_key_row_count_estimate_is_deterministic(spark, key, n_rows):
    df = spark.range(n_rows).selectExpr(f"{key} as key")
    first_estimate, second_estimate = (
        HotKeys.count(df, ["key"], rows_per_piece=1000).n_rows for _ in range(2)
    )
    assert first_estimate == second_estimate == pytest.approx(n_rows, rel=0.05)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(rows, lookup, as_if_large, how):
    assert_same_frames(
        salted_join(rows, lookup, ["key"], "id", how), rows.join(lookup, "key", how)
    )


@pytest.mark.parametrize("broadcast_keys", [1, 3])
def test_salted_join_matches_regular_join_with_non_broadcast_hot_keys(
    rows, lookup, as_if_large, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    assert_same_frames(
        salted_join(rows, lookup, ["key"], "id"), rows.join(lookup, "key")
    )


@pytest.mark.parametrize("broadcast_keys", [100, skew.BROADCAST_KEYS])
def test_salts_every_key_in_large_hot_key_set(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    skewed_df = spark.range(720_000).selectExpr(
        "id", "if(id < 480000, id % 12000, -1) as key"
    )
    salted_df = HotKeys.count(skewed_df, ["key"], rows_per_piece=10).deal(
        skewed_df, "id", "piece"
    )
    salt_stats_df = (
        salted_df.groupBy("key", "piece")
        .count()
        .groupBy("key")
        .agg({"piece": "count", "count": "max"})
    )
    assert (
        salt_stats_df.filter("`count(piece)` > 1 and `max(count)` < 40").count()
        == 12_001
    )


def test_hot_key_is_distributed_across_all_partitions(spark, rows, lookup, as_if_large):
    key_partitions = (
        salted_join(rows, lookup, ["key"], "id")
        .selectExpr("key", "spark_partition_id() as task")
        .collect()
    )
    assert len({row.task for row in key_partitions if row.key == 0}) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_grid_join_handles_skew_on_both_sides(rows, as_if_large):
    right_df = rows.filter("id < 200 and id % 4 != 1 or id = 1").withColumnRenamed(
        "id", "other_id"
    )
    left = JoinSide(rows, HotKeys.find(rows, ["key"]), "id")
    right = JoinSide(right_df, HotKeys.find(right_df, ["key"]), "other_id")
    assert left.hot.table.count() > right.hot.table.count() > 0
    assert_same_frames(grid_join(left, right, ["key"]), rows.join(right_df, "key"))


def test_broadcast_check_uses_input_size_and_ignores_filter_estimates(spark):
    assert fits_broadcast(spark.range(10**6))
    assert not fits_broadcast(spark.range(10**9).filter("id = 1").limit(1))


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    join_keys_df = spark.range(0, 20_000, 10).selectExpr("int(id) as id")
    candidate_ids = {
        row.id
        for row in bloom_prefilter(spark.range(20_000), join_keys_df, "id").collect()
    }
    assert set(range(0, 20_000, 10)) <= candidate_ids and len(candidate_ids) < 2_400
