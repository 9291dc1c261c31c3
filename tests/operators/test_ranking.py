from math import inf
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from lendgauge.functions.literals import create_literal_df
from lendgauge.operators import ranking
from tests.builders import evaluate_expression
from tests.compare import assert_same_rows


@pytest.fixture(params=["one slice per group", "range slices"])
def rows(request, spark):
    """Return a skewed DataFrame where most rows are in one group and a third share one value."""
    if request.param == "range slices":
        request.getfixturevalue("as_if_large")
    rng = Random(1)
    values = [
        (key, rng.choice("aaaabc"), rng.choice([7, None, rng.randint(-50, 50)]))
        for key in range(500)
    ]
    return create_literal_df(
        spark, values, "key int, kind string, value int"
    ).repartition(5)


@pytest.mark.parametrize("by", [None, "kind"])
def test_positions_match_window_row_number(rows, by):
    partition_clause = f"partition by {by}" if by else ""
    expected_df = rows.selectExpr(
        "*",
        f"row_number() over ({partition_clause} order by value desc, key)",
        f"count(*) over ({partition_clause})",
    )
    assert_same_rows(
        ranking.with_positions(rows, [F.desc("value"), "key"], by).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize(
    "slice_no",
    [None, "int(-value / 4) * 3"],
    ids=["sampled slices", "given slices with gaps"],
)
def test_running_totals_match_reference_sum(rows, slice_no):
    counts_df = rows.groupBy("kind", "value").count().dropna()
    count_rows = counts_df.collect()

    def sum_counts_above(kind, threshold):
        return sum(
            row["count"]
            for row in count_rows
            if row.kind == kind and row.value > threshold
        )

    expected = [
        (kind, value, n, sum_counts_above(kind, value), sum_counts_above(kind, -inf))
        for kind, value, n in count_rows
    ]
    assert_same_rows(
        ranking.with_running_totals(
            counts_df, "-value", ["count"], "kind", slice_no
        ).collect(),
        expected,
    )


def test_tile_columns_match_ntile_and_skip_nulls(rows):
    tile_expr = ranking.tile_columns(rows, ["value"], "key", 4)["value"]
    ntile_expr = "nvl2(value, ntile(4) over (partition by value is null order by value, key) - 1, null)"
    assert_same_rows(
        rows.selectExpr("key", tile_expr).collect(),
        rows.selectExpr("key", ntile_expr).collect(),
    )


def test_medians_are_exact(rows):
    values = [row.value for row in rows.dropna().collect()]
    assert ranking.exact_medians(rows, ["value", "key"]).collect() == [
        (median(values), 249.5)
    ]


def test_handles_empty_input(rows):
    empty_df = rows.filter("key < 0")
    assert ranking.with_positions(empty_df, ["key"]).isEmpty()
    assert ranking.exact_medians(empty_df, ["value"]).collect() == [(None,)]


@pytest.mark.parametrize("parts", [4, 10])
def test_equal_size_bucket_assigns_remainder_to_first_buckets(spark, parts):
    sizes = range(1, 35)
    positions = [(position, n) for n in sizes for position in range(1, n + 1)]
    expected = [
        bucket for n in sizes for bucket in sorted(index % parts for index in range(n))
    ]
    assert (
        evaluate_expression(
            spark,
            ranking.equal_size_bucket(parts),
            "position bigint, n_positions bigint",
            positions,
        )
        == expected
    )
