"""Aggregates observed during a write, so that they need no separate Spark job."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation

from lendgauge.functions.columns import aliased_columns
from lendgauge.functions.literals import literal

# Per column: whether it has nulls, and approximate quantiles that range-partition it evenly for a later sort.
Profile = Mapping[str, tuple[bool, Sequence[float]]]
MAX_SLICES = 256


def observe_aggregates(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the observed `df` and an observation whose `get` holds the `aggregates` once `df` has been written.

    Write it directly, with no shuffle in between: Spark counts each write task once, however often it is retried.
    An aggregate must have a bounded size, and may not use `distinct` or `filter`.
    """
    observation = Observation()
    return df.observe(observation, *aliased_columns(**aggregates)), observation


def collect_aggregates(df: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Compute `aggregates` over an already materialized DataFrame, in one pass and without a shuffle."""
    df, observation = observe_aggregates(df, **aggregates)
    df.write.format("noop").mode("append").save()
    return observation.get


def profile_aggregates(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the SQL aggregates for the `Profile` of numeric `columns`, with one quantile per shuffle partition."""
    n_partitions = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SLICES
    )
    fractions = literal([i / n_partitions for i in range(1, n_partitions + 1)])
    quantiles = {
        column: f"percentile_approx(double(`{column}`), {fractions}, {4 * n_partitions})"
        for column in columns
    }
    return {
        column: f"struct(max(`{column}` is null), nvl({quantiles[column]}, array()))"
        for column in columns
    }
