"""Compute the Gini coefficient of a value against a binary outcome from counts, without enumerating row pairs.

`n_pairs` is the number of pairs of one bad and one good row. `net_pairs` is the number of concordant pairs (the
bad row ranks higher) minus the number of discordant pairs; ties count as neither. Gini is `net_pairs / n_pairs`,
which equals 2 * AUC - 1. Both counts are exact integers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import to_big_integer, ratio
from lendgauge.functions.columns import aliased_columns
from lendgauge.operators.ranking import with_windowed_running_totals

# Aggregates for raw rows with `is_bad`, and for rolling up pre-aggregated counts.
OUTCOME_COUNTS = {"n": "count(*)", "n_bad": "count_if(is_bad)"}
OUTCOME_SUMS = {"n": "sum(n)", "n_bad": "sum(n_bad)"}


def n_pairs(n: str = "n") -> str:
    """Build a SQL aggregate for the number of bad-good pairs from the count columns `<n>` and `<n>_bad`."""
    return f"({to_big_integer(f'sum({n}_bad)')} * (sum({n}) - sum({n}_bad)))"


def net_pairs(n: str = "n") -> str:
    """Build a SQL aggregate for the number of concordant minus discordant pairs.

    Expects one row per value with the count columns `<n>`, `<n>_bad`, `<n>_before` and `<n>_total`.
    Each bad row is compared with all rows, not only the good ones: pairs of two bad rows cancel out.
    """
    return f"sum(cast({n}_bad as decimal(19,0)) * (2 * {n}_before + {n} - {n}_total))"


def exact_gini(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n`, `n_bad` and `gini` per group. `gini` is positive if higher values are associated with `is_bad`.

    Null values are dropped, and `gini` is null if a group has only one class. Distinct values are range-partitioned;
    pairs are counted within each partition, and then across partitions from their totals alone.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(*aliased_columns(**OUTCOME_COUNTS))
    )
    partitioned = counts.repartitionByRange(*group_cols, value_col).selectExpr(
        "*", "spark_partition_id() as _range"
    )
    running_totals = with_windowed_running_totals(
        partitioned, value_col, ["n"], [*group_cols, "_range"]
    )
    range_totals = running_totals.groupBy(*group_cols, "_range").agg(
        *aliased_columns(**OUTCOME_SUMS, net_within=net_pairs())
    )
    gini = ratio(f"sum(net_within) + {net_pairs()}", n_pairs())
    return (
        with_windowed_running_totals(range_totals, "_range", ["n"], group_cols)
        .groupBy(*group_cols)
        .agg(*aliased_columns(**OUTCOME_SUMS, gini=gini))
    )
