"""Approximate metric statistics with known error bounds. They avoid a full sort, so they suit routine monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.arithmetic import count_below, ratio
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.literals import literal
from lendgauge.operators.gini import OUTCOME_COUNTS, OUTCOME_SUMS, n_pairs, net_pairs
from lendgauge.operators.ranking import with_windowed_running_totals
from lendgauge.operators.shaping import unpivot_numeric
from lendgauge.scorecard.evidence import QUARTILES, filter_training_loans
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings


def approx_quantile_cuts(
    features: DataFrame,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate each candidate metric's quartile cut points on the training set.

    Each cut point is a value from the data, with a rank error of at most `n / accuracy`.
    """
    probabilities = literal([quartile / QUARTILES for quartile in range(1, QUARTILES)])
    return (
        unpivot_numeric(filter_training_loans(features), [], settings.metrics, "metric")
        .filter("value is not null")
        .groupBy("metric")
        .agg(
            *aliased_columns(
                n="count(*)",
                cuts=f"percentile_approx(value, {probabilities}, {accuracy})",
            )
        )
        .selectExpr("metric", "n", "posexplode(cuts) as (index, cut_value)")
        .selectExpr("metric", "index + 1 as quartile", "n", "cut_value")
    )


def approx_metric_gini(
    features: DataFrame, settings: FitSettings = DEFAULT_FIT_SETTINGS, bins: int = 200
) -> DataFrame:
    """Estimate each candidate metric's Gini per loan year, to within `1.2 / bins`.

    Bin edges are the quantiles of the defaulted loans. Each edge value gets its own bin, so heavily tied values
    are handled exactly. The only error comes from counting pairs between two adjacent edges as ties, and each
    such interval holds at most about `1 / bins` of the defaults.
    """
    group_keys = ["metric", "loan_year"]
    values = unpivot_numeric(
        features, ["is_bad", "year(loan_date) as loan_year"], settings.metrics, "metric"
    )
    values = values.filter("value is not null")
    quantiles_expr = f"percentile_approx(value, {literal([i / bins for i in range(bins + 1)])}, {10 * bins})"
    # Small enough to broadcast: one row per metric and calendar year, with `bins + 1` edges.
    bin_edges = F.broadcast(
        values.filter("is_bad")
        .groupBy(group_keys)
        .agg(*aliased_columns(edges=quantiles_expr))
    )
    bin_counts = (
        values.join(bin_edges, group_keys, "left")
        .withColumns(column_mapping(n_below=count_below("value", "edges", bins + 1)))
        .groupBy(
            *group_keys,
            *aliased_columns(bin="2 * n_below + int(get(edges, n_below) <=> value)"),
        )
        .agg(*aliased_columns(**OUTCOME_COUNTS))
    )
    agg_exprs = aliased_columns(**OUTCOME_SUMS, gini=ratio(net_pairs(), n_pairs()))
    return (
        with_windowed_running_totals(bin_counts, "bin", ["n"], group_keys)
        .groupBy(group_keys)
        .agg(*agg_exprs)
    )
