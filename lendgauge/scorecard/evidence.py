"""Measure the predictive power and pairwise correlations of the candidate metrics, processing them all together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.arithmetic import count_below, count_sum, ratio
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.literals import literal, nested_literal, create_literal_df
from lendgauge.operators.correlation import spearman_matrix
from lendgauge.operators.gini import OUTCOME_SUMS, n_pairs, net_pairs
from lendgauge.operators.ranking import quantile_bucket, with_running_totals
from lendgauge.operators.shaping import unpivot_numeric, union_by_name
from lendgauge.operators.totals import Profile, profile_aggregates, collect_aggregates
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings

QUARTILES = 4


def filter_training_loans(loans: DataFrame) -> DataFrame:
    """Return the training split. Models must be fitted on these rows only."""
    return loans.filter("split = 'train'")


def get_feature_profile(
    features: DataFrame, settings: FitSettings, profile: Profile | None = None
) -> Profile:
    """Return the profile of every candidate metric.

    This scans `features` once, unless a `profile` captured when they were written already covers every metric.
    """
    profile = dict(profile or {})
    if missing_metrics := [
        metric for metric in settings.metrics if metric not in profile
    ]:
        profile |= collect_aggregates(
            features, **profile_aggregates(features, missing_metrics)
        )
    return {metric: profile[metric] for metric in settings.metrics}


class MetricDistributions:
    """Loan counts, default counts and exact ranks for the distinct values of every candidate metric.

    All methods share one sort. `n` and `n_bad` count training loans; `n_all` and `n_all_bad` count all loans.
    `subsets` maps additional count columns to rank by to the SQL predicate that a training loan must satisfy.
    """

    def __init__(
        self,
        features: DataFrame,
        settings: FitSettings = DEFAULT_FIT_SETTINGS,
        profile: Profile | None = None,
        **subsets: str,
    ):
        self._features = features
        self._settings = settings
        subsets = {"n": "true"} | subsets
        count_exprs = aliased_columns(
            **{
                count_col: f"count_if(in_train and in_{count_col} and value is not null)"
                for count_col in subsets
            },
            n_bad="count_if(in_train and value is not null and is_bad)",
            n_null="count_if(in_train and value is null)",
            n_null_bad="count_if(in_train and value is null and is_bad)",
            n_all="count_if(value is not null)",
            n_all_bad="count_if(value is not null and is_bad)",
        )
        subset_flags = (
            f"{condition} as in_{count_col}" for count_col, condition in subsets.items()
        )
        values = unpivot_numeric(
            features,
            ["is_bad", "split = 'train' as in_train", *subset_flags],
            settings.metrics,
            "metric",
        )
        value_counts = values.groupBy("metric", "value").agg(*count_exprs)
        cuts = {
            metric: quantiles
            for metric, (_, quantiles) in get_feature_profile(
                features, settings, profile
            ).items()
        }
        cuts_expr = f"{nested_literal(cuts, 'map<string, array<double>>')}[metric]"
        bucket_expr = count_below("value", cuts_expr, max(map(len, cuts.values())))
        self.ranked = with_running_totals(
            value_counts, "value", [*subsets, "n_all"], "metric", bucket_expr
        )

    def gini(self) -> DataFrame:
        """Compute each metric's exact AUC and Gini, ignoring nulls. A positive Gini means higher values are riskier."""
        criteria = {
            candidate.name: candidate.criterion
            for candidate in self._settings.candidates
        }
        all_metrics = create_literal_df(
            self.ranked.sparkSession, [(name,) for name in criteria], "metric string"
        )
        agg_exprs = aliased_columns(
            criterion=f"{literal(criteria)}[metric]",
            n_train=count_sum("n"),
            auc_train=ratio(f"{net_pairs()} + {n_pairs()}", f"2 * {n_pairs()}"),
            gini_train=ratio(net_pairs(), n_pairs()),
            gini_all=ratio(net_pairs("n_all"), n_pairs("n_all")),
        )
        return (
            union_by_name([self.ranked, all_metrics]).groupBy("metric").agg(*agg_exprs)
        )

    def quartile_totals(self) -> DataFrame:
        """Aggregate all counts needed for fitting by metric and quartile.

        Each metric has at most five rows; those with `n > 0` are its bands.
        """
        agg_exprs = aliased_columns(
            **OUTCOME_SUMS,
            **{
                count_col: f"sum({count_col})"
                for count_col in ("n_null", "n_null_bad", "n_all", "n_all_bad")
            },
            n_positive="sum(if(value > 0, n, 0))",
            n_positive_bad="sum(if(value > 0, n_bad, 0))",
            net_pairs=net_pairs(),
            net_pairs_all=net_pairs("n_all"),
            min_value="min(value) filter (where n > 0)",
            max_value="max(value) filter (where n > 0)",
        )
        return self.ranked.groupBy(
            "metric", *aliased_columns(quartile=quantile_bucket(QUARTILES))
        ).agg(*agg_exprs)

    def quartile_bad_rates(self) -> DataFrame:
        """Compute the training default rate per metric and quartile band. Tied values always share a band."""
        band_expr = (
            "row_number() over (partition by metric order by quartile) - 1 as band"
        )
        bands = self.quartile_totals().filter("n > 0")
        return bands.selectExpr(
            "metric",
            band_expr,
            "n",
            "n_bad",
            "n_bad / n as bad_rate",
            "min_value",
            "max_value",
        )

    def quantile_cuts(self) -> DataFrame:
        """Return each metric's exact training quartile cut points, omitting any that would create an empty band."""
        return (
            self.quartile_bad_rates()
            .withColumns(
                column_mapping(top_band="max(band) over (partition by metric)")
            )
            .filter("band < top_band")
            .selectExpr("metric", "band + 1 as cut_no", "max_value as cut_value")
        )

    def assign_bands(self, carry: Sequence[str] = ()) -> DataFrame:
        """Assign each loan to a training quartile band for every metric. Null values get a null band."""
        # Small enough to broadcast: one row per metric, with at most three cut points.
        cuts = F.broadcast(
            self.quantile_cuts()
            .groupBy("metric")
            .agg(*aliased_columns(cuts="collect_list(cut_value)"))
        )
        band_expr = "nvl2(value, size(filter(coalesce(cuts, array()), cut -> cut < value)), null) as band"
        values = unpivot_numeric(
            self._features, ["loan_id", *carry], self._settings.metrics, "metric"
        )
        return values.join(cuts, "metric", "left").selectExpr(
            "loan_id", "metric", "value as raw_value", band_expr, *carry
        )


def compute_metric_correlations(
    features: DataFrame, settings: FitSettings = DEFAULT_FIT_SETTINGS
) -> DataFrame:
    """Compute the Spearman correlation of each metric pair, over training loans where both values are non-null."""
    matrix = spearman_matrix(
        filter_training_loans(features), settings.metrics, "loan_id"
    )
    return matrix.withColumnsRenamed({"column_a": "metric_a", "column_b": "metric_b"})
