"""Scorecard monitoring: feature drift, grade drift and approval parity across demographic groups."""

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import map_by_threshold
from lendgauge.functions.columns import (
    column_mapping,
    aliased_columns,
    explode_structs,
    named_struct,
)
from lendgauge.functions.dates import half_year_start
from lendgauge.operators.gini import OUTCOME_COUNTS
from lendgauge.operators.skew import salted_join
from lendgauge.scorecard.evidence import MetricDistributions
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings

AGE_GROUPS = ((60, "60+"), (45, "45-59"), (30, "30-44"))
YOUNGEST_GROUP = "<30"
# Conventional thresholds for interpreting the population stability index (PSI).
PSI_THRESHOLDS = ((0.25, "shifted"), (0.1, "watch"))
# Added to every band's count to keep the PSI finite when a band is empty in one split.
EMPTY_BAND_PSEUDOCOUNT = 0.5


def compute_grade_drift(scored_df: DataFrame) -> DataFrame:
    """Compare each grade's share and default rate per half-year against the training baseline."""
    train_counts = {
        "n_train": "count_if(split = 'train')",
        "n_train_bad": "count_if(split = 'train' and is_bad)",
    }
    grade_window = "over (partition by grade)"
    rate_cols = aliased_columns(
        bad_rate="n_bad / n",
        share="n / sum(n) over (partition by period_start)",
        train_bad_rate=f"try_divide(sum(n_train_bad) {grade_window}, sum(n_train) {grade_window})",
        train_share=f"coalesce(try_divide(sum(n_train) {grade_window}, all_train), 0)",
    )
    return (
        scored_df.groupBy(
            *aliased_columns(period_start=half_year_start("loan_date")), "grade"
        )
        .agg(*aliased_columns(**OUTCOME_COUNTS, **train_counts))
        .withColumn("all_train", scored_df.selectExpr(train_counts["n_train"]).scalar())
        .select("period_start", "grade", "n", "n_bad", *rate_cols)
        .withColumns(column_mapping(drift="bad_rate - train_bad_rate"))
    )


def compute_population_stability(
    features_df: DataFrame, settings: FitSettings = DEFAULT_FIT_SETTINGS
) -> DataFrame:
    """Compute each candidate metric's population stability index between the train and test splits.

    The PSI needs no labels, so it detects drift long before defaults are observed. `psi` is computed over the
    training quartile bands, with a separate band for nulls. It is null if either split has no loans.
    """
    count_cols = aliased_columns(
        n_train="count_if(split = 'train')", n_test="count_if(split = 'test')"
    )

    def smoothed_share_expr(count_col: str) -> str:
        return f"double({count_col} + {EMPTY_BAND_PSEUDOCOUNT}) / sum({count_col} + {EMPTY_BAND_PSEUDOCOUNT}) over (partition by metric)"

    psi_expr = "if(sum(n_train) > 0 and sum(n_test) > 0, sum((later - earlier) * ln(later / earlier)), null)"
    return (
        MetricDistributions(features_df, settings)
        .assign_bands(carry=["split"])
        .groupBy("metric", "band")
        .agg(*count_cols)
        .withColumns(
            column_mapping(
                earlier=smoothed_share_expr("n_train"),
                later=smoothed_share_expr("n_test"),
            )
        )
        .groupBy("metric")
        .agg(
            *aliased_columns(n_train="sum(n_train)", n_test="sum(n_test)", psi=psi_expr)
        )
        .withColumns(
            column_mapping(verdict=map_by_threshold("psi", PSI_THRESHOLDS, "stable"))
        )
    )


def compute_approval_parity(scored_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Compute approval and default rates by gender and by age group for fair-lending monitoring.

    `approval_ratio` is a group's approval rate divided by the highest rate for the same attribute. Gender is
    joined only here, after scoring.
    """
    loans_df = scored_df.select(
        "loan_id", "account_id", "age_at_loan", "is_bad", "approved"
    )
    groups_expr = explode_structs(
        named_struct(attribute="'gender'", group_label="gender"),
        named_struct(
            attribute="'age'",
            group_label=map_by_threshold("age_at_loan", AGE_GROUPS, YOUNGEST_GROUP),
        ),
    )
    rate_cols = aliased_columns(
        n="count(*)",
        approval_rate="count_if(approved) / count(*)",
        bad_rate="count_if(is_bad) / count(*)",
        good_approval_rate="try_divide(count_if(approved and not is_bad), count_if(not is_bad))",
    )
    max_approval_rate = "max(approval_rate) over (partition by attribute)"
    return (
        salted_join(
            loans_df,
            owners_df.select("account_id", "gender"),
            ["account_id"],
            "loan_id",
        )
        .selectExpr("is_bad", "approved", groups_expr)
        .groupBy("attribute", "group_label")
        .agg(*rate_cols)
        .withColumns(
            column_mapping(
                approval_ratio=f"try_divide(approval_rate, {max_approval_rate})"
            )
        )
    )
