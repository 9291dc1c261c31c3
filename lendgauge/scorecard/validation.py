"""Out-of-time validation of scored loans.

These reports use the stored score, which has two decimal places. A group of any size therefore aggregates to at most
10,001 rows of counts before sorting.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lendgauge.bank.layouts import FINISHED_STATUSES
from lendgauge.functions.arithmetic import map_by_threshold, ratio, rounded_ratio
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.literals import is_in, literal
from lendgauge.operators.gini import OUTCOME_COUNTS, OUTCOME_SUMS, n_pairs, net_pairs
from lendgauge.operators.ranking import with_windowed_running_totals

RATE_DECIMALS = 4
# Loans issued by this date have a full 12-month performance window before the ledger ends.
MATURED_BY = date(1997, 12, 31)
# Half-width of a 95% confidence interval, in standard errors.
Z_SCORE_95 = 1.96

# Aggregate expressions over the output of `_compute_score_distribution`.
_GINI_AGGREGATES = {
    "gini": rounded_ratio(net_pairs(), n_pairs(), RATE_DECIMALS),
    **OUTCOME_SUMS,
}


def validation_summary(scores_df: DataFrame) -> DataFrame:
    """Compute each split's Gini, approval rate, and default rates for approved and rejected loans."""
    approval_counts = {
        "n_approved": "count_if(approved)",
        "n_bad_approved": "count_if(approved and is_bad)",
    }
    agg_cols = aliased_columns(
        **_GINI_AGGREGATES,
        approval_rate=_rate_expr("sum(n_approved)", "sum(n)"),
        bad_rate_approved=_rate_expr("sum(n_bad_approved)", "sum(n_approved)"),
        bad_rate_rejected=_rate_expr(
            "sum(n_bad - n_bad_approved)", "sum(n - n_approved)"
        ),
    )
    return (
        _compute_score_distribution(scores_df, ["split"], **approval_counts)
        .groupBy("split")
        .agg(*agg_cols)
    )


def compute_validation_by_grade(scores_df: DataFrame) -> DataFrame:
    """Compute each grade's loan count, default count, default rate and share of loans within each split."""
    return (
        scores_df.groupBy("split", "grade")
        .agg(*aliased_columns(**OUTCOME_COUNTS))
        .withColumns(column_mapping(n_split="sum(n) over (partition by split)"))
        .select(
            "split",
            "grade",
            "n",
            "n_bad",
            *aliased_columns(
                bad_rate=_rate_expr("n_bad", "n"), share=_rate_expr("n", "n_split")
            ),
        )
    )


def compute_matured_cohort_gini(
    scored_df: DataFrame, matured_by: date = MATURED_BY
) -> DataFrame:
    """Compute the Gini for two overlapping cohorts of matured loans. Requires `loan_date` in addition to scores."""
    cohorts = {
        "finished_A_vs_B": is_in("status", FINISHED_STATUSES),
        "issued_12m_before_data_end": f"loan_date <= {literal(matured_by)}",
    }
    cohort_exprs = ", ".join(
        f"if({condition}, {literal(cohort)}, null)"
        for cohort, condition in cohorts.items()
    )
    exploded_df = scored_df.selectExpr(
        f"explode(array({cohort_exprs})) as cohort", "split", "score", "is_bad"
    )
    distribution_df = _compute_score_distribution(
        exploded_df.filter("cohort is not null"), ["cohort", "split"]
    )
    return distribution_df.groupBy("cohort", "split").agg(
        *aliased_columns(**_GINI_AGGREGATES)
    )


def validation_history(scored_df: DataFrame) -> DataFrame:
    """Summarize scores and outcomes by account age to detect bias for or against new accounts.

    Requires `history_months` in addition to scores.
    """
    bucket_expr = map_by_threshold("history_months", [(12, "12+"), (6, "6-12")], "<6")
    agg_cols = aliased_columns(
        n="count(*)",
        bad_rate=_rate_expr("count_if(is_bad)", "count(*)"),
        avg_score=rounded_ratio("sum(cast(score as decimal(5,2)))", "count(*)", 2),
        approval_rate=_rate_expr("count_if(approved)", "count(*)"),
    )
    return scored_df.groupBy(*aliased_columns(history_bucket=bucket_expr)).agg(
        *agg_cols
    )


def gini_confidence(scores_df: DataFrame) -> DataFrame:
    """Compute each split's Gini with its bootstrap standard error and 95% confidence interval.

    The Gini is the mean concordance (+1, 0 or -1) over all good/bad loan pairs. For this two-sample U-statistic,
    the variance under resampling of both classes has a closed form, so no random sampling is needed.
    """
    counts_df = scores_df.groupBy("split", "score").agg(
        *aliased_columns(**OUTCOME_COUNTS, n_good="count_if(not is_bad)")
    )
    distribution_df = with_windowed_running_totals(
        counts_df, "-score", ["n", "n_bad", "n_good"], ["split"]
    )
    squared_gini = f"pow({ratio(net_pairs(), n_pairs())}, 2)"

    def class_variance_expr(class_col: str, other_col: str) -> str:
        """Return a SQL expression for the variance of per-loan mean concordance within one class."""
        concordance = ratio(
            f"2 * {other_col}_before + {other_col} - {other_col}_total",
            f"{other_col}_total",
        )
        return f"({ratio(f'sum({class_col} * pow({concordance}, 2))', f'sum({class_col})')} - {squared_gini})"

    variance_terms = [
        f"(sum(n_good) - 1) * {class_variance_expr('n_bad', 'n_good')}",
        f"(sum(n_bad) - 1) * {class_variance_expr('n_good', 'n_bad')}",
        f"1 - {ratio('sum(double(n_bad) * n_good)', n_pairs())} - {squared_gini}",
    ]
    interval_cols = aliased_columns(
        gini_low=f"nvl2(gini, greatest(gini - {Z_SCORE_95} * standard_error, -1), null)",
        gini_high=f"nvl2(gini, least(gini + {Z_SCORE_95} * standard_error, 1), null)",
    )
    return (
        distribution_df.groupBy("split")
        .agg(
            *aliased_columns(
                **_GINI_AGGREGATES,
                standard_error=f"sqrt(abs({ratio(' + '.join(variance_terms), n_pairs())}))",
            )
        )
        .select("split", "n", "n_bad", "gini", "standard_error", *interval_cols)
    )


def _compute_score_distribution(
    scores_df: DataFrame, by: Sequence[str], **extra_counts: str
) -> DataFrame:
    """Count loans per score with running totals, highest first so the Gini is positive when defaults score lower."""
    counts_df = scores_df.groupBy(*by, "score").agg(
        *aliased_columns(**OUTCOME_COUNTS, **extra_counts)
    )
    return with_windowed_running_totals(counts_df, "-score", ["n"], by)


def _rate_expr(numerator: str, denominator: str) -> str:
    return rounded_ratio(numerator, denominator, RATE_DECIMALS)
