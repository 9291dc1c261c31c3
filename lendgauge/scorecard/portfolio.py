"""Aggregations for the portfolio dashboard. `scored_df` holds loans with both their features and their scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.arithmetic import MONEY_TOTAL_TYPE, to_big_integer
from lendgauge.functions.columns import column_mapping, aliased_columns, named_struct
from lendgauge.functions.literals import is_in, literal, create_literal_df
from lendgauge.operators.gini import OUTCOME_COUNTS
from lendgauge.operators.ranking import (
    equal_size_bucket,
    with_positions,
    with_windowed_running_totals,
)
from lendgauge.operators.segments import bad_rates_by
from lendgauge.operators.shaping import merge_summaries, union_by_name
from lendgauge.scorecard.calibration import N_DECILES
from lendgauge.scorecard.evidence import filter_training_loans
from lendgauge.scorecard.model import Scorecard, filter_by_criterion
from lendgauge.scorecard.scoring import shrunk_points_expr
from lendgauge.scorecard.settings import APPROVED_GRADES, GRADES, SPLITS
from lendgauge.scorecard.validation import validation_summary

BORDERLINE_GRADE = APPROVED_GRADES[-1]
SEGMENTS = {
    "has_card": "has_card = 1",
    "joint_account": "joint_account = 1",
    "had_penalty": "penalty_events > 0",
    "was_overdrawn": "negative_balance_events > 0",
}


def compute_portfolio_kpis(scores_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return a single row of KPIs across all loans."""
    kpis_df = scores_df.selectExpr(
        "count(*) as n_loans",
        "count_if(is_bad) as n_bad",
        "avg(int(is_bad)) as bad_rate",
        "avg(int(approved)) as approval_rate",
        "avg(int(is_bad)) filter (where approved) as bad_rate_approved",
        "avg(int(is_bad)) filter (where not approved) as bad_rate_rejected",
        f"{literal(scorecard.calibration.approve_cutoff)} as approve_cutoff",
        f"{len(scorecard.metrics)} as n_kept_metrics",
    )
    gini_exprs = (
        f"max(gini) filter (where split = '{split}') as gini_{split}"
        for split in SPLITS
    )
    return merge_summaries(
        [kpis_df, validation_summary(scores_df).selectExpr(*gini_exprs)]
    )


def compute_score_histogram(scores_df: DataFrame, bin_width: int = 5) -> DataFrame:
    """Count loans per score bin and decision."""
    return (
        scores_df.groupBy(
            *aliased_columns(
                score_from=f"int(floor(score / {bin_width}) * {bin_width})",
                decision=_decision_expr("approved"),
            )
        )
        .count()
        .selectExpr(
            "score_from",
            f"score_from + {bin_width} as score_to",
            "decision",
            "count as n_loans",
        )
    )


def compute_score_deciles(scores_df: DataFrame) -> DataFrame:
    """Summarize training score deciles, highest first. `is_stop` flags the first with a default rate >= average."""
    train_df = filter_training_loans(scores_df).select(
        "split", "loan_id", "score", "is_bad"
    )
    split_window = "over (partition by split)"
    return (
        with_positions(train_df, [F.desc("score"), "loan_id"])
        .groupBy("split", *aliased_columns(tenth=f"{equal_size_bucket(N_DECILES)} + 1"))
        .agg(
            *aliased_columns(
                **OUTCOME_COUNTS, min_score="min(score)", max_score="max(score)"
            )
        )
        .withColumns(
            column_mapping(
                is_risky=f"{to_big_integer('n_bad')} * sum(n) {split_window} >= {to_big_integer('n')} * sum(n_bad) {split_window}"
            )
        )
        .withColumns(
            column_mapping(
                is_stop=f"tenth = min(if(is_risky, tenth, null)) {split_window}"
            )
        )
        .selectExpr(
            "tenth",
            "n",
            "min_score",
            "max_score",
            "n_bad",
            "n_bad / n as bad_rate",
            "is_stop",
        )
    )


def compute_cutoff_tradeoff(scored_df: DataFrame) -> DataFrame:
    """Compute the effect, per split, of approving all loans at or above each integer score cutoff.

    `defaults_avoided` and `good_refused` are shares of the split's defaulted and repaid loans, respectively.
    """
    sum_exprs = {
        **OUTCOME_COUNTS,
        "amount": "sum(amount)",
        "amount_bad": "sum(if(is_bad, amount, 0))",
    }
    per_cutoff_df = scored_df.groupBy(
        "split", *aliased_columns(cutoff="int(floor(score))")
    ).agg(*aliased_columns(**sum_exprs))
    cum_n, cum_n_bad, cum_amount, cum_amount_bad = (
        f"({name}_before + {name})" for name in sum_exprs
    )
    tradeoff_cols = aliased_columns(
        n_approved=cum_n,
        approval_rate=f"{cum_n} / n_total",
        bad_rate_approved=f"{cum_n_bad} / {cum_n}",
        defaults_avoided=f"try_divide(n_bad_total - {cum_n_bad}, n_bad_total)",
        good_refused=f"try_divide(n_total - n_bad_total - {cum_n} + {cum_n_bad}, n_total - n_bad_total)",
        amount_approved=f"cast({cum_amount} as {MONEY_TOTAL_TYPE})",
        amount_defaulted=f"cast({cum_amount_bad} as {MONEY_TOTAL_TYPE})",
    )
    return with_windowed_running_totals(
        per_cutoff_df, "-cutoff", list(sum_exprs), ["split"]
    ).select("split", "cutoff", *tradeoff_cols)


def compute_points_by_grade(scored_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute mean points per grade for each selected metric and each criterion with a selected metric."""
    items = [
        ("metric", m.name, shrunk_points_expr(m, scorecard.calibration.shrink_k))
        for m in scorecard.metrics
    ]
    items += [
        ("criterion", c, f"{c}_points")
        for c in scorecard.criteria
        if filter_by_criterion(scorecard.metrics, c)
    ]
    mean_structs = ", ".join(
        named_struct(
            item_kind=literal(kind),
            item=literal(item),
            mean_points=f"avg({points_expr})",
        )
        for kind, item, points_expr in items
    )
    per_grade_df = scored_df.groupBy("grade").agg(
        *aliased_columns(means=f"array({mean_structs})", n_loans="count(*)")
    )
    return per_grade_df.selectExpr("grade", "inline(means)", "n_loans")


def summarize_decisions(scores_df: DataFrame) -> DataFrame:
    """Count loans and defaults per split and grade, including empty combinations and per-split totals.

    `decision` is the approve/reject policy; `review_decision` flags the borderline grade for manual review.
    """
    combinations = [(split, grade) for split in SPLITS for grade in GRADES]
    combinations_df = create_literal_df(
        scores_df.sparkSession, combinations, "split string, grade string"
    )
    decision = _decision_expr(is_in("grade", APPROVED_GRADES))
    return (
        union_by_name([scores_df.select("split", "grade", "is_bad"), combinations_df])
        .groupingSets([("split", "grade"), ("split",)], "split", "grade")
        .agg(*aliased_columns(n="count(is_bad)", n_bad="count_if(is_bad)"))
        .selectExpr(
            "split",
            "coalesce(grade, 'Total') as grade",
            "n",
            "n_bad",
            "try_divide(n_bad, n) as bad_rate",
            f"{decision} as decision",
            f"if(grade = {literal(BORDERLINE_GRADE)}, 'To be reviewed', {decision}) as review_decision",
        )
    )


def select_example_loans(scored_df: DataFrame) -> DataFrame:
    """Select the highest-scoring, lowest-scoring and most narrowly approved loans, breaking ties by lowest ID."""
    loan_struct = "struct(loan_id, score, grade, is_bad, loan_date, amount, duration_months, monthly_payment)"
    sort_keys = {
        "highest": "struct(-score, loan_id)",
        "lowest": "struct(score, loan_id)",
        "just_approved": f"if(grade = {literal(BORDERLINE_GRADE)}, struct(score, loan_id), null)",
    }
    example_structs = ", ".join(
        named_struct(example=literal(name), loan=f"min_by({loan_struct}, {key})")
        for name, key in sort_keys.items()
    )
    return (
        scored_df.selectExpr(f"array({example_structs}) as picks")
        .selectExpr("inline(picks)")
        .filter("loan is not null")
        .select("example", "loan.*")
    )


def compute_segment_default_rates(
    features_df: DataFrame, segments: Mapping[str, str] = SEGMENTS
) -> DataFrame:
    """Compute the training default rate inside and outside each segment, defined by a SQL predicate."""
    return bad_rates_by(
        filter_training_loans(features_df), segments, "segment", "is_member"
    )


def _decision_expr(approved_expr: str) -> str:
    return f"case {approved_expr} when true then 'Approve' when false then 'Reject' end"
