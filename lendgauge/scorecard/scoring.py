"""Apply a scorecard. The model is compiled into SQL expressions, so scoring needs no join or shuffle.

Fitting ranks training scores with the same expressions, which keeps grades consistent between fitting and scoring.
"""

from collections.abc import Iterable, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import map_by_threshold
from lendgauge.functions.columns import explode_structs, named_struct
from lendgauge.functions.literals import literal
from lendgauge.scorecard.model import (
    KeptMetric,
    Scorecard,
    filter_by_criterion,
    compute_weights,
)
from lendgauge.scorecard.settings import GRADES

# Scores are summed at much higher precision than a double. Mathematically equal scores then cast to the
# same double regardless of their bands, and exact halfway values are preserved for rounding.
_DECIMAL_SCALE = 22
_PRECISE_DECIMAL_TYPE = f"decimal(25,{_DECIMAL_SCALE})"
_MONTHS_TYPE = "decimal(6,2)"


def with_scores(features_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add `<criterion>_points`, `score`, `grade` and `approved`. The grade is based on the unrounded score."""
    calibration = scorecard.calibration
    metrics_by_column = {
        f"{name}_points": filter_by_criterion(scorecard.metrics, name)
        for name in scorecard.criteria
    }
    metrics_by_column["score"] = scorecard.metrics
    unrounded_exprs = (
        f"double({weighted_points_expr(metrics, calibration.shrink_k) if metrics else 'null'}) as _{name}"
        for name, metrics in metrics_by_column.items()
    )
    grade_thresholds = [(calibration.thresholds[grade], grade) for grade in GRADES[:-1]]
    return features_df.selectExpr("*", *unrounded_exprs).selectExpr(
        *features_df.columns,
        *(f"round(_{name}, 2) as {name}" for name in metrics_by_column),
        f"{map_by_threshold('_score', grade_thresholds, GRADES[-1])} as grade",
        f"_score >= {literal(calibration.approve_cutoff)} as approved",
    )


def loan_score(features_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Build the score table with each loan's outcome, criterion points, score, grade and decision."""
    criterion_cols = (f"{criterion}_points" for criterion in scorecard.criteria)
    return with_scores(features_df, scorecard).select(
        "loan_id",
        "split",
        "is_bad",
        "status",
        *criterion_cols,
        "score",
        "grade",
        "approved",
    )


def compute_metric_points(
    features_df: DataFrame, scorecard: Scorecard, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per loan and selected metric with the raw value, band, and points before and after shrinkage."""
    metric_structs = (
        named_struct(
            metric=literal(metric.name),
            raw_value=f"double({metric.name})",
            band=band_index_expr(metric),
            band_points=_band_points_expr(metric),
            points=shrunk_points_expr(metric, scorecard.calibration.shrink_k),
        )
        for metric in scorecard.metrics
    )
    return features_df.selectExpr("loan_id", explode_structs(*metric_structs), *carry)


def metric_weight_expr(scorecard: Scorecard) -> str:
    """Return a SQL expression that looks up the weight for each row's `metric` value."""
    weights = {
        name: float(weight)
        for name, weight in compute_weights(scorecard.metrics).items()
    }
    return f"try_element_at({literal(weights)}, metric)"


def band_index_expr(metric: KeptMetric) -> str:
    """Return a SQL expression for a loan's band index. A value equal to a cut point falls in the lower band."""
    n_cuts_below = " + ".join(
        f"int(double({metric.name}) > {literal(cut)})" for cut in metric.cuts
    )
    return f"coalesce({n_cuts_below}, {metric.null_band})"


def shrunk_points_expr(metric: KeptMetric, shrink_k: int) -> str:
    """Return a SQL expression for a metric's points after shrinkage.

    For window metrics, the deviation from the mean is scaled by `months_observed / (months_observed + shrink_k)`.
    """
    if not metric.candidate.window_metric:
        return f"double({_band_points_expr(metric)})"
    avg_points = literal(float(metric.avg_points))
    return f"({avg_points} + ({_band_points_expr(metric)} - {avg_points}) * months_observed / (months_observed + {shrink_k}))"


def weighted_points_expr(metrics: Sequence[KeptMetric], shrink_k: int | str) -> str:
    """Return a high-precision decimal SQL expression for the strength-weighted mean of the metrics' shrunk points."""
    weights = compute_weights(metrics)
    score_terms, deviation_terms = [], []
    for metric in metrics:
        weight = weights[metric.name]
        if metric.candidate.window_metric:
            score_terms.append(_decimal_literal(weight * metric.avg_points))
            deviation_terms.append(
                _band_lookup_expr(
                    metric,
                    (
                        weight * (band.points - metric.avg_points)
                        for band in metric.bands
                    ),
                )
            )
        else:
            score_terms.append(
                _band_lookup_expr(
                    metric, (weight * band.points for band in metric.bands)
                )
            )
    if deviation_terms:
        months = f"cast(months_observed as {_MONTHS_TYPE})"
        score_terms.append(
            f"cast({_decimal_sum_expr(deviation_terms)} * {months} / ({months} + cast({shrink_k} as {_MONTHS_TYPE})) as {_PRECISE_DECIMAL_TYPE})"
        )
    return _decimal_sum_expr(score_terms)


def _band_points_expr(metric: KeptMetric) -> str:
    return (
        f"{literal([band.points for band in metric.bands])}[{band_index_expr(metric)}]"
    )


def _band_lookup_expr(metric: KeptMetric, values: Iterable[Fraction]) -> str:
    return (
        f"array({', '.join(map(_decimal_literal, values))})[{band_index_expr(metric)}]"
    )


def _decimal_literal(value: Fraction) -> str:
    return literal(Decimal(f"{round(value * 10**_DECIMAL_SCALE)}e-{_DECIMAL_SCALE}"))


def _decimal_sum_expr(terms: Iterable[str]) -> str:
    return f"cast({' + '.join(terms)} as {_PRECISE_DECIMAL_TYPE})"
