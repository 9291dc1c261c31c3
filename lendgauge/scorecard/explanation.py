"""Human-readable explanations of the scorecard and individual loan scores, for borrowers and auditors."""

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.functions.columns import column_mapping, named_struct
from lendgauge.functions.literals import literal, create_literal_df
from lendgauge.scorecard.fit import EVIDENCE_DECIMALS, KEPT
from lendgauge.scorecard.model import KeptMetric, Scorecard, compute_weights
from lendgauge.scorecard.scoring import (
    band_index_expr,
    compute_metric_points,
    with_scores,
)
from lendgauge.scorecard.settings import (
    DEFAULT_FIT_SETTINGS,
    SAFEST_POINTS,
    FitSettings,
)

EXPLANATION_COLUMNS = """
    loan_id metric criterion weight_rank raw_value band_label band_points points weight contribution score grade
""".split()


def format_band_labels(metric: KeptMetric) -> list[str]:
    """Format each band's value range as a label, such as `> 0.25 to ≤ 0.40`."""
    if metric.candidate.is_flag:
        return ["no", "yes"]
    rounding_unit = Decimal(1).scaleb(-metric.candidate.label_decimals)
    edges = [
        Decimal(repr(cut)).quantize(rounding_unit, ROUND_HALF_UP) for cut in metric.cuts
    ]
    inner_labels = [f"> {lower} to ≤ {upper}" for lower, upper in pairwise(edges)]
    return [f"≤ {edges[0]}", *inner_labels, f"> {edges[-1]}"]


def build_scorecard_table(
    spark: SparkSession, metrics: Sequence[KeptMetric]
) -> DataFrame:
    """Build a readable scorecard table with the label, points and weight for each metric and band."""
    weights = compute_weights(metrics)
    rows = [
        {
            "metric": metric.name,
            "band": band_index,
            "criterion": metric.candidate.criterion,
            "band_label": label,
            "points": band.points,
            "bad_rate": float(band.outcomes.bad_rate),
            "n_train": band.outcomes.n,
            "weight": float(weights[metric.name]),
            "avg_points": float(metric.avg_points),
        }
        for metric in metrics
        for band_index, (band, label) in enumerate(
            zip(metric.bands, format_band_labels(metric), strict=True)
        )
    ]
    schema = """
        metric string, band int, criterion string, band_label string, points int,
        bad_rate double, n_train bigint, weight double, avg_points double"""
    return create_literal_df(spark, rows, schema).withColumn(
        "bad_rate", F.round("bad_rate", EVIDENCE_DECIMALS)
    )


def explain_scores(features: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return the raw value, band, points and contribution per loan and kept metric. Contributions sum to the score."""
    ranked_metrics = [
        metric.name
        for metric in sorted(scorecard.metrics, key=lambda metric: -metric.strength)
    ]
    # Small enough to broadcast: at most four rows per metric.
    bands = F.broadcast(
        build_scorecard_table(features.sparkSession, scorecard.metrics).drop("points")
    )
    weight_rank_expr = f"int(array_position({literal(ranked_metrics)}, metric))"
    return (
        compute_metric_points(
            with_scores(features, scorecard), scorecard, carry=["score", "grade"]
        )
        .join(bands, ["metric", "band"])
        .withColumns(
            column_mapping(weight_rank=weight_rank_expr, contribution="weight * points")
        )
        .select(EXPLANATION_COLUMNS)
    )


def compute_decline_reasons(features: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Rank the metrics on which each declined loan lost points, largest loss first.

    `points_lost` is how much higher the score would be in that metric's lowest-risk band. Ties are broken by
    candidate order.
    """
    weights = compute_weights(scorecard.metrics)
    shrink_factor = (
        f"months_observed / (months_observed + {scorecard.calibration.shrink_k})"
    )

    def build_reason_expr(position: int, metric: KeptMetric) -> str:
        losses = [
            float(weights[metric.name] * (SAFEST_POINTS - band.points))
            for band in metric.bands
        ]
        return named_struct(
            points_lost=f"{literal(losses)}[{band_index_expr(metric)}] * {shrink_factor if metric.candidate.window_metric else 1}",
            precedence=str(-position),
            metric=literal(metric.name),
            band_label=f"{literal(format_band_labels(metric))}[{band_index_expr(metric)}]",
        )

    reasons_expr = f"sort_array(array({', '.join(starmap(build_reason_expr, enumerate(scorecard.metrics)))}), false)"
    return (
        with_scores(features, scorecard)
        .filter("not approved")
        .selectExpr(
            "loan_id", "grade", f"posexplode({reasons_expr}) as (index, reason)"
        )
        .filter("reason.points_lost > 0")
        .selectExpr("loan_id", "grade", "index + 1 as reason_no", "reason.*")
        .select("loan_id", "grade", "reason_no", "metric", "band_label", "points_lost")
    )


def find_redundant_pairs(
    correlations: DataFrame,
    evidence: DataFrame,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
) -> DataFrame:
    """Return highly correlated metric pairs in both directions, flagging each metric's most correlated kept partner."""
    pairs = (
        correlations.withColumn("spearman", F.round("spearman", EVIDENCE_DECIMALS))
        .filter(F.abs("spearman") >= settings.max_correlation)
        .selectExpr(
            "stack(2, metric_a, metric_b, metric_b, metric_a) as (metric, partner)",
            "spearman",
        )
    )
    verdicts = evidence.selectExpr(
        "metric as partner", f"verdict = {literal(KEPT)} as partner_kept"
    )
    order_by = f"partner_kept desc, abs(spearman) desc, array_position({literal(settings.metrics)}, partner)"
    is_closest = f"row_number() over (partition by metric order by {order_by}) = 1"
    return pairs.join(verdicts, "partner").selectExpr(
        "metric",
        "partner",
        "spearman",
        "partner_kept",
        f"partner_kept and {is_closest} as is_closest_kept",
    )
