"""Calibrate the shrinkage constant and grade thresholds on the training scores."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import takewhile
from math import ceil

from pyspark.sql import DataFrame

from lendgauge.errors import NoUsableMetricError
from lendgauge.functions.columns import aliased_columns
from lendgauge.functions.literals import literal, create_literal_df
from lendgauge.operators.gini import OUTCOME_COUNTS, OUTCOME_SUMS, net_pairs
from lendgauge.operators.ranking import quantile_bucket, with_running_totals
from lendgauge.operators.totals import collect_aggregates
from lendgauge.scorecard.evidence import filter_training_loans
from lendgauge.scorecard.model import Calibration, KeptMetric, Outcomes
from lendgauge.scorecard.scoring import weighted_points_expr
from lendgauge.scorecard.settings import GRADES

N_DECILES = 10
# Scores lie between 0 and 100, so the sort can use fixed-width range buckets.
SLICES_PER_POINT = 4
# A later shrinkage constant replaces the current best only if it improves the Gini by more than this.
MIN_GINI_GAIN = Fraction(1, 10**9)


@dataclass(frozen=True)
class GradeBoundary:
    """A grade's lowest training score, the threshold just below it, and the number of loans at or above it."""

    score: float
    threshold: float
    n_at_or_above: int


class TrainingScores:
    """Distinct training scores for each candidate shrinkage constant, ranked in descending order.

    The constructor scores and sorts the loans once for all constants and collects the decile totals for each.
    """

    def __init__(
        self,
        features: DataFrame,
        metrics: Sequence[KeptMetric],
        shrink_ks: Sequence[int],
    ):
        if not metrics:
            raise NoUsableMetricError(
                "No candidate metric separates defaulted from repaid training loans, so there is no scorecard"
            )
        self._spark = features.sparkSession
        score_counts = (
            filter_training_loans(features)
            .selectExpr("*", f"explode({literal(shrink_ks)}) as k")
            .selectExpr(
                "k", "is_bad", f"{weighted_points_expr(metrics, 'k')} as precise"
            )
            .groupBy("k", *aliased_columns(score="double(precise)"))
            .agg(*aliased_columns(**OUTCOME_COUNTS, precise="max(precise)"))
        )
        self._ranked = with_running_totals(
            score_counts, "-score", ["n"], "k", f"int(-score * {SLICES_PER_POINT})"
        )
        agg_exprs = aliased_columns(
            **OUTCOME_SUMS, n_best="max_by(n, score)", net_pairs=net_pairs()
        )
        rows = sorted(
            self._ranked.groupBy(
                "k", *aliased_columns(decile=quantile_bucket(N_DECILES))
            )
            .agg(*agg_exprs)
            .collect()
        )
        self._deciles = {k: [row for row in rows if row.k == k] for k in shrink_ks}

        self.train = Outcomes.total(self._deciles[shrink_ks[0]])
        self.ginis = {
            k: self.train.gini(row.net_pairs for row in self._deciles[k])
            for k in shrink_ks
        }
        self.best_k = shrink_ks[0]
        for k, gini in self.ginis.items():
            if gini - self.ginis[self.best_k] > MIN_GINI_GAIN:
                self.best_k = k

    def shrinkage_trials(self) -> DataFrame:
        """Return the training Gini for each shrinkage constant, flagging the chosen one."""
        rows = [(k, float(gini), k == self.best_k) for k, gini in self.ginis.items()]
        return create_literal_df(
            self._spark, rows, "k int, train_gini double, chosen boolean"
        )

    def grade_cutoffs(self) -> DataFrame:
        """Return the boundary score and threshold of every grade except the last."""
        rows = [
            (grade, boundary.score, boundary.threshold)
            for grade, boundary in self._boundaries().items()
        ]
        return create_literal_df(
            self._spark, rows, "grade string, boundary_score double, threshold double"
        )

    def calibration(self) -> Calibration:
        """Return the chosen shrinkage constant with its grade thresholds and training statistics."""
        boundaries = self._boundaries()
        cumulative_counts = [
            0,
            *(boundary.n_at_or_above for boundary in boundaries.values()),
            self.train.n,
        ]
        return Calibration(
            shrink_k=self.best_k,
            thresholds={
                grade: boundary.threshold for grade, boundary in boundaries.items()
            },
            train_gini=float(self.ginis[self.best_k]),
            train=self.train,
            train_grade_counts={
                grade: cumulative_counts[i + 1] - cumulative_counts[i]
                for i, grade in enumerate(GRADES)
            },
        )

    def _n_approved(self) -> int:
        """Count the loans in the consecutive top deciles with a below-average default rate.

        If there are none, fall back to the number of loans with the highest score.
        """
        deciles = self._deciles[self.best_k]
        low_risk_deciles = takewhile(
            lambda decile: Fraction(decile.n_bad, decile.n) < self.train.bad_rate,
            deciles,
        )
        return sum(decile.n for decile in low_risk_deciles) or deciles[0].n_best

    def _boundaries(self) -> dict[str, GradeBoundary]:
        """Compute grade boundaries: A, B and C each cover a third of the approved loans, and D half of the rest.

        Each threshold is the midpoint between the grade's lowest score and the next lower score, if there is one,
        which leaves a margin on both sides.
        """
        n_approved = self._n_approved()
        cutoff_ranks = {
            "A": ceil(Fraction(n_approved, 3)),
            "B": ceil(Fraction(2 * n_approved, 3)),
            "C": n_approved,
            "D": ceil(Fraction(n_approved + self.train.n, 2)),
        }
        boundary_exprs = {
            grade: f"""struct(
                min(if(n_before < {rank}, precise, null)),
                max(if(n_before >= {rank}, precise, null)),
                sum(if(n_before < {rank}, n, 0)))"""
            for grade, rank in cutoff_ranks.items()
        }
        boundary_stats = collect_aggregates(
            self._ranked.filter(f"k = {self.best_k}"), **boundary_exprs
        )
        return {
            grade: GradeBoundary(
                float(min_score),
                float((min_score + (next_lower_score or min_score)) / 2),
                n,
            )
            for grade, (min_score, next_lower_score, n) in boundary_stats.items()
        }
