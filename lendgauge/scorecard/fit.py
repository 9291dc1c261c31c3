"""Fit a scorecard on the training split of a feature table."""

from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame, Row

from lendgauge.concurrency import run_concurrently
from lendgauge.functions.columns import column_mapping
from lendgauge.functions.literals import create_literal_df
from lendgauge.operators.correlation import RankCorrelation
from lendgauge.operators.totals import Profile
from lendgauge.scorecard import model
from lendgauge.scorecard.calibration import TrainingScores
from lendgauge.scorecard.evidence import (
    QUARTILES,
    MetricDistributions,
    get_feature_profile,
    filter_training_loans,
)
from lendgauge.scorecard.model import Band, Outcomes, Scorecard
from lendgauge.scorecard.selection import (
    DUPLICATE,
    SELECTED,
    WEAK,
    MetricProfile,
    band_metric,
    select_metrics,
)
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, Candidate, FitSettings

KEPT = "kept"
EVIDENCE_DECIMALS = 3


class ScorecardFit:
    """A scorecard fit, with the statistics behind each modelling decision.

    The constructor evaluates, selects and bins the metrics. Shrinkage and thresholds are calibrated lazily, as
    they need another pass over the loans. `features` is read several times, so it should be materialised. If a
    `profile` of the metrics was captured during that write, pass it in to avoid an extra scan.
    """

    def __init__(
        self,
        features: DataFrame,
        settings: FitSettings = DEFAULT_FIT_SETTINGS,
        profile: Profile | None = None,
    ):
        self._features = features
        self.settings = settings
        self._spark = features.sparkSession
        profile = get_feature_profile(features, settings, profile)
        metrics_with_nulls = [
            metric for metric, (has_nulls, _) in profile.items() if has_nulls
        ]
        correlation = RankCorrelation(
            filter_training_loans(features),
            settings.metrics,
            "loan_id",
            metrics_with_nulls,
        )
        distributions = MetricDistributions(
            features, settings, profile, **correlation.populations
        )
        totals, self._correlations = run_concurrently(
            self._spark,
            lambda: distributions.quartile_totals().collect(),
            lambda: correlation.matrix(distributions.ranked, "metric").collect(),
        )
        self._profiles = {
            candidate.name: _build_metric_profile(
                candidate, sorted(row for row in totals if row.metric == candidate.name)
            )
            for candidate in settings.candidates
        }
        spearman_by_pair = {
            frozenset((row.column_a, row.column_b)): row.spearman
            for row in self._correlations
        }
        self._choices = select_metrics(
            list(self._profiles.values()), spearman_by_pair, settings
        )
        selected = (
            profile
            for name, profile in self._profiles.items()
            if self._choices[name].verdict == SELECTED
        )
        self.metrics = tuple(filter(None, map(band_metric, selected)))

    @cached_property
    def training_scores(self) -> TrainingScores:
        """The ranked training scores. Raises `NoUsableMetricError` if no metric was kept."""
        return TrainingScores(self._features, self.metrics, self.settings.shrink_ks)

    @cached_property
    def scorecard(self) -> Scorecard:
        """The calibrated scorecard. Raises `NoUsableMetricError` if no metric was kept."""
        return Scorecard(
            self.metrics, self.settings.criteria, self.training_scores.calibration()
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the six tables of a saved model: the scorecard tables, the evidence and the correlations."""
        scorecard_tables = self.scorecard.tables(self._spark)
        return {
            **scorecard_tables,
            model.EVIDENCE: self.evidence(),
            model.CORRELATIONS: self.correlations(),
        }

    def correlations(self) -> DataFrame:
        """Return the Spearman correlations used for metric selection."""
        schema = "metric_a string, metric_b string, n bigint, spearman double"
        return create_literal_df(self._spark, sorted(self._correlations), schema)

    def selection(self) -> DataFrame:
        """Return the candidate metrics ranked by strength, with their selection verdicts before binning."""
        rows = [
            (
                name,
                _as_float(self._profiles[name].strength),
                rank,
                choice.verdict,
                choice.twin,
                choice.twin_spearman,
            )
            for rank, (name, choice) in enumerate(self._choices.items(), start=1)
        ]
        schema = "metric string, strength double, strength_rank int, verdict string, twin string, twin_spearman double"
        return create_literal_df(self._spark, rows, schema)

    def evidence(self) -> DataFrame:
        """Return each candidate metric's Gini, default rate by quartile, and reason for being kept or dropped."""
        rate_cols = [f"bad_rate_q{band + 1}" for band in range(QUARTILES)]
        stat_cols = ["gini_train", "gini_all", *rate_cols]

        def build_row(name: str, profile: MetricProfile) -> dict:
            verdict, reason = self._verdict(name)
            return {
                "metric": name,
                "criterion": profile.candidate.criterion,
                "gini_train": _as_float(profile.gini),
                "gini_all": _as_float(profile.gini_all),
                **dict(
                    zip(rate_cols, map(float, profile.quartile_rates), strict=False)
                ),
                "verdict": verdict,
                "reason": reason,
            }

        stats_ddl = ", ".join(f"{column} double" for column in stat_cols)
        schema = f"metric string, criterion string, {stats_ddl}, verdict string, reason string"
        df = create_literal_df(
            self._spark,
            [build_row(name, profile) for name, profile in self._profiles.items()],
            schema,
        )
        return df.withColumns(
            column_mapping(
                **{
                    column: f"round({column}, {EVIDENCE_DECIMALS})"
                    for column in stat_cols
                }
            )
        )

    def _verdict(self, name: str) -> tuple[str, str]:
        choice = self._choices[name]
        strength = _as_float(self._profiles[name].strength)
        kept_metric = next(
            (metric for metric in self.metrics if metric.name == name), None
        )
        if kept_metric:
            first_band_rate, last_band_rate = (
                float(kept_metric.bands[i].outcomes.bad_rate) for i in (0, -1)
            )
            return KEPT, (
                f"With a strength of {strength:.3f}, its default rate moves one way over {len(kept_metric.bands)} bands, "
                f"from {first_band_rate:.1%} at the lowest values to {last_band_rate:.1%} at the highest."
            )
        if choice.verdict == DUPLICATE:
            return (
                DUPLICATE,
                f"It repeats {choice.twin}, which ranks higher (Spearman {choice.twin_spearman:.3f}).",
            )
        if choice.verdict == SELECTED:
            return (
                WEAK,
                "Its values end up in a single band, so it would give every loan the same points.",
            )
        if strength is None:
            return (
                WEAK,
                "The training loans that have a value do not include both outcomes.",
            )
        return (
            WEAK,
            f"Its strength of {strength:.3f} falls short of {float(self.settings.min_strength):.2f}.",
        )


def _build_metric_profile(candidate: Candidate, totals: Sequence[Row]) -> MetricProfile:
    """Build a metric's profile from its `quartile_totals` rows, which must be in ascending order."""
    train = Outcomes.total(totals)
    quartiles = [row for row in totals if row.n]
    if candidate.is_flag:
        flagged = Outcomes.total(totals, "n_positive")
        bands = [Band(0.0, train - flagged), Band(None, flagged)]
    else:
        bands = [
            Band(
                None if row is quartiles[-1] else row.max_value,
                Outcomes(row.n, row.n_bad),
            )
            for row in quartiles
        ]
    return MetricProfile(
        candidate,
        gini=train.gini(row.net_pairs for row in totals),
        bands=tuple(bands),
        missing=Outcomes.total(totals, "n_null"),
        gini_all=Outcomes.total(totals, "n_all").gini(
            row.net_pairs_all for row in totals
        ),
        quartile_rates=tuple(Fraction(row.n_bad, row.n) for row in quartiles),
    )


def _as_float(value: Fraction | None) -> float | None:
    return None if value is None else float(value)
