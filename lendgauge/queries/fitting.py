"""Queries for the scorecard training steps and the challenger models."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lendgauge.concurrency import run_concurrently
from lendgauge.plans import experiments, release, stages
from lendgauge.plans.book import LoanBook
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard import approximate, evidence, gates, model
from lendgauge.scorecard.challengers import ForestModel, LogisticModel
from lendgauge.scorecard.fit import ScorecardFit
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings

REFIT_YEARS = (1996, 1997, 1998)
# Strict, lenient and default thresholds for a metric's minimum predictive strength.
STRENGTH_LIMITS = (Fraction("0.20"), Fraction("0.01"), Fraction("0.10"))


def metric_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate metric's Gini coefficient for separating defaulted from repaid loans."""
    return LoanBook.read(spark, data_dir).distributions.gini()


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations between candidate metrics on the training set."""
    return evidence.compute_metric_correlations(LoanBook.read(spark, data_dir).features)


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact training quartiles of each candidate metric."""
    return LoanBook.read(spark, data_dir).distributions.quantile_cuts()


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan to a training quartile band for each candidate metric."""
    return LoanBook.read(spark, data_dir).distributions.assign_bands()


def quartile_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training default rate per candidate metric and quartile band."""
    return LoanBook.read(spark, data_dir).distributions.quartile_bad_rates()


def approx_quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate training quartiles for fast banding of very large portfolios."""
    return approximate.approx_quantile_cuts(LoanBook.read(spark, data_dir).features)


def approx_metric_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate metric's Gini per origination year, to within 0.006."""
    return approximate.approx_metric_gini(LoanBook.read(spark, data_dir).features)


def select_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate metric as too weak, redundant with a stronger one, or selected for banding."""
    return LoanBook.read(spark, data_dir).fit.selection()


def monotonic_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected metric's bands and points, with bands merged until default rates are monotonic."""
    return model.build_band_table(
        spark, LoanBook.read(spark, data_dir).fit.metrics
    ).select(model.BAND_COLUMNS)


def metric_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate metric's statistics and the reason it was selected or dropped."""
    return LoanBook.read(spark, data_dir).fit.evidence()


def metric_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected metric's weight and the other constants required for scoring."""
    return model.build_weight_table(
        spark, LoanBook.read(spark, data_dir).fit.metrics
    ).select(model.WEIGHT_COLUMNS)


def criterion_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of the five criteria. A criterion with no selected metric has weight 0."""
    fit = LoanBook.read(spark, data_dir).fit
    return model.build_criterion_table(
        spark, fit.metrics, fit.settings.criteria
    ).select("criterion", "weight")


def tune_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the shrinkage of thin-file loans toward the mean, and return the trials and the best value."""
    return LoanBook.read(spark, data_dir).fit.training_scores.shrinkage_trials()


def grade_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval cutoff and the thresholds for grades A to D."""
    return LoanBook.read(spark, data_dir).fit.training_scores.grade_cutoffs()


def fit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the full model, record its quality check results, and return the stored parameters."""
    return stages.release_fit(
        Warehouse.temporary(spark), LoanBook.read(spark, data_dir).fit
    ).table(model.PARAMETERS)


def release_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model three times on stored data, and report the active version and its decisions after each refit."""
    warehouse = Warehouse.temporary(spark)
    stages.load_tables(warehouse, data_dir)
    stages.build_features(warehouse, stages.source_tables(warehouse))
    return release.refit_and_release(
        warehouse,
        [FitSettings(min_strength=threshold) for threshold in STRENGTH_LIMITS],
    )


def check_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on the model as read back from storage."""
    version = stages.store_model(
        Warehouse.temporary(spark), LoanBook.read(spark, data_dir).fit
    )
    return gates.check_model(version.tables())


def logistic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's default probability with a logistic regression on the scorecard points."""
    book = LoanBook.read(spark, data_dir)
    challenger = LogisticModel.fit(book.features, book.fit.scorecard)
    version = experiments.store_logistic(
        Warehouse.temporary(spark), challenger, book.features
    )
    return version.table(experiments.PREDICTION_TABLE)


def interaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's default probability with a random forest on all candidate metrics."""
    features = LoanBook.read(spark, data_dir).features

    def fit_scorecard_or_none() -> model.Scorecard | None:
        fit = ScorecardFit(features)
        return fit.scorecard if fit.metrics else None

    forest, scorecard = run_concurrently(
        spark,
        lambda: ForestModel.fit(features, DEFAULT_FIT_SETTINGS.metrics),
        fit_scorecard_or_none,
    )
    version = experiments.store_forest(
        Warehouse.temporary(spark), forest, features, scorecard
    )
    return version.table(experiments.PREDICTION_TABLE)


def rolling_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: refit the scorecard every January and evaluate it on the next twelve months."""
    return experiments.rolling_refit(
        Warehouse.temporary(spark), LoanBook.read(spark, data_dir).features, REFIT_YEARS
    )
