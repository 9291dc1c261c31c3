"""Challenger models for benchmarking the scorecard. Both predict a `default_probability` for each loan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.errors import NoUsableMetricError
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.literals import literal, create_literal_df
from lendgauge.operators.gini import exact_gini
from lendgauge.scorecard.evidence import filter_training_loans
from lendgauge.scorecard.model import Scorecard
from lendgauge.scorecard.scoring import shrunk_points_expr, with_scores
from lendgauge.scorecard.validation import validation_summary

PREDICTION_COLUMNS = ["loan_id", "split", "is_bad", "default_probability"]

# A small ridge (L2) penalty keeps the coefficients finite when a small sample is perfectly separable.
RIDGE_PENALTY = 1e-3
# Cap the log-odds so that a probability never rounds to exactly 1.
MAX_LOG_ODDS = 36.0
# Sentinel for nulls. It is below every real metric value, so trees can split on missing values.
MISSING_VALUE = -1e30
# Default rates estimated from fewer loans than this are too noisy.
MIN_LOANS_PER_LEAF = 15


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on the scorecard's points, with fitted coefficients replacing strength-based weights."""

    scorecard: Scorecard
    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(cls, features: DataFrame, scorecard: Scorecard) -> "LogisticModel":
        """Fit on all training loans.

        Points have low cardinality, so loans with the same points and label are aggregated into one weighted row.
        """
        points_exprs = _metric_points_exprs(scorecard)
        train_df = (
            filter_training_loans(features)
            .groupBy(
                *aliased_columns(
                    points=f"array({', '.join(points_exprs.values())})",
                    label="double(is_bad)",
                )
            )
            .count()
            .withColumn("features", array_to_vector("points"))
        )
        model = LogisticRegression(
            weightCol="count", regParam=RIDGE_PENALTY, family="binomial"
        ).fit(train_df)
        return cls(
            scorecard,
            model.intercept,
            dict(zip(points_exprs, map(float, model.coefficients), strict=True)),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Predict each loan's probability of default."""
        terms = (
            f"{literal(self.coefficients[name])} * {expr}"
            for name, expr in _metric_points_exprs(self.scorecard).items()
        )
        log_odds = (
            f"least({literal(self.intercept)} + {' + '.join(terms)}, {MAX_LOG_ODDS})"
        )
        probability = column_mapping(default_probability=f"1 / (1 + exp(-{log_odds}))")
        return features.withColumns(probability).select(PREDICTION_COLUMNS)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and each metric's coefficient as a DataFrame."""
        rows = [("intercept", self.intercept), *self.coefficients.items()]
        return create_literal_df(spark, rows, "term string, coefficient double")


@dataclass(frozen=True)
class ForestModel:
    """A random forest on the raw metrics, which can capture feature interactions that a scorecard cannot."""

    metrics: Sequence[str]
    forest: RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        metrics: Sequence[str],
        n_trees: int = 60,
        max_depth: int = 7,
        seed: int = 1,
    ) -> "ForestModel":
        """Fit on all training loans. Regressing on the 0/1 label makes each leaf's prediction a default rate."""
        train_df = filter_training_loans(features).select(
            _assemble_features(metrics), *aliased_columns(label="double(is_bad)")
        )
        if train_df.isEmpty():
            raise NoUsableMetricError("There are no training loans to fit a forest on")
        regressor = RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=MIN_LOANS_PER_LEAF,
            seed=seed,
        )
        return cls(
            list(metrics),
            regressor.setPredictionCol("default_probability").fit(train_df),
        )

    @classmethod
    def load(cls, path: str, metrics: Sequence[str]) -> "ForestModel":
        """Load a model written by `save`. `metrics` must match the metrics it was fitted on."""
        return cls(list(metrics), RandomForestRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.forest.save(path)

    def predict(self, features: DataFrame) -> DataFrame:
        """Predict each loan's probability of default, including loans with null metrics."""
        return self.forest.transform(
            features.select("*", _assemble_features(self.metrics))
        ).select(PREDICTION_COLUMNS)


def compare_with_scorecard(
    predictions: DataFrame, features: DataFrame, scorecard: Scorecard | None
) -> DataFrame:
    """Compare the exact Gini of challenger and scorecard per split. `scorecard_gini` is null without a scorecard."""
    challenger = exact_gini(
        predictions, "default_probability", ["split"]
    ).withColumnRenamed("gini", "challenger_gini")
    if scorecard is None:
        return challenger.withColumn("scorecard_gini", F.lit(None).cast("double"))
    champion = validation_summary(with_scores(features, scorecard)).selectExpr(
        "split", "gini as scorecard_gini"
    )
    return challenger.join(champion, "split")


def _metric_points_exprs(scorecard: Scorecard) -> dict[str, str]:
    return {
        metric.name: shrunk_points_expr(metric, scorecard.calibration.shrink_k)
        for metric in scorecard.metrics
    }


def _assemble_features(metrics: Sequence[str]) -> Column:
    values_sql = ", ".join(
        f"coalesce(double({metric}), {MISSING_VALUE})" for metric in metrics
    )
    return array_to_vector(F.expr(f"array({values_sql})")).alias("features")
