"""Scorecard experiments: challenger models and yearly walk-forward backtests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendgauge.concurrency import map_concurrently
from lendgauge.functions.columns import column_mapping
from lendgauge.functions.literals import create_literal_df
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard.challengers import (
    ForestModel,
    LogisticModel,
    compare_with_scorecard,
)
from lendgauge.scorecard.fit import ScorecardFit
from lendgauge.scorecard.model import Scorecard
from lendgauge.scorecard.scoring import with_scores
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings
from lendgauge.scorecard.validation import validation_summary
from lendgauge.sources.store import Version

COEFFICIENT_TABLE = "coefficients"
PREDICTION_TABLE = "predictions"
COMPARISON_TABLE = "comparison"


def store_logistic(
    warehouse: Warehouse, challenger: LogisticModel, features_df: DataFrame
) -> Version:
    """Save a logistic challenger's coefficients, its predictions, and a Gini comparison with the scorecard."""
    with warehouse.dataset("challengers/logistic").draft() as version:
        coefficients_df = challenger.table(warehouse.spark)
        version.write(
            {
                COEFFICIENT_TABLE: coefficients_df,
                PREDICTION_TABLE: challenger.predict(features_df),
            }
        )
        _add_comparison(version, features_df, challenger.scorecard)
    return version


def store_forest(
    warehouse: Warehouse,
    forest: ForestModel,
    features_df: DataFrame,
    scorecard: Scorecard | None,
) -> Version:
    """Save a fitted forest, predictions from the reloaded model, and a Gini comparison with the scorecard."""
    with warehouse.dataset("challengers/forest").draft(
        notes={"metrics": forest.metrics}
    ) as version:
        forest.save(version.path("forest"))
        version.write({PREDICTION_TABLE: load_forest(version).predict(features_df)})
        _add_comparison(version, features_df, scorecard)
    return version


def load_forest(version: Version) -> ForestModel:
    """Load a model saved by `store_forest`."""
    return ForestModel.load(version.path("forest"), version.notes["metrics"])


def _add_comparison(
    version: Version, features_df: DataFrame, scorecard: Scorecard | None
) -> None:
    version.write(
        {
            COMPARISON_TABLE: compare_with_scorecard(
                version.table(PREDICTION_TABLE), features_df, scorecard
            )
        }
    )


def rolling_refit(
    warehouse: Warehouse,
    features_df: DataFrame,
    years: Sequence[int],
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
) -> DataFrame:
    """For each year, fit a scorecard on all earlier loans and test it on that year's loans.

    Years run concurrently and each model is saved under `refits/<year>`. A year whose fit selects no metrics
    reports only its row counts.
    """

    def backtest_year(year: int) -> dict:
        train_filter = f"year(loan_date) < {year}"
        test_filter = f"year(loan_date) = {year}"
        [counts] = features_df.selectExpr(
            f"count_if({train_filter}) as n_train", f"count_if({test_filter}) as n_test"
        ).collect()
        result = {"test_year": year, **counts.asDict()}
        fit = ScorecardFit(
            features_df.filter(train_filter).withColumns(
                column_mapping(split="'train'")
            ),
            settings,
        )
        if not fit.metrics:
            return result
        warehouse.dataset(f"refits/{year}").publish(fit.tables())
        calibration = fit.scorecard.calibration
        test_df = with_scores(
            features_df.filter(test_filter).withColumns(column_mapping(split="'test'")),
            fit.scorecard,
        )
        for summary in validation_summary(test_df).collect():
            result |= {
                "test_gini": summary.gini,
                "test_approval_rate": summary.approval_rate,
            }
        return result | {
            "kept_metrics": ",".join(metric.name for metric in fit.metrics),
            "shrink_k": calibration.shrink_k,
            "approve_cutoff": calibration.approve_cutoff,
            "train_gini": calibration.train_gini,
        }

    schema = """
        test_year int, n_train bigint, n_test bigint, kept_metrics string, shrink_k int, approve_cutoff double,
        train_gini double, test_gini double, test_approval_rate double"""
    return create_literal_df(
        warehouse.spark, map_concurrently(warehouse.spark, backtest_year, years), schema
    )
