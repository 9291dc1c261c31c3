"""Fit and apply the learned scorecard without a warehouse, for notebooks and ad hoc analysis."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendgauge.bank.features import (
    DEFAULT_FEATURE_SETTINGS,
    FeatureSettings,
    loan_features,
)
from lendgauge.bank.tables import BankTables, read_typed_tables
from lendgauge.operators.totals import Profile, profile_aggregates
from lendgauge.scorecard.evidence import MetricDistributions
from lendgauge.scorecard.fit import ScorecardFit
from lendgauge.scorecard.scoring import with_scores
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings
from lendgauge.sources.scratch import materialize_with_totals


class LoanBook:
    """A bank's loans with their features, fit and scores. Each step is computed on first access and cached."""

    def __init__(
        self,
        tables: BankTables,
        feature_settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
        fit_settings: FitSettings = DEFAULT_FIT_SETTINGS,
    ):
        self.tables = tables
        self._feature_settings = feature_settings
        self._fit_settings = fit_settings

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LoanBook":
        """Load a loan book from the `raw_*` Parquet tables in `data_dir`."""
        return cls(read_typed_tables(spark, data_dir))

    @cached_property
    def _stored_features(self) -> tuple[DataFrame, Profile]:
        features_df = loan_features(self.tables, self._feature_settings)
        return materialize_with_totals(
            features_df,
            "features",
            **profile_aggregates(features_df, self._fit_settings.metrics)
        )

    @property
    def features(self) -> DataFrame:
        """The feature table."""
        return self._stored_features[0]

    @cached_property
    def distributions(self) -> MetricDistributions:
        """The ranked values of every candidate metric."""
        features_df, profile = self._stored_features
        return MetricDistributions(features_df, self._fit_settings, profile)

    @cached_property
    def fit(self) -> ScorecardFit:
        """The scorecard fit on the training loans."""
        features_df, profile = self._stored_features
        return ScorecardFit(features_df, self._fit_settings, profile)

    @cached_property
    def scored(self) -> DataFrame:
        """Every loan's features with its points, score, grade and decision."""
        return with_scores(self.features, self.fit.scorecard)
