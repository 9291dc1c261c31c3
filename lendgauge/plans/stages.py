"""Persisted stages of the learned scorecard (source layer, features, model and scores) and their quality gates."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from lendgauge.bank import ingest
from lendgauge.bank.features import (
    DEFAULT_FEATURE_SETTINGS,
    FeatureSettings,
    loan_features,
)
from lendgauge.bank.records import all_extract_records, all_parquet_records
from lendgauge.bank.stored_ledger import LEDGER_TABLE, write_ledger
from lendgauge.bank.tables import BankTables, read_loaded_tables
from lendgauge.concurrency import map_concurrently
from lendgauge.errors import NotPublishedError
from lendgauge.operators.totals import observe_aggregates, profile_aggregates
from lendgauge.plans import lineage
from lendgauge.plans.lineage import (
    DELIVERY,
    FAILED,
    FEATURES,
    MODEL,
    SCORES,
    SOURCE,
    build_lineage_notes,
)
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard import gates, scoring
from lendgauge.scorecard.fit import ScorecardFit
from lendgauge.scorecard.model import Scorecard
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings
from lendgauge.sources.store import Version

# Table names within the warehouse datasets.
FEATURE_TABLE = "loan_features"
SCORE_TABLE = "loan_score"
POINTS_TABLE = "loan_metric_points"
GRADE_SUMMARY_TABLE = "grade_summary"

_IN_FORCE, _PROFILE = "in_force", "profile"


def load_extracts(warehouse: Warehouse, extracts_dir: str) -> Version:
    """Replace the source layer with the eight extracts in `extracts_dir`. All headers are validated first."""
    return load_records(warehouse, all_extract_records(warehouse.spark, extracts_dir))


def load_tables(warehouse: Warehouse, data_dir: str) -> Version:
    """Replace the source layer with the `raw_*` Parquet tables in `data_dir`, whose ledger has arrival times."""
    return load_records(warehouse, all_parquet_records(warehouse.spark, data_dir))


def load_records(
    warehouse: Warehouse,
    records: Mapping[str, DataFrame],
    delivery_no: int | None = None,
) -> Version:
    """Replace the source layer with typed tables. Each record is either loaded or quarantined."""
    with warehouse.dataset(SOURCE).draft(notes={DELIVERY: delivery_no}) as layer:

        def load_table(name: str) -> None:
            if name == LEDGER_TABLE:
                write_ledger(layer, records[name])
            else:
                layer.write(
                    {name: ingest.validate_and_deduplicate(records[name], name)},
                    partition_by=["quarantined"],
                )

        map_concurrently(warehouse.spark, load_table, records)
    return layer


def source_tables(warehouse: Warehouse) -> BankTables:
    """Read the typed tables from the current source layer."""
    return read_loaded_tables(warehouse.dataset(SOURCE).current())


def store_features(
    warehouse: Warehouse, features: DataFrame, notes: Mapping[str, Any] | None = None
) -> Version:
    """Replace the feature table. Its lineage points to the current source layer unless `notes` overrides it.

    The metrics are profiled during the write, which saves each fit a pass over the data.
    """
    source = warehouse.dataset(SOURCE)
    lineage_notes = build_lineage_notes(
        SOURCE, source.current() if source.exists() else None
    )
    features, observation = observe_aggregates(
        features, **profile_aggregates(features, DEFAULT_FIT_SETTINGS.metrics)
    )
    with warehouse.dataset(FEATURES).draft(
        notes=lineage_notes | dict(notes or {})
    ) as version:
        version.write({FEATURE_TABLE: features})
        version.notes[_PROFILE] = observation.get
    return version


def build_features(
    warehouse: Warehouse,
    tables: BankTables,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> Version:
    """Compute and store the feature table."""
    return store_features(warehouse, loan_features(tables, settings))


def gate_features(
    warehouse: Warehouse, features: Version, checks: DataFrame
) -> list[str]:
    """Record a feature version's check results and return the failed checks. Any failure blocks downstream use."""
    with lineage.gate_record(warehouse, FEATURES, features, checks) as record:
        return record.notes[FAILED]


def fit_features(
    features: Version, settings: FitSettings = DEFAULT_FIT_SETTINGS
) -> ScorecardFit:
    """Fit a scorecard on a stored feature version."""
    return ScorecardFit(
        features.table(FEATURE_TABLE), settings, features.notes.get(_PROFILE)
    )


def store_model(
    warehouse: Warehouse, fit: ScorecardFit, notes: Mapping[str, Any] | None = None
) -> Version:
    """Store the six model tables as a new, inactive version. Nothing is stored if the fit selected no metrics."""
    with warehouse.dataset(MODEL).draft(notes) as version:
        version.write_as_one(fit.tables())
    return version


def gate_model(
    warehouse: Warehouse, model: Version, checks: DataFrame | None = None
) -> list[str]:
    """Record a model version's check results (from `check_model` by default) and return the failed checks.

    If all checks pass, the version is activated in the same commit. Otherwise the active model is unchanged.
    """
    checks = gates.check_model(model.tables()) if checks is None else checks
    with lineage.gate_record(warehouse, MODEL, model, checks) as record:
        record.notes[_IN_FORCE] = (
            _get_active_version_name(warehouse) if record.notes[FAILED] else model.name
        )
        return record.notes[FAILED]


def release_fit(
    warehouse: Warehouse, fit: ScorecardFit, features: Version | None = None
) -> Version:
    """Run `store_model`, then `gate_model`. Pass `features` to record lineage if the fit used a stored version."""
    model = store_model(warehouse, fit, build_lineage_notes(FEATURES, features))
    gate_model(warehouse, model)
    return model


def has_active_model(warehouse: Warehouse) -> bool:
    """Return whether any model version has passed its quality gate."""
    return _get_active_version_name(warehouse) is not None


def get_active_model(warehouse: Warehouse) -> Version:
    """Return the latest model version that passed its quality gate. Only this version may make loan decisions."""
    if not (name := _get_active_version_name(warehouse)):
        raise NotPublishedError(
            f"No model in {warehouse.location} has passed its checks"
        )
    return warehouse.dataset(MODEL).version(name)


def load_scorecard(warehouse: Warehouse) -> Scorecard:
    """Load the scorecard of the active model."""
    return Scorecard.from_tables(get_active_model(warehouse).tables())


def gate_scores(warehouse: Warehouse, run: "ScoringRun") -> list[str]:
    """Record a run's check results and training default rates by grade, and return the failed checks."""
    summary = {GRADE_SUMMARY_TABLE: gates.train_bad_rate_by_grade(run.scores)}
    with lineage.gate_record(
        warehouse, SCORES, run.output, run.checks(), summary
    ) as record:
        return record.notes[FAILED]


def failed_checks(warehouse: Warehouse) -> list[str]:
    """Return the failed checks for the current features, the latest model and the current scores."""
    datasets = {name: warehouse.dataset(name) for name in (FEATURES, MODEL, SCORES)}
    records = (
        lineage.latest_gate(warehouse, name, dataset.current())
        for name, dataset in datasets.items()
        if dataset.exists()
    )
    return [check for record in records if record for check in record.notes[FAILED]]


def _get_active_version_name(warehouse: Warehouse) -> str | None:
    history = lineage.gate_history(warehouse, MODEL)
    return history.current().notes[_IN_FORCE] if history.exists() else None


@dataclass(frozen=True)
class ScoringRun:
    """Stored scores pinned to the feature and model versions that produced them, even if newer versions exist."""

    features: DataFrame
    model: Version
    scorecard: Scorecard
    output: Version

    @classmethod
    def perform(cls, warehouse: Warehouse) -> "ScoringRun":
        """Score the result of `get_usable_features` with the active model, atomically replacing scores and points."""
        feature_version = lineage.get_usable_features(warehouse)
        model = get_active_model(warehouse)
        features = feature_version.table(FEATURE_TABLE)
        scorecard = Scorecard.from_tables(model.tables())
        tables = {
            SCORE_TABLE: scoring.loan_score(features, scorecard),
            POINTS_TABLE: scoring.compute_metric_points(features, scorecard),
        }
        output = warehouse.dataset(SCORES).publish(
            tables,
            notes=build_lineage_notes(FEATURES, feature_version) | {MODEL: model.name},
        )
        return cls(features, model, scorecard, output)

    @classmethod
    def up_to_date(cls, warehouse: Warehouse) -> "ScoringRun":
        """Return the latest run if it matches `get_usable_features` and the active model; otherwise score again."""
        lineage_notes = {
            FEATURES: lineage.get_usable_features(warehouse).name,
            MODEL: get_active_model(warehouse).name,
        }
        return (
            cls.latest(warehouse)
            if warehouse.dataset(SCORES).current_if(lineage_notes)
            else cls.perform(warehouse)
        )

    @classmethod
    def latest(cls, warehouse: Warehouse) -> "ScoringRun":
        """Load the run that produced the current scores."""
        output = warehouse.dataset(SCORES).current()
        features, model = (
            warehouse.dataset(name).version(output.notes[name])
            for name in (FEATURES, MODEL)
        )
        return cls(
            features.table(FEATURE_TABLE),
            model,
            Scorecard.from_tables(model.tables()),
            output,
        )

    @classmethod
    def reportable(cls, warehouse: Warehouse) -> "ScoringRun":
        """Return the latest run. Both its features and the current features must pass `require_usable_features`."""
        feature_version_name = warehouse.dataset(SCORES).current().notes[FEATURES]
        lineage.get_usable_features(warehouse)
        lineage.require_usable_features(
            warehouse, warehouse.dataset(FEATURES).version(feature_version_name)
        )
        return cls.latest(warehouse)

    def source_layer(self, warehouse: Warehouse) -> Version:
        """Return the source layer this run's features were built from, which may differ from the current one."""
        if SOURCE not in self.output.notes:
            raise NotPublishedError(
                f"The scores in {warehouse.location} were not built from a stored source layer"
            )
        return warehouse.dataset(SOURCE).version(self.output.notes[SOURCE])

    @cached_property
    def scores(self) -> DataFrame:
        """The score table, with one row per loan."""
        return self.output.table(SCORE_TABLE)

    @cached_property
    def points(self) -> DataFrame:
        """The points table, with one row per loan and selected metric."""
        return self.output.table(POINTS_TABLE)

    @cached_property
    def scored(self) -> DataFrame:
        """The scores joined to the features on `loan_id`."""
        score_columns = [
            column for column in self.scores.columns if column != "loan_id"
        ]
        return self.scores.join(self.features.drop(*score_columns), "loan_id")

    def tables(self) -> dict[str, DataFrame]:
        """Return the feature table, the six model tables, the scores and the points, keyed by name."""
        return {
            FEATURE_TABLE: self.features,
            **self.model.tables(),
            **self.output.tables(),
        }

    def checks(self) -> DataFrame:
        """Return the quality check results for this run's scores."""
        return gates.check_scores(
            self.scores, self.points, self.features, self.scorecard
        )
