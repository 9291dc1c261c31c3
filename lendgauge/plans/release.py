"""Refit and release a warehouse's model. A refit reads only stored features and is activated only if it passes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendgauge.concurrency import run_concurrently
from lendgauge.functions.literals import create_literal_df
from lendgauge.plans import stages
from lendgauge.plans.lineage import (
    FEATURES,
    MODEL,
    build_lineage_notes,
    get_usable_features,
)
from lendgauge.plans.rescoring import rescore
from lendgauge.plans.stages import ScoringRun
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard import gates
from lendgauge.scorecard.model import EVIDENCE
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings
from lendgauge.scorecard.validation import validation_summary
from lendgauge.sources.store import Version


@dataclass(frozen=True)
class RefitResult:
    """A stored model version, its number of selected metrics, and any failed checks blocking its release."""

    version: Version
    n_kept: int
    failed_checks: Sequence[str]


def refit(
    warehouse: Warehouse,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
    gate: FitSettings = DEFAULT_FIT_SETTINGS,
) -> RefitResult:
    """Fit and store a new model version, validate it against the `gate` thresholds, and activate it if it passes.

    Failed model checks are returned rather than raised. If no metric is selected, only the evidence table is stored.
    Features that failed their quality gate or predate the source layer are rejected before fitting.
    """
    features = get_usable_features(warehouse)
    fit = stages.fit_features(features, settings)
    lineage_notes = build_lineage_notes(FEATURES, features)
    if fit.metrics:
        version = stages.store_model(warehouse, fit, lineage_notes)
        checks = gates.check_model(version.tables(), gate)
    else:
        version = warehouse.dataset(MODEL).publish(
            {EVIDENCE: fit.evidence()}, lineage_notes
        )
        schema = "check_name string, observed double, ok boolean"
        checks = create_literal_df(warehouse.spark, [("metrics_ok", 0, False)], schema)
    return RefitResult(
        version, len(fit.metrics), stages.gate_model(warehouse, version, checks)
    )


def refit_and_release(
    warehouse: Warehouse, candidates: Sequence[FitSettings]
) -> DataFrame:
    """Refit each candidate, then score and rescore with the active model. Return one summary row per refit."""

    def refit_and_summarize(settings: FitSettings) -> dict:
        result = refit(warehouse, settings)
        row = {
            "version_no": result.version.number,
            "n_kept": result.n_kept,
            "passed": not result.failed_checks,
        }
        return (
            row | _summarize_decisions(warehouse)
            if stages.has_active_model(warehouse)
            else row
        )

    schema = """
        version_no int, n_kept int, passed boolean, version_in_force int, n_approved bigint, test_gini double,
        n_decision_changed bigint"""
    return create_literal_df(
        warehouse.spark, map(refit_and_summarize, candidates), schema
    )


def _summarize_decisions(warehouse: Warehouse) -> dict:
    run = ScoringRun.up_to_date(warehouse)
    n_approved, validation, n_changed = run_concurrently(
        warehouse.spark,
        run.scores.filter("approved").count,
        validation_summary(run.scores).collect,
        lambda: rescore(warehouse).filter("decision_changed").count(),
    )
    return {
        "version_in_force": run.model.number,
        "n_approved": n_approved,
        "test_gini": next(
            (row.gini for row in validation if row.split == "test"), None
        ),
        "n_decision_changed": n_changed,
    }
