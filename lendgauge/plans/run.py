"""Run the learned scorecard pipeline end to end: load, features, fit and scoring, with their quality gates.

Each stage persists its output and records its lineage before its gate runs. Later runs reuse any output whose
inputs and settings are unchanged, so an interrupted run can be resumed by rerunning it.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from lendgauge.bank.features import (
    DEFAULT_FEATURE_SETTINGS,
    FeatureSettings,
    loan_features,
)
from lendgauge.bank.tables import read_loaded_tables
from lendgauge.concurrency import run_concurrently
from lendgauge.errors import ExtractError, NoUsableMetricError, QualityError
from lendgauge.functions.literals import create_literal_df
from lendgauge.operators.shaping import union_by_name
from lendgauge.plans import stages
from lendgauge.plans.lineage import (
    FEATURES,
    MODEL,
    NEEDS_GATE,
    SOURCE,
    build_lineage_notes,
)
from lendgauge.plans.stages import ScoringRun
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard import gates
from lendgauge.scorecard.gates import DEFAULT_EXPECTATIONS, FeatureExpectations
from lendgauge.scorecard.model import WEIGHTS
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings
from lendgauge.scorecard.validation import validation_summary

STAGES = ("load", "features", "fit", "score")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Settings for all pipeline stages."""

    features: FeatureSettings = DEFAULT_FEATURE_SETTINGS
    expectations: FeatureExpectations = DEFAULT_EXPECTATIONS
    fit: FitSettings = DEFAULT_FIT_SETTINGS


DEFAULT_RUN = RunSettings()


@dataclass(frozen=True)
class StageResult:
    """A stage's output count (loaded rows, feature rows, selected metrics or scored loans) and any failures."""

    n_rows: int
    failed_checks: Sequence[str] = ()
    error: str | None = None
    validation: Sequence[Row] = ()

    @property
    def problem(self) -> str | None:
        """The failure reason, or None if the stage passed."""
        return (
            f"failed checks: {', '.join(self.failed_checks)}"
            if self.failed_checks
            else self.error
        )


@dataclass(frozen=True)
class RunReport:
    """The results of the stages that ran."""

    results: Mapping[str, StageResult]

    @property
    def validation(self) -> Sequence[Row]:
        """The validation summary; empty if the run did not reach scoring."""
        return self.results["score"].validation if "score" in self.results else ()

    def raise_if_failed(self) -> None:
        """Raise `QualityError` with the stage name and failure reason if any stage failed."""
        for stage, result in self.results.items():
            if result.problem:
                raise QualityError(f"Stopped after stage '{stage}': {result.problem}")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one summary row per stage, including skipped stages."""

        def summarize_stage(result: StageResult | None) -> tuple:
            if result is None:
                return "skipped", None, None, None
            test_gini = next(
                (row.gini for row in result.validation if row.split == "test"), None
            )
            return (
                "failed" if result.problem else "passed",
                result.n_rows,
                len(result.failed_checks),
                test_gini,
            )

        rows = [
            (stage, stage_no, *summarize_stage(self.results.get(stage)))
            for stage_no, stage in enumerate(STAGES, start=1)
        ]
        schema = "stage string, stage_no int, outcome string, n_rows bigint, n_failed int, test_gini double"
        return create_literal_df(spark, rows, schema)


def run_scorecard(
    warehouse: Warehouse,
    extracts_dir: str | None,
    reload: bool = False,
    stop_after: str | None = None,
    settings: RunSettings = DEFAULT_RUN,
) -> RunReport:
    """Run the stages in order until one fails or the `stop_after` stage completes.

    The extracts are loaded only if `reload` is set or the warehouse has no source layer yet.
    """
    if extracts_dir is None and (reload or not warehouse.dataset(SOURCE).exists()):
        raise ExtractError("A folder of extracts is needed to load the source layer")
    results = {}
    for stage, result in zip(
        STAGES, _run_stages(warehouse, extracts_dir, reload, settings), strict=False
    ):
        results[stage] = result
        log.info(
            "Stage %s gave %d rows: %s",
            stage,
            result.n_rows,
            result.problem or "passed",
        )
        if result.problem or stage == stop_after:
            break
    report = RunReport(results)
    for row in report.validation:
        log.info("Validation: %s", row.asDict())
    return report


def _run_stages(
    warehouse: Warehouse, extracts_dir: str, reload: bool, settings: RunSettings
) -> Iterator[StageResult]:
    """Yield stage results lazily, running each stage only when its result is requested."""
    source = warehouse.dataset(SOURCE)
    layer = (
        source.current()
        if source.exists() and not reload
        else stages.load_extracts(warehouse, extracts_dir)
    )
    tables = read_loaded_tables(layer)
    yield StageResult(union_by_name(df.select() for df in tables.values()).count())

    lineage_notes = build_lineage_notes(SOURCE, layer) | {
        "settings": repr(settings.features),
        NEEDS_GATE: True,
    }
    feature_version = warehouse.dataset(FEATURES).current_if(
        lineage_notes
    ) or stages.store_features(
        warehouse, loan_features(tables, settings.features), lineage_notes
    )
    features = feature_version.table(stages.FEATURE_TABLE)
    checks = gates.check_features(
        features, tables["loan"], settings.expectations, settings.features.lookback.days
    )
    yield _build_gated_stage_result(
        lambda: stages.gate_features(warehouse, feature_version, checks), features
    )

    lineage_notes = build_lineage_notes(FEATURES, feature_version) | {
        "settings": repr(settings.fit)
    }
    try:
        model = warehouse.dataset(MODEL).current_if(
            lineage_notes
        ) or stages.store_model(
            warehouse, stages.fit_features(feature_version, settings.fit), lineage_notes
        )
    except NoUsableMetricError as error:
        yield StageResult(0, error=str(error))
        return
    checks = gates.check_model(model.tables(), settings.fit)
    yield _build_gated_stage_result(
        lambda: stages.gate_model(warehouse, model, checks), model.table(WEIGHTS)
    )

    run = ScoringRun.up_to_date(warehouse)
    validate = validation_summary(run.scores).collect
    yield _build_gated_stage_result(
        lambda: stages.gate_scores(warehouse, run), run.scores, validate
    )


def _build_gated_stage_result(
    run_gate: Callable[[], list[str]],
    output: DataFrame,
    validate: Callable[[], list[Row]] = list,
) -> StageResult:
    failed_checks, n_rows, validation = run_concurrently(
        output.sparkSession, run_gate, output.count, validate
    )
    return StageResult(n_rows, failed_checks, validation=sorted(validation))
