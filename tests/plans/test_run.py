import shutil
from fractions import Fraction

import pytest

from lendgauge.errors import ExtractError, QualityError
from lendgauge.plans import stages
from lendgauge.plans.lineage import FEATURES, MODEL, SCORES, SOURCE
from lendgauge.plans.run import RunSettings, run_scorecard
from lendgauge.plans.stages import ScoringRun
from lendgauge.queries.sql import statement
from lendgauge.scorecard.gates import FeatureExpectations
from lendgauge.scorecard.settings import FitSettings
from tests.compare import assert_matches_sql


def count_versions(warehouse):
    return [
        warehouse.dataset(name).n_versions()
        for name in (SOURCE, FEATURES, MODEL, SCORES)
    ]


def outcomes(spark, report):
    return [row.outcome for row in report.table(spark).orderBy("stage_no").collect()]


def test_resumed_run_does_not_recompute_completed_stages(
    spark, warehouse, extracts_dir, data_dir
):
    partial_report = run_scorecard(warehouse, extracts_dir, stop_after="features")
    assert outcomes(spark, partial_report) == ["passed", "passed", "skipped", "skipped"]
    assert count_versions(warehouse) == [1, 1, 0, 0]

    final_report = run_scorecard(warehouse, "the extracts are not needed again")
    assert count_versions(warehouse) == [1, 1, 1, 1]
    assert [row.split for row in final_report.validation] == ["test", "train"]
    assert_matches_sql(
        ScoringRun.latest(warehouse).scores, statement("loan_score"), data_dir
    )

    assert run_scorecard(warehouse, extracts_dir) == final_report
    assert count_versions(warehouse) == [1, 1, 1, 1]

    run_scorecard(warehouse, extracts_dir, reload=True, stop_after="features")
    assert count_versions(warehouse) == [2, 2, 1, 1]


def test_failed_stage_stops_run_and_reports_cause(spark, warehouse, extracts_dir):
    report = run_scorecard(
        warehouse,
        extracts_dir,
        settings=RunSettings(expectations=FeatureExpectations(n_bad=1)),
    )
    assert outcomes(spark, report) == ["passed", "failed", "skipped", "skipped"]
    with pytest.raises(QualityError, match="features.*counts_ok"):
        report.raise_if_failed()

    report = run_scorecard(
        warehouse,
        extracts_dir,
        settings=RunSettings(fit=FitSettings(min_strength=Fraction(1))),
    )
    assert outcomes(spark, report) == ["passed", "passed", "failed", "skipped"]
    assert count_versions(warehouse) == [1, 1, 0, 0]


def test_failed_load_preserves_previous_source_version(
    warehouse, extracts_dir, tmp_path
):
    layer = stages.load_extracts(warehouse, extracts_dir)
    malformed_dir = shutil.copytree(extracts_dir, tmp_path / "broken")
    (malformed_dir / "loan.asc").write_text("loan_id;account_id\n1;1\n")
    with pytest.raises(ExtractError, match="loan.asc"):
        stages.load_extracts(warehouse, str(malformed_dir))
    assert warehouse.dataset(SOURCE).current().name == layer.name
