"""Test that jobs reject features that failed their quality gate, were never validated, or predate the source layer."""

import pytest

from lendgauge.bank.records import parquet_records
from lendgauge.cli import main
from lendgauge.errors import QualityError, StaleOutputError
from lendgauge.functions.literals import create_literal_df
from lendgauge.plans import lineage, reports, stages
from lendgauge.plans.lineage import MODEL, NEEDS_GATE
from lendgauge.plans.publication import Publication
from lendgauge.plans.release import refit
from lendgauge.plans.rescoring import rescore
from lendgauge.plans.stages import ScoringRun
from tests.builders import write_tables

JOBS = [
    refit,
    rescore,
    ScoringRun.perform,
    reports.publish_all,
    lambda warehouse: Publication(warehouse).replace(),
]


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    ledger_df = parquet_records(
        spark, write_tables(tmp_path / "tables", raw_ledger=[{"trans_id": 1}]), "trans"
    )
    return lambda delivery_no: stages.load_records(
        warehouse, {"trans": ledger_df}, delivery_no
    )


@pytest.fixture
def scored(warehouse, book, deliver):
    deliver(7)
    stages.release_fit(
        warehouse, book.fit, stages.store_features(warehouse, book.features)
    )
    return ScoringRun.perform(warehouse)


def verdict(spark, ok: bool | None):
    return create_literal_df(
        spark, [("counts_ok", 0, ok)], "check_name string, observed bigint, ok boolean"
    )


def assert_all_jobs_raise(
    warehouse, error_type: type[Exception], message_pattern: str
) -> None:
    for job in JOBS:
        with pytest.raises(error_type, match=message_pattern):
            job(warehouse)
    assert warehouse.dataset(MODEL).n_versions() == 1


def test_quality_gate_result_applies_only_to_validated_version(
    spark, warehouse, book, scored
):
    stages.gate_features(
        warehouse, lineage.get_usable_features(warehouse), verdict(spark, True)
    )
    new_version = stages.store_features(warehouse, book.features, {NEEDS_GATE: True})
    assert_all_jobs_raise(
        warehouse, QualityError, "version 2 has not been through its gate"
    )

    for ok in (None, False):
        assert stages.gate_features(warehouse, new_version, verdict(spark, ok)) == [
            "counts_ok"
        ]
    assert_all_jobs_raise(
        warehouse, QualityError, "version 2 failed its gate: counts_ok"
    )
    for command in (
        ["refit"],
        ["rescore"],
        ["report"],
        ["challenge"],
        ["rolling-refit", "1998"],
    ):
        assert main([*command, "--warehouse", warehouse.location], spark) == 1

    stages.gate_features(warehouse, new_version, verdict(spark, True))
    assert lineage.get_usable_features(warehouse).name == new_version.name


def test_new_load_is_never_combined_with_stale_outputs(
    warehouse, book, scored, deliver
):
    deliver(8)
    assert_all_jobs_raise(
        warehouse, StaleOutputError, "version 1 predates the source layer"
    )
    assert ScoringRun.latest(warehouse).source_layer(warehouse).number == 1

    stages.store_features(warehouse, book.features)
    with pytest.raises(StaleOutputError):
        reports.publish_all(warehouse)
    assert ScoringRun.up_to_date(warehouse).source_layer(warehouse).number == 2
    assert ScoringRun.reportable(warehouse).model.name == scored.model.name
    assert sorted(lineage.version_history(warehouse).collect()) == [
        ("features", 1, 7, 1, None, None, None, None),
        ("features", 2, 8, 2, None, None, None, None),
        ("model", 1, 7, 1, 1, None, True, []),
        ("scores", 1, 7, 1, 1, 1, None, None),
        ("scores", 2, 8, 2, 2, 1, None, None),
        ("source", 1, 7, None, None, None, None, None),
        ("source", 2, 8, None, None, None, None, None),
    ]
