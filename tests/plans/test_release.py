"""Test refitting, releasing, rescoring and prescreening against a persisted warehouse."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from lendgauge.cli import main
from lendgauge.errors import NotPublishedError
from lendgauge.functions.literals import create_literal_df
from lendgauge.plans import stages
from lendgauge.plans.lineage import MODEL
from lendgauge.plans.prescreening import SCANS, prescreen_accounts
from lendgauge.plans.release import refit, refit_and_release
from lendgauge.plans.stages import ScoringRun
from lendgauge.queries.scoring import SCAN_DATE, SCAN_PAYMENT
from lendgauge.queries.sql import statement
from lendgauge.scorecard.scoring import with_scores
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings
from lendgauge.streaming.loans import LoanDecisions
from lendgauge.streaming.runtime import read_inbox
from tests.builders import collect_by_key
from tests.compare import assert_same_rows, connect

LAX = FitSettings(min_strength=Fraction("0.01"))
IMPOSSIBLE = FitSettings(min_strength=Fraction(1))


def test_only_validated_model_versions_are_used_for_scoring(warehouse, book, data_dir):
    stages.load_tables(warehouse, data_dir)
    stages.store_features(warehouse, book.features)
    empty_result, default_result, lax_result = refit_and_release(
        warehouse, [IMPOSSIBLE, DEFAULT_FIT_SETTINGS, LAX]
    ).collect()

    n_approved = len(
        connect(data_dir).sql(statement("loan_score")).filter("approved").fetchall()
    )
    gini_by_split = dict(
        connect(data_dir)
        .sql(statement("validation_summary"))
        .select("split, gini")
        .fetchall()
    )
    assert empty_result == (1, 0, False, None, None, None, None)
    assert default_result[:6] == (
        2,
        len(book.fit.metrics),
        True,
        2,
        n_approved,
        gini_by_split["test"],
    )
    assert lax_result.n_kept > default_result.n_kept and lax_result[2:] == (
        False,
        *default_result[3:],
    )
    assert (
        warehouse.dataset(MODEL).n_versions()
        == warehouse.dataset(f"checks/{MODEL}").n_versions()
        == 3
    )
    assert stages.load_scorecard(warehouse) == book.fit.scorecard


def test_scoring_raises_until_a_model_passes_validation(
    spark, warehouse, book, tmp_path
):
    stages.store_features(warehouse, book.features)
    assert refit(warehouse, LAX).failed_checks == ["strength_ok"]
    with pytest.raises(NotPublishedError, match="passed"):
        ScoringRun.perform(warehouse)
    with pytest.raises(NotPublishedError, match="passed"):
        LoanDecisions(warehouse).start(read_inbox(spark, str(tmp_path), "raw_loans"))

    assert (
        main(
            ["refit", "--warehouse", warehouse.location, "--min-strength", "0.2"], spark
        )
        == 0
    )
    assert ScoringRun.latest(warehouse).model.number == 2


def test_prescreening_matches_loan_scoring_as_of_scan_date(
    spark, warehouse, book, data_dir
):
    duckdb_conn = connect(data_dir)
    requests = duckdb_conn.sql(
        statement("loan_features", ingest_loans=statement("prescreen_requests"))
    ).fetchall()
    features_df = create_literal_df(
        spark, requests, book.features.schema.toDDL().replace("NOT NULL", "")
    )
    scores_by_account = collect_by_key(
        with_scores(features_df, book.fit.scorecard), "account_id"
    )
    borrowers = {
        loan.account_id
        for loan in book.tables["loan"].collect()
        if loan.loan_date < SCAN_DATE
    }

    def build_expected_row(account_id: int) -> tuple:
        if not (row := scores_by_account.get(account_id)):
            return (
                account_id,
                "no_features",
                None,
                None,
                None,
                None,
                account_id in borrowers,
                False,
            )
        score_fields = row.months_observed, row.dti, row.score, row.grade
        return (
            account_id,
            "scored",
            *score_fields,
            account_id in borrowers,
            row.approved and account_id not in borrowers,
        )

    stages.release_fit(warehouse, book.fit)
    for scan_date in (date(1997, 1, 1), SCAN_DATE):
        prescreen_accounts(warehouse, book.tables, scan_date, Decimal(5))
    scan_rows = prescreen_accounts(
        warehouse, book.tables, SCAN_DATE, SCAN_PAYMENT
    ).collect()
    assert_same_rows(
        scan_rows,
        [
            build_expected_row(account.account_id)
            for account in book.tables["account"].collect()
        ],
    )
    assert any(row.selected for row in scan_rows)
    assert warehouse.partitioned_table(SCANS, "scan_date").read().count() == 2 * len(
        scan_rows
    )
