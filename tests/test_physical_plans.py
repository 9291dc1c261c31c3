"""Tests for the physical plan properties that let jobs scale to 1000x the data volume."""

import re
from datetime import date

import pytest

from lendgauge.bank.activity import window_totals
from lendgauge.bank.ledger import Ledger
from lendgauge.bank.lookback import lookback_window
from lendgauge.functions.fields import PADDING
from lendgauge.plans import release, stages
from lendgauge.queries.catalogue import QUERIES
from lendgauge.retail.tables import TRANSACTIONS, filter_posted_between
from lendgauge.scorecard.scoring import loan_score
from lendgauge.sources.scratch import materialize
from lendgauge.sources.tables import read_table
from tests.conditions import jobs_started, get_operators_above_scan

FORBIDDEN_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "Exchange SinglePartition",
    "BroadcastExchange",
]
# The borrower prefilter is broadcast regardless of input size because it has at most `prefilter.MAX_WORDS` rows.
FILTER_BROADCAST = re.compile(r"BroadcastExchange .*\n(?=.*(_bits#|bit_or\())")


@pytest.fixture
def plan_of(configure, capsys):
    """Return a helper that captures the physical plan with auto-broadcast disabled to simulate large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out.replace(PADDING, " ")

    return capture_plan


def test_ledger_is_scanned_once_and_shuffled_once(book, plan_of):
    scan, *operators = get_operators_above_scan(
        plan_of(window_totals(book.tables["loan"], book.tables.ledger)),
        "/raw_ledger.parquet",
    )
    assert "received_at" not in scan
    assert sum(op.startswith("Exchange") for op in operators) == 1


@pytest.mark.parametrize("job", [window_totals, lookback_window])
def test_stored_ledger_is_filtered_by_date_and_borrower_before_single_shuffle(
    book, plan_of, job
):
    stored_ledger = Ledger(materialize(book.tables["trans"], "stored_ledger"))
    plan = plan_of(job(book.tables["loan"], stored_ledger))
    scan, *operators = get_operators_above_scan(plan, r"/stored_ledger-\w+]")
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(trans_date,.*LessThan\(trans_date,",
        scan,
    )
    [shuffle_index] = [i for i, op in enumerate(operators) if op.startswith("Exchange")]
    assert any("LeftSemi" in op for op in operators[:shuffle_index])
    assert "ShuffledHashJoin" not in plan


def test_lookback_join_key_includes_period(book, plan_of):
    plan = plan_of(lookback_window(book.tables["loan"], book.tables.ledger))
    assert re.search(r"SortMergeJoin \[account_id#\w+, period#", plan)


def test_model_fit_and_release_stay_within_job_count_limits(
    spark, warehouse, book, data_dir
):
    with jobs_started(spark) as raw_fit_jobs:
        QUERIES["fit_scorecard"](spark, data_dir)
    stages.store_features(warehouse, book.features)
    with jobs_started(spark) as refit_jobs:
        assert not release.refit(warehouse).failed_checks
    assert 0 < len(refit_jobs) < 20 and len(raw_fit_jobs) < 40
    assert stages.load_scorecard(warehouse) == book.fit.scorecard


def test_scoring_does_not_shuffle(book, plan_of):
    assert "Exchange" not in plan_of(loan_score(book.features, book.fit.scorecard))


def test_unused_ledger_columns_are_pruned(spark, data_dir, plan_of):
    scan = get_operators_above_scan(
        plan_of(QUERIES["balance_features"](spark, data_dir)), "/raw_ledger.parquet"
    )[0]
    assert not re.search("partner_account|operation", scan)


def test_posting_date_filter_is_pushed_down(spark, data_dir, plan_of):
    postings_df = filter_posted_between(
        read_table(spark, data_dir, TRANSACTIONS), date(2026, 7, 1), None
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(posted_at", plan_of(postings_df)
    )


@pytest.mark.parametrize(
    "name",
    """
    application_decisions balance_breaks cashflow_features chronological_split declared_income_check demographics
    delinquency_events installment_schedule lookback_window match_product monthly_cashflow payment_behavior
    recent_transactions relationship_features vintage_curves warning_transactions
    """.split(),
)
def test_plan_has_no_forbidden_operators(spark, data_dir, plan_of, name):
    plan = FILTER_BROADCAST.sub("", plan_of(QUERIES[name](spark, data_dir)))
    assert [op for op in FORBIDDEN_OPERATORS if op in plan] == []
