"""Hand-calculated tests for edge cases and tie-breaking rules in the audits and reports. All data is synthetic."""

from datetime import date
from decimal import Decimal
from math import log, sqrt

import pytest

from lendgauge.functions.literals import create_literal_df
from lendgauge.queries.catalogue import QUERIES
from lendgauge.queries.retail import AS_OF
from lendgauge.retail import lending
from lendgauge.retail.tables import PRODUCTS, retail_tables
from lendgauge.scorecard.monitoring import (
    EMPTY_BAND_PSEUDOCOUNT,
    compute_population_stability,
)
from lendgauge.scorecard.portfolio import compute_cutoff_tradeoff
from lendgauge.scorecard.settings import Candidate, FitSettings
from tests.builders import with_ids, write_tables
from tests.compare import assert_same_rows


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def make_transaction(trans_date, amount, balance, trans_type="PRIJEM", **overrides):
    return {
        "trans_date": trans_date,
        "amount": str(amount),
        "balance": str(balance),
        "trans_type": trans_type,
        **overrides,
    }


def make_loan(disbursement_date, principal=100, **overrides):
    return {
        "disbursement_date": disbursement_date,
        "principal_amount": Decimal(principal),
        **overrides,
    }


def make_installment(application_id, due_date, status="missed", paid=0):
    return {
        "application_id": application_id,
        "due_date": due_date,
        "status": status,
        "amount_paid": Decimal(paid),
    }


def test_balance_discrepancy_is_reported_only_for_day_with_missing_transaction(answer):
    transactions = [
        make_transaction("970101", 10, 500),
        make_transaction("970102", 100, 600),
        make_transaction("970102", 50, 550, "VYDAJ"),
        make_transaction("970105", 20, 600),
        make_transaction("970106", 600, 0, "VYDAJ"),
    ]
    actual = answer("balance_breaks", raw_ledger=with_ids("trans_id", transactions))
    assert actual == [(1, date(1997, 1, 5), date(1997, 1, 2), 550, 20, 600, 30)]


def test_balance_is_forward_filled_over_inactive_days_and_months(answer):
    rows = [
        make_transaction("970130", 0, 99),
        make_transaction("970130", 0, 10),
        make_transaction("970131", 0, -20),
        make_transaction("970302", 0, 40),
    ]
    january, february, march = sorted(
        answer("average_daily_balance", raw_ledger=with_ids("trans_id", rows))
    )
    assert_same_rows([january], [(1, date(1997, 1, 1), 2, -5.0, 1, -5.0, sqrt(450))])
    assert february[2:6] == (28, -20, 28, -19)
    assert march[2:6] == (31, 1180 / 31, 1, 10)


def test_recent_transactions_exclude_week_before_loan_and_break_ties_by_id(answer):
    days = [
        "970624",
        "970623",
        "970623",
        "940101",
        "970101",
        "970102",
        "970103",
        "940101",
    ]
    actual = answer(
        "recent_transactions",
        raw_ledger=with_ids("trans_id", ({"trans_date": day} for day in days)),
    )
    assert sorted(row[1:3] for row in actual) == [
        (1, 3),
        (2, 2),
        (3, 7),
        (4, 6),
        (5, 5),
        (6, 8),
    ]


def test_vintage_curve_counts_30_days_past_due_and_ends_at_newest_loan_age(answer):
    loans = [
        make_loan(date(2026, 4, 1)),
        make_loan(date(2026, 4, 1)),
        make_loan(date(2026, 6, 30)),
        make_loan(date(2026, 9, 30)),
    ]
    installments = [
        make_installment(1, date(2026, 5, 1)),
        make_installment(2, date(2026, 5, 2)),
        make_installment(3, date(2026, 7, 30), "late"),
    ]
    actual = answer(
        "vintage_curves",
        loan_applications=with_ids("application_id", loans),
        loan_payments=installments,
    )
    assert sorted(actual) == [
        (date(2026, 4, 1), period, 3, period - 1, (period - 1) / 3)
        for period in (1, 2, 3)
    ]


def test_approval_cutoff_is_inclusive(spark):
    loans = [
        ("train", *loan)
        for loan in [
            (70.0, False, 10),
            (69.99, True, 20),
            (69.0, False, 30),
            (5.0, True, 40),
        ]
    ]
    scored_df = create_literal_df(
        spark, loans, "split string, score double, is_bad boolean, amount decimal(12,2)"
    )
    assert sorted(compute_cutoff_tradeoff(scored_df).collect()) == [
        ("train", 5, 4, 1.0, 0.5, 0.0, 0.0, 100, 60),
        ("train", 69, 3, 0.75, 1 / 3, 0.5, 0.0, 60, 20),
        ("train", 70, 1, 0.25, 0.0, 1.0, 0.5, 10, 0),
    ]


def test_psi_is_zero_for_stable_metric_and_high_for_drifted_metric(spark):
    loans = [
        (n, "train" if n < 8 else "test", False, n % 4, n % 4 if n < 8 else 9)
        for n in range(16)
    ]
    features_df = create_literal_df(
        spark, loans, "loan_id int, split string, is_bad boolean, steady int, moved int"
    )
    settings = FitSettings(
        candidates=(Candidate("steady", "a"), Candidate("moved", "a"))
    )
    drifted, stable = sorted(
        compute_population_stability(features_df, settings).collect()
    )
    test_shares = [
        (count + EMPTY_BAND_PSEUDOCOUNT) / (8 + 4 * EMPTY_BAND_PSEUDOCOUNT)
        for count in (0, 0, 0, 8)
    ]
    assert drifted.psi == pytest.approx(
        sum((share - 0.25) * log(4 * share) for share in test_shares)
    )
    assert drifted.verdict != "stable" and stable == ("steady", 8, 8, 0.0, "stable")


def test_duplicate_postings_match_on_all_fields_except_id(answer):
    rent = {
        "account_id": 1,
        "transaction_date": AS_OF,
        "amount": Decimal(-50),
        "category": "rent",
    }
    rows = [
        rent | {"category": "Rent"},
        rent,
        rent,
        rent,
        rent | {"account_id": 2},
        rent | {"amount": Decimal(50)},
    ]
    actual = answer(
        "double_postings", retail_transactions=with_ids("transaction_id", rows)
    )
    assert actual == [(1, AS_OF, -50, "rent", 2, 3, -100)]


def test_match_product_selects_nearest_term_then_lowest_product_id(spark, tmp_path):
    product_rows = [
        {"tenor_months": n, "min_amount": Decimal(10), "max_amount": Decimal(20)}
        for n in (24, 12, 12, 36)
    ]
    products_df = retail_tables(
        spark,
        write_tables(tmp_path, loan_products=with_ids("product_id", product_rows)),
    )[PRODUCTS]
    request_rows = [(1, 18, 10), (2, 30, 9), (3, 12, 21), (4, 1, 20), (5, 99, 15)]
    requests_df = create_literal_df(
        spark, request_rows, "line_id bigint, duration_months int, amount int"
    )
    assert sorted(lending.match_product(requests_df, products_df).collect()) == [
        (1, 1, 6, 10, False),
        (2, 1, 6, 10, True),
        (3, 2, 0, 20, True),
        (4, 2, 11, 20, False),
        (5, 4, 63, 15, False),
    ]


def test_category_spelling_maps_to_closest_common_label_and_breaks_ties_by_frequency(
    answer,
):
    labels = ["rent"] * 150 + ["tent"] * 60 + [" RENT ", "bent", "tentss", "tentsss"]
    rows = with_ids(
        "transaction_id",
        ({"category": label, "amount": Decimal(1)} for label in labels),
    )
    matches = {
        row.category: row[-2:]
        for row in answer("category_spellings", retail_transactions=rows)
    }
    assert [matches[label] for label in labels[-4:]] == [
        ("rent", 0),
        ("rent", 1),
        ("tent", 2),
        (None, None),
    ]


def test_snapshot_gap_counts_one_missed_run_at_8_days_and_two_at_15(answer):
    days = [*(date(2026, 1, day) for day in (16, 1, 8, 8, 30)), date(2026, 2, 14)]
    account = {
        "account_id": 1,
        "snapshots": [{"snapshot_date": day} for day in [*days, None]],
    }
    gaps = sorted(answer("snapshot_gaps", retail_accounts=[account]))
    assert [(gap.gap_days, gap.n_missed) for gap in gaps] == [(8, 1), (14, 1), (15, 2)]


def test_collateral_covers_only_its_own_loan(spark, tmp_path):
    def make_secured_loan(customer_id, collateral_value):
        return make_loan(
            date(2026, 1, 1),
            customer_id=customer_id,
            product_id=1,
            collateral=[{"estimated_value": collateral_value}],
        )

    loans = with_ids(
        "application_id",
        [
            make_secured_loan(1, Decimal(500)),
            make_secured_loan(1, Decimal(25)),
            make_secured_loan(2, None),
        ],
    )
    installments = [
        make_installment(1, date(2026, 9, 4)),
        make_installment(2, date(2026, 9, 3), paid=40),
    ]
    tables = retail_tables(
        spark,
        write_tables(tmp_path, loan_applications=loans, loan_payments=installments),
    )
    scores_df = create_literal_df(
        spark, [(1, "B")], "customer_id bigint, risk_grade string"
    )
    actual = (
        lending.exposure_by_grade(scores_df, tables, AS_OF)
        .orderBy("risk_grade")
        .collect()
    )
    assert actual == [(None, 1, 1, 1, 100, 0, 100), ("B", 1, 2, 1, 160, 60, 35)]


def test_decision_uses_latest_score_as_of_application_date(answer):
    march, april = date(2026, 3, 1), date(2026, 4, 1)
    scores = [
        {"score_value": value, "score_date": day}
        for value, day in [(599, march), (600, march), (599, april)]
    ]
    customer = {
        "customer_id": 1,
        "prior_scores": with_ids(
            "score_id", (row | {"risk_grade": "C"} for row in scores)
        ),
    }
    applications = [
        (date(2026, 2, 28), "approved"),
        (march, "rejected"),
        (april, "rejected"),
        (april, "pending"),
    ]
    rows = with_ids(
        "application_id",
        (
            {"customer_id": 1, "application_date": d, "status": s}
            for d, s in applications
        ),
    )
    assert sorted(
        answer(
            "application_decisions", retail_customers=[customer], loan_applications=rows
        )
    ) == [
        (1, 1, None, None, "pending", False),
        (2, 1, march, 600, "approved", True),
        (3, 1, april, 599, "rejected", False),
        (4, 1, april, 599, "rejected", False),
    ]


def test_null_entry_fails_all_not_null_rules_and_ids_must_be_unique_across_customers(
    answer,
):
    income = {
        "income_id": 1,
        "income_type": "Salary",
        "monthly_income": Decimal(1),
        "effective_date": AS_OF,
    }
    customers = with_ids(
        "customer_id", [{"incomes": [income, None]}, {"incomes": [income]}, {}]
    )
    actual = answer("check_retail_entries", retail_customers=customers)
    violations = {
        (row.rule_kind, row.target): (row.n_entries, row.n_violations)
        for row in actual
        if not row.ok
    }
    assert len(actual) == 17
    assert violations == {
        ("domain", "incomes.income_type"): (3, 2),
        ("unique", "incomes.income_id"): (3, 1),
        **{("not_null", f"incomes.{field}"): (3, 1) for field in income},
    }
