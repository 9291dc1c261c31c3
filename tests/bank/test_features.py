"""Loan feature tests. Each case is one account with one loan, granted on 1 July 1997 unless stated otherwise."""

from datetime import date

import pytest

from lendgauge.bank import features
from lendgauge.bank.activity import Lookback
from lendgauge.bank.tables import read_typed_tables
from tests.builders import collect_by_key, with_ids, write_tables


def make_month_end_rows(*balances):
    return [
        {"trans_date": f"97{month:02d}28", "balance": str(value)}
        for month, value in enumerate(balances, start=1)
    ]


def make_transfer(bank, partner, day="970601"):
    return {
        "operation": "PREVOD Z UCTU",
        "bank": bank,
        "partner_account": partner,
        "trans_date": day,
    }


def make_card_rows(issued):
    return [{"card_id": 1, "card_type": "gold", "issued": issued}]


CASES = {
    "steady": {
        "ledger": make_month_end_rows(19_000, 20_000, 21_000, 20_000, 19_000, 21_000)
    },
    "rising": {"ledger": make_month_end_rows(*range(20_000, 26_000, 1000))},
    "overdrawn": {"ledger": make_month_end_rows(-300, -100, 0)},
    "one month": {},
    "window edges": {
        "ledger": [
            {"trans_date": day} for day in ("960630", "960701", "970630", "970701")
        ]
    },
    "empty window": {"ledger": [{"trans_date": "970701"}]},
    "same day": {
        "ledger": [
            {"trans_id": 9002, "balance": "0"},
            {"trans_id": 9001, "balance": "5"},
        ]
    },
    "budget": {
        "ledger": [{"amount": "180000"}, {"trans_type": "VYDAJ", "amount": "171000"}]
    },
    "no income": {"ledger": [{"trans_type": "VYBER", "k_symbol": "SANKC. UROK"}]},
    "senders": {
        "ledger": [
            make_transfer("A", "1"),
            make_transfer("A", "1"),
            make_transfer(None, "1"),
            make_transfer("B", "0"),
        ]
    },
    "opened on the day": {"account": {"open_date": "970701"}},
    "card before": {"holders": [{"cards": make_card_rows("970630")}]},
    "cards too late": {
        "holders": [
            {"cards": make_card_rows("970701")},
            {"disp_type": "DISPONENT", "cards": make_card_rows("950101")},
        ]
    },
    "leap birthday": {
        "holders": [{"birth_number": "720229"}],
        "loan": {"loan_date": "980228"},
    },
    "other district": {"holders": [{"district_id": 2}]},
    "no owner": {"holders": [{"disp_type": "DISPONENT"}]},
}


@pytest.fixture(scope="module")
def measured(spark, tmp_path_factory):
    cases = list(enumerate(CASES.values()))
    holders = [
        {"account_id": case_id, **row}
        for case_id, case in cases
        for row in case.get("holders", [{}])
    ]
    ledger = [
        {"account_id": case_id, **row}
        for case_id, case in cases
        for row in case.get("ledger", [{}])
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("cases"),
        raw_districts=[{}, {"a1": 2, "a12": "7.25", "a13": "?"}],
        raw_accounts=[
            {"account_id": case_id, **case.get("account", {})}
            for case_id, case in cases
        ],
        raw_loans=[
            {"loan_id": case_id, "account_id": case_id, **case.get("loan", {})}
            for case_id, case in cases
        ],
        raw_holders=with_ids("client_id", with_ids("disp_id", holders)),
        raw_ledger=with_ids("trans_id", ledger),
    )
    features_by_loan = collect_by_key(
        features.loan_features(read_typed_tables(spark, input_dir)), "loan_id"
    )
    return {name: features_by_loan.get(case_id) for case_id, name in enumerate(CASES)}


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("steady", {"balance_volatility": 0.0447, "min_balance": 19_000}),
        ("rising", {"balance_trend": 0.0444}),
        (
            "overdrawn",
            {
                "balance_volatility": None,
                "balance_trend": 1.125,
                "negative_balance_events": 2,
            },
        ),
        (
            "one month",
            {"balance_volatility": 0, "balance_trend": 0, "joint_account": 0},
        ),
        (
            "window edges",
            {
                "first_trans_date": date(1996, 7, 1),
                "last_trans_date": date(1997, 6, 30),
            },
        ),
        ("same day", {"balance_trend": None}),
        (
            "budget",
            {
                "spend_to_income": 0.95,
                "dti": 0.1332,
                "months_observed": 11.99,
                "monthly_inflow": 15_011.51,
            },
        ),
        (
            "no income",
            {
                "monthly_inflow": 0,
                "dti": None,
                "spend_to_income": None,
                "penalty_events": 1,
            },
        ),
        ("senders", {"income_sources": 2}),
        (
            "opened on the day",
            {
                "months_observed": 0,
                "history_months": 0,
                "monthly_inflow": None,
                "dti": None,
            },
        ),
        ("card before", {"has_card": 1}),
        ("cards too late", {"has_card": 0, "joint_account": 1}),
        ("leap birthday", {"age_at_loan": 25}),
        ("other district", {"district_unemployment": 7.25}),
    ],
)
def test_features_match_expected_values(measured, case, expected):
    assert {name: measured[case][name] for name in expected} == expected


def test_excludes_loans_with_empty_window_or_no_owner(measured):
    assert [name for name, row in measured.items() if row is None] == [
        "empty window",
        "no owner",
    ]


@pytest.mark.parametrize(
    "loans_per_piece", [50, 2], ids=["ordinary account", "busy account"]
)
def test_counts_distinct_senders_per_loan_window(
    spark, tmp_path, monkeypatch, loans_per_piece
):
    monkeypatch.setattr("lendgauge.bank.borrowers.LOANS_PER_PIECE", loans_per_piece)
    transfers = [
        make_transfer("A", "1", day) for day in ("970101", "970111", "970125")
    ] + [make_transfer("A", "2", "970105")]
    expected_counts = {
        "970102": 1,
        "970106": 2,
        "970115": 2,
        "970116": 1,
        "970121": 1,
        "970122": 0,
        "970126": 1,
    }
    input_dir = write_tables(
        tmp_path,
        raw_ledger=with_ids("trans_id", [*transfers, {"trans_date": "970120"}]),
        raw_loans=[{"loan_id": int(day), "loan_date": day} for day in expected_counts],
    )
    rows = features.build_cashflow_features(
        read_typed_tables(spark, input_dir), Lookback(days=10)
    ).collect()
    assert {str(row.loan_id): row.income_sources for row in rows} == expected_counts


def test_chronological_split_is_exact_and_breaks_ties_by_loan_id(spark, tmp_path):
    tables = read_typed_tables(
        spark, write_tables(tmp_path, raw_loans=with_ids("loan_id", [{}] * 90))
    )
    train_df = features.split_chronologically(tables).filter("split = 'train'")
    assert sorted(row.loan_id for row in train_df.collect()) == list(range(1, 64))
