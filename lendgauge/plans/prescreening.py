"""Prescreen accounts for loan eligibility ahead of any application."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from lendgauge.bank.features import build_account_profiles, compute_loan_metrics
from lendgauge.bank.tables import BankTables
from lendgauge.functions.arithmetic import MONEY_TYPE
from lendgauge.functions.columns import aliased_columns
from lendgauge.functions.literals import is_in, literal
from lendgauge.plans.stages import load_scorecard
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard.scoring import with_scores
from lendgauge.scorecard.settings import APPROVED_GRADES

SCANS = "account_scans"


def prescreen_accounts(
    warehouse: Warehouse, tables: BankTables, scan_date: date, payment: Decimal
) -> DataFrame:
    """Score every account with the current model, as if it applied on `scan_date` for a loan with this monthly payment.

    An account is `selected` if its grade would be approved and it has had no loan before that date. Overwrites the
    `scan_date` partition and returns its stored contents.
    """
    accounts_df = tables["account"].select("account_id")
    application_cols = aliased_columns(
        loan_id="account_id",
        loan_date=literal(scan_date),
        monthly_payment=f"cast({literal(payment)} as {MONEY_TYPE})",
        **dict.fromkeys(["amount", "duration_months", "status", "is_bad"], "null"),
    )
    features_df = compute_loan_metrics(
        accounts_df.select("account_id", *application_cols),
        build_account_profiles(tables),
        tables.ledger,
    )
    result_cols = ["months_observed", "dti", "score", "grade"]
    scored_df = with_scores(features_df, load_scorecard(warehouse)).select(
        "account_id", *result_cols
    )
    borrowers_df = (
        tables["loan"]
        .filter(f"loan_date < {literal(scan_date)}")
        .selectExpr("account_id", "true as borrowed")
    )

    scans_table = warehouse.partitioned_table(SCANS, "scan_date")
    scans_table.replace(
        scan_date.isoformat(),
        accounts_df.join(scored_df, "account_id", "left")
        .join(borrowers_df.distinct(), "account_id", "left")
        .selectExpr(
            f"{literal(scan_date)} as scan_date",
            "account_id",
            "nvl2(grade, 'scored', 'no_features') as outcome",
            *result_cols,
            "borrowed is not null as has_loan",
            f"{is_in('grade', APPROVED_GRADES)} <=> true and borrowed is null as selected",
        ),
    )
    return (
        scans_table.read().filter(f"scan_date = {literal(scan_date)}").drop("scan_date")
    )
