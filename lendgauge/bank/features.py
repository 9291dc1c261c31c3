"""Point-in-time features, built from the data available for each borrower as of the loan date.

Every metric is rounded from exact integer sums. Model fitting ranks the rounded values, so rounding that depended
on row order would change ties and bin edges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from lendgauge.bank.activity import DEFAULT_LOOKBACK, Lookback, window_totals
from lendgauge.bank.ingest import with_cards
from lendgauge.bank.layouts import OWNER
from lendgauge.bank.ledger import WINDOW_KEY, Ledger
from lendgauge.bank.tables import BankTables
from lendgauge.concurrency import run_concurrently
from lendgauge.functions.arithmetic import positive_or_null, rounded_ratio
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.dates import completed_years
from lendgauge.functions.literals import literal
from lendgauge.operators.ranking import with_positions
from lendgauge.operators.skew import salted_join
from lendgauge.sources.scratch import materialize

# An average month is 30.44 days.
DAYS_IN_100_MONTHS = 3044

FEATURE_COLUMNS = """
    loan_id account_id loan_date is_bad status split first_trans_date last_trans_date months_observed
    history_months penalty_events negative_balance_events monthly_inflow income_sources dti min_balance
    balance_volatility balance_trend spend_to_income has_card joint_account age_at_loan district_unemployment
    amount duration_months monthly_payment
""".split()
CASHFLOW_COLUMNS = """
    loan_id first_trans_date last_trans_date months_observed penalty_events negative_balance_events
    monthly_inflow income_sources dti spend_to_income
""".split()

_HAS_OWNER = "client_id is not null"


@dataclass(frozen=True)
class FeatureSettings:
    """The lookback window and the fraction of loans, earliest first, used for training."""

    lookback: Lookback = DEFAULT_LOOKBACK
    train_share: Fraction = Fraction(7, 10)


DEFAULT_FEATURE_SETTINGS = FeatureSettings()


def loan_features(
    tables: BankTables, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS
) -> DataFrame:
    """Build the feature table: label, split, terms and all candidate metrics for each eligible loan.

    The split is computed over all loans with a known account, concurrently with the ledger aggregation. Loans without
    ledger rows in their window or without a valid owner are dropped afterwards. The result only joins those two
    precomputed inputs, so reading it never rescans the ledger.
    """
    loans = tables["loan"]
    totals, borrowers = run_concurrently(
        loans.sparkSession,
        lambda: materialize(
            window_totals(loans, tables.ledger, settings.lookback), "window-totals"
        ),
        lambda: _with_split(
            _join_accounts(loans, build_account_profiles(tables)), settings.train_share
        ),
    )
    return _with_metrics(borrowers, totals, settings.lookback, FEATURE_COLUMNS)


def compute_loan_metrics(
    loans: DataFrame,
    accounts: DataFrame,
    ledger: Ledger,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Compute features for any typed `loans`, without a train/test split. Each loan is computed independently.

    `accounts` is the output of `build_account_profiles`, which can be reused across batches of loans.
    """
    columns = [name for name in FEATURE_COLUMNS if name != "split"]
    return _with_metrics(
        _join_accounts(loans, accounts),
        window_totals(loans, ledger, lookback),
        lookback,
        columns,
    )


def split_chronologically(
    tables: BankTables, train_share: Fraction = DEFAULT_FEATURE_SETTINGS.train_share
) -> DataFrame:
    """Rank the loans with a known account by date and assign each to the train or test split."""
    loans = _join_accounts(tables["loan"], _get_open_dates(tables))
    return _with_split(loans.select("loan_id", "loan_date"), train_share)


def build_cashflow_features(
    tables: BankTables, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute penalties, overdrafts, income, debt-to-income and spending over each loan's window."""
    totals = window_totals(tables["loan"], tables.ledger, lookback).join(
        _get_open_dates(tables), "account_id"
    )
    loans = salted_join(tables["loan"], totals, WINDOW_KEY, "loan_id")
    return loans.withColumns(column_mapping(**_cashflow_metric_exprs(lookback))).select(
        CASHFLOW_COLUMNS
    )


def balance_features(
    tables: BankTables, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute the minimum, volatility and trend of the balance over each loan's window."""
    totals = window_totals(tables["loan"], tables.ledger, lookback, count_senders=False)
    loans = salted_join(tables["loan"], totals, WINDOW_KEY, "loan_id")
    return loans.select(
        "loan_id",
        "min_balance",
        "n_months",
        *aliased_columns(**_balance_metric_exprs()),
    )


def build_relationship_features(tables: BankTables) -> DataFrame:
    """Compute account age, card and joint-account flags, owner age and district unemployment as of each loan date."""
    loans = _join_accounts(tables["loan"], build_account_profiles(tables)).filter(
        _HAS_OWNER
    )
    return loans.select("loan_id", *aliased_columns(**_relationship_metric_exprs()))


def build_account_profiles(tables: BankTables) -> DataFrame:
    """Return each account's open date with the `get_account_owners` columns, which are null without a valid owner."""
    return _get_open_dates(tables).join(
        get_account_owners(tables), "account_id", "left"
    )


def get_account_owners(tables: BankTables) -> DataFrame:
    """Return one row per account whose owner (lowest `disp_id` if several) is a known client in a known district."""
    owner_disp_id = f"if(disp_type = {literal(OWNER)}, disp_id, null)"
    account_aggs = aliased_columns(
        n_dispositions="count(*)",
        client_id=f"min_by(client_id, {owner_disp_id})",
        first_card_date=f"min_by(first_card_date, {owner_disp_id})",
    )
    owners = (
        with_cards(tables["disposition"], tables["card"])
        .groupBy("account_id")
        .agg(*account_aggs)
    )
    unemployment_rates = tables["district"].selectExpr(
        "district_id", "coalesce(unemployment_96, unemployment_95) as unemployment"
    )
    clients = salted_join(
        tables["client"], unemployment_rates, ["district_id"], "client_id"
    )
    return salted_join(
        owners.filter(_HAS_OWNER),
        clients,
        ["client_id"],
        "account_id",
        keys_from=tables["disposition"],
    )


def _get_open_dates(tables: BankTables) -> DataFrame:
    return tables["account"].select("account_id", "open_date")


def _join_accounts(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    return salted_join(loans, accounts, ["account_id"], "loan_id")


def _with_split(loans: DataFrame, train_share: Fraction) -> DataFrame:
    is_train = (
        f"position * {train_share.denominator} <= n_positions * {train_share.numerator}"
    )
    return with_positions(loans, ["loan_date", "loan_id"]).selectExpr(
        *loans.columns,
        "position as loan_rank",
        f"if({is_train}, 'train', 'test') as split",
    )


def _with_metrics(
    borrowers: DataFrame, totals: DataFrame, lookback: Lookback, columns: Sequence[str]
) -> DataFrame:
    metrics = (
        _cashflow_metric_exprs(lookback)
        | _balance_metric_exprs()
        | _relationship_metric_exprs()
    )
    loans = salted_join(borrowers.filter(_HAS_OWNER), totals, WINDOW_KEY, "loan_id")
    return loans.selectExpr(
        *(f"{metrics[name]} as {name}" if name in metrics else name for name in columns)
    )


def _cashflow_metric_exprs(lookback: Lookback) -> dict[str, str]:
    observed_days_x100 = (
        f"greatest(0, least(datediff(loan_date, open_date), {lookback.days})) * 100"
    )
    income = positive_or_null("credits")
    return {
        "months_observed": rounded_ratio(observed_days_x100, DAYS_IN_100_MONTHS, 2),
        "monthly_inflow": rounded_ratio(
            f"credits * {DAYS_IN_100_MONTHS}", observed_days_x100, 2
        ),
        "dti": rounded_ratio(
            f"monthly_payment * {positive_or_null(observed_days_x100)}",
            f"{income} * {DAYS_IN_100_MONTHS}",
            4,
        ),
        "spend_to_income": rounded_ratio("withdrawals", income, 4),
    }


def _balance_metric_exprs() -> dict[str, str]:
    """Return SQL for the stddev and slope of month-end balances relative to their mean; both are 0 for one month."""
    # The value under the square root is an integer, so exact rounding ties in the volatility are preserved.
    scaled_stddev = (
        "sqrt(n_months * (n_months - 1) * (n_months * sum_yy - sum_y * sum_y))"
    )
    volatility = f"round({scaled_stddev} / double(greatest(n_months - 1, 1) * {positive_or_null('sum_y')}), 4)"
    trend_numerator = "n_months * (n_months * sum_xy - sum_x * sum_y)"
    trend_denominator = "greatest(n_months * sum_xx - sum_x * sum_x, 1) * abs(sum_y)"
    return {
        "balance_volatility": volatility,
        "balance_trend": rounded_ratio(trend_numerator, trend_denominator, 4),
    }


def _relationship_metric_exprs() -> dict[str, str]:
    return {
        "history_months": rounded_ratio(
            "datediff(loan_date, open_date) * 100", DAYS_IN_100_MONTHS, 1
        ),
        "has_card": "if(first_card_date < loan_date, 1, 0)",
        "joint_account": "if(n_dispositions > 1, 1, 0)",
        "age_at_loan": completed_years("birth_date", "loan_date"),
        "district_unemployment": "double(unemployment)",
    }
