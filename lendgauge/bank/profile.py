"""Data profiling and quality checks for the source tables and the feature table."""

from pyspark.sql import DataFrame

from lendgauge.bank import layouts
from lendgauge.bank.ledger import Ledger
from lendgauge.bank.movements import MONEY_IN, MONEY_OUT, SENDER
from lendgauge.bank.tables import BankTables
from lendgauge.functions.arithmetic import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    money_sum,
    rounded_ratio,
)
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.dates import month_start
from lendgauge.functions.literals import literal
from lendgauge.operators.constraints import (
    check_rules,
    exactly_one,
    one_of,
    foreign_key,
    unique,
)
from lendgauge.operators.ranking import exact_medians
from lendgauge.operators.shaping import merge_summaries, union_by_name

_PROFILED_DATE_COLUMNS = {"trans": "trans_date", "loan": "loan_date"}

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The quantile rank error is at most 1/1000 of the row count.
QUANTILE_ACCURACY = 1000

CONSTRAINTS = (
    foreign_key("account", "district_id", "district"),
    foreign_key("client", "district_id", "district"),
    foreign_key("disposition", "client_id", "client"),
    foreign_key("disposition", "account_id", "account"),
    foreign_key("card", "disp_id", "disposition"),
    foreign_key("loan", "account_id", "account"),
    foreign_key("standing_order", "account_id", "account"),
    foreign_key("trans", "account_id", "account"),
    unique("loan", "account_id"),
    unique("card", "card_id"),
    unique("standing_order", "order_id"),
    one_of("account", "frequency", layouts.FREQUENCIES.values()),
    one_of("trans", "trans_type", layouts.DIRECTIONS.values()),
    one_of("trans", "operation", layouts.OPERATIONS.values()),
    one_of("disposition", "disp_type", layouts.DISPOSITION_TYPES),
    one_of("loan", "status", layouts.LOAN_STATUSES),
    exactly_one(
        "one_owner",
        "account",
        "account_id",
        "disposition",
        f"disp_type = {literal(layouts.OWNER)}",
    ),
)


def dataset_profile(tables: BankTables) -> DataFrame:
    """Return the row count of each table and the date ranges of the ledger and the loans."""

    def profile_table(table: str) -> DataFrame:
        date_expr = _PROFILED_DATE_COLUMNS.get(table, "date(null)")
        df = (
            tables.ledger.transactions(date_expr) if table == "trans" else tables[table]
        )
        return df.agg(
            *aliased_columns(
                table_name=literal(table),
                n_rows="count(*)",
                first_date=f"min({date_expr})",
                last_date=f"max({date_expr})",
            )
        )

    return union_by_name(map(profile_table, tables))


def status_summary(loans: DataFrame) -> DataFrame:
    """Count loans by repayment status and default flag."""
    return loans.groupBy("status", "is_bad").agg(*aliased_columns(n_loans="count(*)"))


def history_profile(features: DataFrame) -> DataFrame:
    """Return a one-row summary of history length, train/test split dates, average amount and median term."""
    medians = exact_medians(
        features, ["history_months", "months_observed", "duration_months"]
    )
    stats = features.selectExpr(
        "min(history_months) as history_min",
        "max(history_months) as history_max",
        "min(months_observed) as observed_min",
        "max(loan_date) filter (where split = 'train') as train_end",
        "min(loan_date) filter (where split = 'test') as test_start",
        f"{rounded_ratio('sum(amount)', 'count(amount)', 0, 'bigint')} as avg_amount",
    )
    return merge_summaries([stats, medians]).selectExpr(
        "history_min",
        "history_months as history_median",
        "history_max",
        "observed_min",
        "months_observed as observed_median",
        "train_end",
        "test_start",
        "avg_amount",
        "duration_months as duration_median",
    )


def approx_ledger_profile(ledger: Ledger) -> DataFrame:
    """Return exact row counts, approximate distinct accounts and senders, and approximate amount quantiles by month.

    Each task shuffles only a few fixed-size sketches per month.
    """

    def approx_distinct(column: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({column}, {DISTINCT_SKETCH_BITS}))"

    quantiles = f"percentile_approx(cents, array(0.5, 0.95), {QUANTILE_ACCURACY})"
    aggregates = aliased_columns(
        n_transactions="count(*)",
        n_accounts=approx_distinct("account_id"),
        n_senders=approx_distinct("sender"),
        amount_p50=f"cast({quantiles}[0] / 100 as {MONEY_TYPE})",
        amount_p95=f"cast({quantiles}[1] / 100 as {MONEY_TYPE})",
    )
    transactions = ledger.transactions(
        month_start=month_start("trans_date"),
        sender=SENDER,
        cents="bigint(amount * 100)",
    )
    return transactions.groupBy("month_start").agg(*aggregates)


def balance_breaks(ledger: Ledger) -> DataFrame:
    """Find days on which an account's closing balance does not reconcile with its previous balance plus net flow.

    `unexplained` is the net amount of missing, quarantined or incorrect rows. An account's first day has no previous
    balance and is not checked. Rows are pre-aggregated by day, so the window sorts one row per account and day.
    """
    daily_aggregates = aliased_columns(
        net_flow=money_sum("movement"), end_balance="max_by(balance, trans_id)"
    )
    account_window = "over (partition by account_id order by trans_date)"
    lag_columns = aliased_columns(
        previous_date=f"lag(trans_date) {account_window}",
        previous_balance=f"lag(end_balance) {account_window}",
    )
    return (
        ledger.transactions(
            "trans_date", "balance", movement=f"coalesce({MONEY_IN}, -{MONEY_OUT})"
        )
        .groupBy("account_id", "trans_date")
        .agg(*daily_aggregates)
        .select("account_id", "trans_date", *lag_columns, "net_flow", "end_balance")
        .withColumns(
            column_mapping(
                unexplained=f"cast(end_balance - previous_balance - net_flow as {MONEY_TOTAL_TYPE})"
            )
        )
        .filter("unexplained != 0")
    )


def check_constraints(tables: BankTables) -> DataFrame:
    """Count foreign key violations, duplicate keys, unknown codes and accounts without exactly one owner."""
    non_ledger_tables = {table: tables[table] for table in tables if table != "trans"}
    return check_rules(
        {
            **non_ledger_tables,
            "trans": tables.ledger.transactions("trans_type", "operation"),
        },
        CONSTRAINTS,
    )
