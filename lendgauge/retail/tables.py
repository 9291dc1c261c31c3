"""Load the retail bank's tables and filter them to a point in time."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.columns import column_mapping
from lendgauge.functions.dates import utc_midnight
from lendgauge.functions.literals import literal
from lendgauge.sources.tables import LazyTables, read_table

CUSTOMERS = "retail_customers"
ACCOUNTS = "retail_accounts"
TRANSACTIONS = "retail_transactions"
PRODUCTS = "loan_products"
APPLICATIONS = "loan_applications"
PAYMENTS = "loan_payments"

# Maps table name to DataFrame. A plain dict of DataFrames from any source is accepted.
RetailTables = Mapping[str, DataFrame]


def retail_tables(spark: SparkSession, data_dir: str) -> RetailTables:
    """Return a lazily loaded mapping of the Parquet tables in `data_dir`."""
    table_names = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, PRODUCTS, APPLICATIONS, PAYMENTS)
    return LazyTables(table_names, partial(read_table, spark, data_dir))


def filter_as_of(tables: RetailTables, as_of_date: date) -> RetailTables:
    """Filter the tables to rows and array elements dated on or before `as_of_date`.

    Status columns have no history, so they keep their stored values.
    """
    date_condition = f"<= {literal(as_of_date)}"
    history_columns = column_mapping(
        incomes=f"filter(incomes, entry -> entry.effective_date {date_condition})",
        prior_scores=f"filter(prior_scores, entry -> entry.score_date {date_condition})",
    )
    snapshot_columns = column_mapping(
        snapshots=f"filter(snapshots, entry -> entry.snapshot_date {date_condition})"
    )
    return {
        CUSTOMERS: tables[CUSTOMERS]
        .filter(f"customer_since_date {date_condition}")
        .withColumns(history_columns),
        ACCOUNTS: tables[ACCOUNTS]
        .filter(f"open_date {date_condition}")
        .withColumns(snapshot_columns),
        TRANSACTIONS: filter_posted_between(
            tables[TRANSACTIONS], None, as_of_date + timedelta(days=1)
        ),
        PRODUCTS: tables[PRODUCTS],
        APPLICATIONS: tables[APPLICATIONS].filter(f"application_date {date_condition}"),
        PAYMENTS: tables[PAYMENTS].filter(f"due_date {date_condition}"),
    }


def filter_posted_between(
    transactions: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return transactions posted in the UTC date range [`start`, `end`). Pass None to omit a bound.

    The predicates are pushed down to the Parquet scan, which skips files outside the range.
    """
    predicates = (
        f"posted_at {op} {utc_midnight(bound)}"
        for op, bound in ((">=", start), ("<", end))
        if bound
    )
    return transactions.filter(" and ".join(predicates) or "true")
