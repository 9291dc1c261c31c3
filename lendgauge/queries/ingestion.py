"""Queries that ingest the bank's raw records into typed tables and profile those tables."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.bank import balances, ingest, profile, transfers
from lendgauge.bank.layouts import LAYOUTS
from lendgauge.bank.records import parquet_records
from lendgauge.bank.tables import BankTables, read_loaded_tables, read_typed_tables
from lendgauge.plans.stages import load_records
from lendgauge.plans.warehouse import Warehouse


def _load(spark: SparkSession, data_dir: str, *tables: str) -> BankTables:
    records = {table: parquet_records(spark, data_dir, table) for table in tables}
    return read_loaded_tables(load_records(Warehouse.temporary(spark), records))


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed, deduplicated transactions, quarantining malformed rows."""
    return _load(spark, data_dir, "trans")["trans"]


def ingest_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed loans with their default label."""
    return read_typed_tables(spark, data_dir)["loan"]


def ingest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's birth date and gender, parsed from the birth number."""
    return read_typed_tables(spark, data_dir)["client"]


def ingest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts with named and typed columns."""
    return read_typed_tables(spark, data_dir)["district"]


def ingest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated cards."""
    return read_typed_tables(spark, data_dir)["card"]


def ingest_standing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated standing orders."""
    return read_typed_tables(spark, data_dir)["standing_order"]


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed accounts and standing orders; return each account with its standing order totals."""
    tables = _load(spark, data_dir, "account", "standing_order")
    return ingest.with_standing_orders(tables["account"], tables["standing_order"])


def ingest_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dispositions (account rights) and cards; return each disposition's card count and first issue date."""
    tables = _load(spark, data_dir, "disposition", "card")
    return ingest.with_cards(tables["disposition"], tables["card"])


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per table and reason, for reporting to the upstream data provider."""
    validated = {
        table: ingest.validate_and_deduplicate(
            parquet_records(spark, data_dir, table), table
        )
        for table in LAYOUTS
    }
    return ingest.quarantine_summary(validated)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted row count per table and the date ranges of the ledger and the loans."""
    return profile.dataset_profile(read_typed_tables(spark, data_dir))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans per repayment status."""
    return profile.status_summary(read_typed_tables(spark, data_dir)["loan"])


def approx_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger by month, using approximate distinct counts and amount quantiles."""
    return profile.approx_ledger_profile(read_typed_tables(spark, data_dir).ledger)


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean end-of-day balance, days overdrawn and six-month stability per account and month."""
    return balances.average_daily_balance(read_typed_tables(spark, data_dir).ledger)


def recurring_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly transfers per account and counterparty, with their regularity and standing order coverage."""
    tables = read_typed_tables(spark, data_dir)
    return transfers.find_recurring_transfers(tables.ledger, tables["standing_order"])


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account-days whose balance does not reconcile with the transactions, which suggests missing rows."""
    return profile.balance_breaks(read_typed_tables(spark, data_dir).ledger)


def check_bank_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uniqueness, foreign key and allowed-value violations in the typed bank tables."""
    return profile.check_constraints(read_typed_tables(spark, data_dir))
