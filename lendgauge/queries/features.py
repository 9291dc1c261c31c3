"""Point-in-time borrower features as of each loan's origination date."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.bank import activity, features, lookback, profile
from lendgauge.bank.ledger import Ledger
from lendgauge.bank.tables import read_typed_tables
from lendgauge.plans import stages
from lendgauge.plans.book import LoanBook
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard import gates


def _load_loans_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Ledger]:
    tables = read_typed_tables(spark, data_dir)
    return tables["loan"], tables.ledger


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in the 365 days before each loan."""
    return lookback.lookback_window(*_load_loans_and_ledger(spark, data_dir))


def warning_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalty-interest and overdraft transactions in the year before each loan."""
    return lookback.find_warning_transactions(*_load_loans_and_ledger(spark, data_dir))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six latest transactions dated more than a week before each loan."""
    return lookback.recent_transactions(*_load_loans_and_ledger(spark, data_dir))


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inflow, outflow and closing balance for the year before each loan."""
    return activity.compute_monthly_cashflow(*_load_loans_and_ledger(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the earliest 70% of loans to the training set and the rest to the test set."""
    return features.split_chronologically(read_typed_tables(spark, data_dir))


def cashflow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build penalty, overdraft, income, debt burden and spending features for each borrower."""
    return features.build_cashflow_features(read_typed_tables(spark, data_dir))


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, volatility and trend of each borrower's balance."""
    return features.balance_features(read_typed_tables(spark, data_dir))


def relationship_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build account age, card, joint account, age and local unemployment features for each borrower."""
    return features.build_relationship_features(read_typed_tables(spark, data_dir))


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature table, and record its quality check results."""
    warehouse = Warehouse.temporary(spark)
    tables = read_typed_tables(spark, data_dir)
    version = stages.build_features(warehouse, tables)
    features_df = version.table(stages.FEATURE_TABLE)
    stages.gate_features(
        warehouse, version, gates.check_features(features_df, tables["loan"])
    )
    return features_df


def check_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on the stored feature table."""
    tables = read_typed_tables(spark, data_dir)
    features_df = stages.build_features(Warehouse.temporary(spark), tables).table(
        stages.FEATURE_TABLE
    )
    return gates.check_features(features_df, tables["loan"])


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the loans' history length, train/test split boundary, and typical amount and term."""
    return profile.history_profile(LoanBook.read(spark, data_dir).features)
