"""The Parquet input tables and their declared schemas."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_districts": """
        a1 bigint, a2 string, a3 string, a4 string, a11 string, a12 string, a13 string, a14 string,
        a15 string, a16 string""",
    "raw_accounts": """
        account_id bigint, district_id bigint, frequency string, open_date string,
        standing_orders array<struct<
            order_id: bigint, bank_to: string, account_to: string, amount: string, k_symbol: string>>""",
    "raw_holders": """
        disp_id bigint, client_id bigint, account_id bigint, disp_type string, birth_number string,
        district_id bigint, cards array<struct<card_id: bigint, card_type: string, issued: string>>""",
    "raw_loans": """
        loan_id bigint, account_id bigint, loan_date string, amount string, duration string, payments string,
        status string""",
    "raw_ledger": """
        trans_id bigint, account_id bigint, trans_date string, trans_type string, operation string, amount string,
        balance string, k_symbol string, bank string, partner_account string, received_at timestamp_ltz""",
    "retail_customers": """
        customer_id bigint, full_name string, date_of_birth date, national_id string, customer_since_date date,
        incomes array<struct<
            income_id: bigint, income_type: string, monthly_income: decimal(12,2), effective_date: date>>,
        prior_scores array<struct<score_id: bigint, score_value: int, risk_grade: string, score_date: date>>""",
    "retail_accounts": """
        account_id bigint, customer_id bigint, account_type string, open_date date, status string,
        snapshots array<struct<snapshot_date: date, closing_balance: decimal(12,2)>>""",
    "retail_transactions": """
        transaction_id bigint, account_id bigint, transaction_date date, amount decimal(12,2), category string,
        posted_at timestamp_ltz""",
    "loan_products": """
        product_id bigint, product_name string, interest_rate decimal(5,2), min_amount decimal(12,2),
        max_amount decimal(12,2), tenor_months int""",
    "loan_applications": """
        application_id bigint, customer_id bigint, product_id bigint, application_date date,
        requested_amount decimal(12,2), status string, principal_amount decimal(12,2), disbursement_date date,
        collateral array<struct<collateral_type: string, estimated_value: decimal(12,2)>>""",
    "loan_payments": """
        payment_id bigint, application_id bigint, due_date date, amount_due decimal(12,2),
        amount_paid decimal(12,2), status string""",
    "credit_sample": "line_id bigint, raw_line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that loads each table on first access, so a job depends only on the tables it reads."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
