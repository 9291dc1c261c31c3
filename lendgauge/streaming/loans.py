"""Streaming jobs that score incoming loans and track their repayment."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendgauge.bank import ingest
from lendgauge.bank.activity import DEFAULT_LOOKBACK, Lookback
from lendgauge.bank.features import build_account_profiles, compute_loan_metrics
from lendgauge.bank.ledger import Ledger
from lendgauge.bank.tables import read_loaded_tables
from lendgauge.plans.lineage import SOURCE
from lendgauge.plans.stages import get_active_model
from lendgauge.plans.warehouse import Warehouse
from lendgauge.retail import servicing
from lendgauge.retail.tables import APPLICATIONS, PRODUCTS, RetailTables
from lendgauge.scorecard.model import Scorecard
from lendgauge.scorecard.scoring import with_scores
from lendgauge.sources.partitioned import KeyedTable
from lendgauge.streaming.runtime import CATCH_UP, StreamOptions, start

# Maximum number of account ids to push down as a filter on the ledger scan. Larger batches read most buckets anyway.
MAX_ACCOUNT_FILTER_IDS = 10_000


class LoanDecisions:
    """Score incoming loans using the warehouse's active model and a static snapshot of its source layer."""

    NAME = "loan_decisions"

    def __init__(self, warehouse: Warehouse, lookback: Lookback = DEFAULT_LOOKBACK):
        self._warehouse = warehouse
        self._lookback = lookback
        self._table = warehouse.append_table(self.NAME)

    def start(
        self, raw_loans: DataFrame, options: StreamOptions = CATCH_UP
    ) -> StreamingQuery:
        """Start or resume the stream. The current model and source layer versions are pinned until the next start."""
        model = get_active_model(self._warehouse)
        layer = self._warehouse.dataset(SOURCE).current()
        scorecard = Scorecard.from_tables(model.tables())
        tables = read_loaded_tables(layer)
        ledger = tables.ledger
        accounts = self._warehouse.keyed_table(
            f"account_index/{layer.name}", ["account_id"]
        )
        if not accounts.has_label(layer.name):
            accounts.upsert(build_account_profiles(tables), layer.name)

        def write_batch(batch_df: DataFrame, label: str) -> None:
            decisions = self._decide(batch_df, accounts, ledger, scorecard)
            self._table.append(
                decisions.selectExpr("*", f"{model.number} as model_version"), label
            )

        return start(
            self._warehouse, self.NAME, raw_loans, self._table, write_batch, options
        )

    def _decide(
        self,
        batch_df: DataFrame,
        accounts: KeyedTable,
        ledger: Ledger,
        scorecard: Scorecard,
    ) -> DataFrame:
        loans = ingest.parse_records(batch_df, "loan")
        valid = loans.filter("reject_reason is null")
        account_ids = [
            account
            for (account,) in valid.select("account_id")
            .distinct()
            .take(MAX_ACCOUNT_FILTER_IDS + 1)
        ]
        history = (
            ledger.of_accounts(account_ids)
            if len(account_ids) <= MAX_ACCOUNT_FILTER_IDS
            else ledger
        )
        scored = with_scores(
            compute_loan_metrics(
                valid, accounts.read(keys=valid), history, self._lookback
            ),
            scorecard,
        )
        outcome = "case when reject_reason is not null then 'invalid' else nvl2(grade, 'scored', 'no_features') end"
        return loans.join(
            scored.select("loan_id", "score", "grade", "approved"), "loan_id", "left"
        ).selectExpr("loan_id", f"{outcome} as outcome", "score", "grade", "approved")

    def read(self) -> DataFrame:
        """Return one row per loan with its score, grade and decision, or an `outcome` explaining why it has none."""
        return self._table.read().drop("model_version")


class LoanStatuses:
    """Maintain each loan's balance and status from payment records, which may arrive out of order."""

    NAME = "loan_statuses"

    def __init__(self, warehouse: Warehouse, tables: RetailTables, as_of: date):
        self._warehouse = warehouse
        self._tables = tables
        self._as_of = as_of
        self._table = warehouse.keyed_table(self.NAME, ["application_id"])

    def start(
        self, payments: DataFrame, options: StreamOptions = CATCH_UP
    ) -> StreamingQuery:
        """Start or resume the stream. The state store holds one row of payment totals per loan."""
        loans = self._loans

        def write_batch(totals: DataFrame, label: str) -> None:
            billed_loans = loans.read(keys=totals)
            updates = servicing.with_status(
                billed_loans, totals, self._tables[PRODUCTS], self._as_of, "inner"
            )
            self._table.upsert(
                updates.select(
                    "application_id", "n_payments", *servicing.STATUS_COLUMNS
                ),
                label,
            )

        updated_totals = servicing.payment_totals(payments, self._as_of)
        return start(
            self._warehouse,
            self.NAME,
            updated_totals,
            self._table,
            write_batch,
            options,
        )

    @cached_property
    def _loans(self) -> KeyedTable:
        """A snapshot of disbursed loans taken when the job first starts, bucketed so batches can prune partitions."""
        columns = [
            "application_id",
            "product_id",
            "principal_amount",
            "disbursement_date",
        ]
        loans = Warehouse.temporary(self._warehouse.spark).keyed_table(
            "loans", columns[:1]
        )
        loans.upsert(
            servicing.get_disbursed_loans(self._tables[APPLICATIONS]).select(columns)
        )
        return loans

    def read(self) -> DataFrame:
        """Return one row per billed loan."""
        return self._table.read()
