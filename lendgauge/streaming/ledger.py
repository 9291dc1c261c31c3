"""Streaming jobs over raw ledger rows, which can be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendgauge.bank import ingest
from lendgauge.bank.ledger import Ledger
from lendgauge.bank.movements import MONEY_IN, MONEY_OUT, RECEIVED_ON, is_penalty
from lendgauge.concurrency import run_concurrently
from lendgauge.functions.arithmetic import money_sum
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.dates import month_start
from lendgauge.operators.shaping import union_by_name
from lendgauge.plans.warehouse import Warehouse
from lendgauge.streaming.runtime import (
    CATCH_UP,
    StreamOptions,
    deduplicate_stream,
    start,
)

MAX_SPELL_GAP_DAYS = 30


class LedgerIngest:
    """Deduplicate and store transactions, quarantine malformed rows, and record audit counts for all input rows."""

    NAME = "streamed_ledger"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._transactions = warehouse.append_table(f"{self.NAME}/trans")
        self._quarantine = warehouse.append_table(f"{self.NAME}/quarantine")
        self._arrivals = warehouse.append_table(f"{self.NAME}/arrivals")

    def start(
        self, raw_ledger: DataFrame, options: StreamOptions = CATCH_UP
    ) -> StreamingQuery:
        """Start or resume the stream."""
        received = raw_ledger.withColumns(column_mapping(received_date=RECEIVED_ON))
        deduplicated = deduplicate_stream(received, "trans_id", options.horizon)
        parsed = ingest.validate_records(
            deduplicated, "trans", carry=["received_at", "received_date"]
        )
        # Emit a date-only audit record per input row, bypassing deduplication, so that duplicates are still counted.
        audit = received.select("received_date")
        return start(
            self._warehouse,
            self.NAME,
            union_by_name([parsed, audit]),
            self._arrivals,
            self._store,
            options,
        )

    def _store(self, batch_df: DataFrame, label: str) -> None:
        daily_aggregates = aliased_columns(
            n_received="count_if(quarantined is null)",
            n_rejected="count_if(quarantined)",
            n_loaded="count_if(not quarantined)",
            n_late="count_if(not quarantined and trans_date < received_date)",
            max_delay_days="max(datediff(received_date, trans_date)) filter (where not quarantined)",
        )
        rejected_df = batch_df.filter("quarantined").select(
            "received_date", "reject_reason", "raw_record"
        )
        loaded_df = ingest.get_loaded_rows(
            batch_df, "trans", ["received_at"]
        ).sortWithinPartitions("trans_date")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._transactions.append(loaded_df, label),
            lambda: self._quarantine.append(rejected_df, label),
        )
        self._arrivals.append(
            batch_df.groupBy("received_date").agg(*daily_aggregates), label
        )

    def ledger(self) -> Ledger:
        """Return the typed ledger with arrival times. Files are sorted by date, so date filters skip most data."""
        return Ledger(self._transactions.read())

    def transactions(self) -> DataFrame:
        """Return the typed transactions ingested so far."""
        return self._transactions.read().drop("received_at")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their rejection reasons."""
        return self._quarantine.read()

    def read(self) -> DataFrame:
        """Return received, duplicate, rejected, loaded and late row counts and the maximum delay per arrival date."""
        aggregates = aliased_columns(
            n_received="sum(n_received)",
            n_repeated="sum(n_received - n_rejected - n_loaded)",
            n_rejected="sum(n_rejected)",
            n_loaded="sum(n_loaded)",
            n_late="sum(n_late)",
            max_delay_days="max(max_delay_days)",
        )
        return self._arrivals.read().groupBy("received_date").agg(*aggregates)


class AccountMonths:
    """Maintain monthly cash flows and balances per account. A late row updates the month it was booked in."""

    NAME = "account_months"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.keyed_table(
            self.NAME, ["account_id", "month_start"], partition_by="month_start"
        )

    def start(
        self, raw_ledger: DataFrame, options: StreamOptions = CATCH_UP
    ) -> StreamingQuery:
        """Start or resume the stream."""
        ledger = Ledger(raw_ledger, is_raw=True)
        typed_df = ledger.with_copies(
            "received_at", "trans_date", "trans_type", "amount", "balance"
        )
        df = deduplicate_stream(typed_df, "trans_id", options.horizon)
        aggregates = aliased_columns(
            n_transactions="count(*)",
            money_in=money_sum(MONEY_IN),
            money_out=money_sum(MONEY_OUT),
            min_balance="min(balance)",
            end_balance="max_by(balance, struct(trans_date, trans_id))",
        )
        monthly_df = df.groupBy(
            "account_id", *aliased_columns(month_start=month_start("trans_date"))
        ).agg(*aggregates)
        return start(
            self._warehouse,
            self.NAME,
            monthly_df,
            self._table,
            self._table.upsert,
            options,
        )

    def read(self) -> DataFrame:
        """Return one row per account and month."""
        return self._table.read()


class WarningSpells:
    """Sessionize each account's overdrafts and penalties into spells. A late row can extend a spell or merge two."""

    NAME = "warning_spells"

    def __init__(self, warehouse: Warehouse, max_gap_days: int = MAX_SPELL_GAP_DAYS):
        self._warehouse = warehouse
        self._max_gap_days = max_gap_days
        # All spells of an account are replaced together, so merging spells leaves no stale rows.
        self._table = warehouse.keyed_table(self.NAME, ["account_id"])

    def start(
        self, raw_ledger: DataFrame, options: StreamOptions = CATCH_UP
    ) -> StreamingQuery:
        """Start or resume the stream."""
        warnings = Ledger(raw_ledger, is_raw=True).warnings()
        typed_df = warnings.with_copies(
            "received_at", "trans_date", "balance", is_penalty=is_penalty()
        )
        df = deduplicate_stream(typed_df, "trans_id", options.horizon)
        return start(self._warehouse, self.NAME, df, self._table, self._store, options)

    def _store(self, batch_df: DataFrame, label: str) -> None:
        aggs = aliased_columns(
            n_warnings="count(*)",
            n_penalties="count_if(is_penalty)",
            min_balance="min(balance)",
        )
        date_bounds = aliased_columns(first_date="trans_date", last_date="trans_date")
        new_intervals = batch_df.groupBy("account_id", *date_bounds).agg(*aggs)
        interval_dfs = (
            [new_intervals, self._table.read(keys=batch_df)]
            if self._table.exists()
            else [new_intervals]
        )
        self._table.upsert(self._merged(union_by_name(interval_dfs)), label)

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are within the maximum gap. An account has at most two per calendar day."""
        window_spec = "partition by account_id order by first_date"
        max_prior_end = f"max(last_date) over ({window_spec} rows between unbounded preceding and 1 preceding)"
        is_within_gap = f"datediff(first_date, {max_prior_end}) <= {self._max_gap_days}"
        aggregates = aliased_columns(
            last_date="max(last_date)",
            n_warnings="sum(n_warnings)",
            n_penalties="sum(n_penalties)",
            min_balance="min(min_balance)",
        )
        return (
            intervals.withColumns(
                column_mapping(opens=f"if({is_within_gap}, null, first_date)")
            )
            .withColumns(column_mapping(first_date=f"max(opens) over ({window_spec})"))
            .groupBy("account_id", "first_date")
            .agg(*aggregates)
        )

    def read(self) -> DataFrame:
        """Return one row per spell."""
        return self._table.read()
