from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from lendgauge.plans import stages
from lendgauge.queries.sql import statement
from lendgauge.retail.tables import retail_tables
from lendgauge.sources.files import FileSystem
from lendgauge.sources.tables import read_table
from lendgauge.streaming.ledger import AccountMonths, LedgerIngest, WarningSpells
from lendgauge.streaming.loans import LoanDecisions, LoanStatuses
from lendgauge.streaming.runtime import StreamOptions, deduplicate_stream, read_inbox
from tests.builders import collect_by_key, utc, write_table, write_tables
from tests.compare import assert_matches_sql
from tests.conditions import list_data_files, list_files_without_account, unreadable


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the inbox and runs the stream until all available data is processed."""
    file_counter = count()

    def run(job, rows, table="raw_ledger"):
        write_table(tmp_path / "inbox" / f"{next(file_counter)}.parquet", table, rows)
        job.start(read_inbox(spark, str(tmp_path / "inbox"), table)).awaitTermination()
        return sorted(job.read().collect())

    return run


def make_overdraft(trans_id, trans_date, balance="-1", **overrides):
    return {
        "trans_id": trans_id,
        "trans_date": trans_date,
        "balance": balance,
        **overrides,
    }


def test_streaming_ingest_matches_batch_ingest(spark, warehouse, odd_dir, tmp_path):
    inbox = str(tmp_path / "inbox")
    job = LedgerIngest(warehouse)
    read_table(spark, odd_dir, "raw_ledger").repartition(3).write.parquet(inbox)
    original_conf = spark.conf.getAll
    query = job.start(
        read_inbox(spark, inbox, "raw_ledger", max_bytes=1),
        StreamOptions(state_partitions=2),
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    [state] = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 2 and "rocksdbGetCount" in state.customMetrics
    assert spark.conf.getAll == original_conf
    assert_matches_sql(job.transactions(), statement("ingest_transactions"), odd_dir)


def test_arrival_counts_reconcile_across_restarts(warehouse, deliver):
    arrival = {"received_at": utc(1997, 6, 4, 23)}
    late_row = {"trans_id": 1, **arrival}
    malformed_row = {"trans_id": 2, "amount": "?", **arrival}
    job = LedgerIngest(warehouse)
    deliver(job, [late_row, malformed_row])
    arrival_counts = deliver(
        job,
        [late_row, malformed_row, {"trans_id": 3, "trans_date": "970604", **arrival}],
    )
    assert arrival_counts == [(date(1997, 6, 4), 5, 2, 1, 2, 1, 3)]
    assert [row.reject_reason for row in job.quarantine().collect()] == [
        "amount is missing or unreadable"
    ]
    assert job.ledger().delayed().transactions().collect() == [(1, 1)]


@pytest.mark.parametrize(
    ("kind", "counted"),
    [
        (LedgerIngest, "n_loaded"),
        (AccountMonths, "n_transactions"),
        (WarningSpells, "n_warnings"),
    ],
)
def test_horizon_evicts_state_without_duplicates_or_dropped_late_rows(
    spark, warehouse, tmp_path, kind, counted
):
    january_rows = [
        make_overdraft(trans_id, "970101", received_at=utc(1997, 1, 1, 12))
        for trans_id in range(1, 21)
    ]
    june_row = make_overdraft(21, "970601", received_at=utc(1997, 6, 1, 12))
    late_out_of_order_row = make_overdraft(
        22, "960101", received_at=utc(1997, 5, 20, 12)
    )
    job, inbox = kind(warehouse), tmp_path / "inbox"
    for run_index, rows in enumerate(
        [[*january_rows, june_row], [*january_rows, june_row, late_out_of_order_row]]
    ):
        write_table(inbox / f"{run_index}.parquet", "raw_ledger", rows)
        query = job.start(
            read_inbox(spark, str(inbox), "raw_ledger"),
            StreamOptions(None, 1, horizon="30 days"),
        )
        query.awaitTermination()
        num_evicted = sum(
            state.numRowsRemoved
            for batch in query.recentProgress
            for state in batch.stateOperators
        )
        assert num_evicted == (0 if run_index else len(january_rows))
    assert sum(row[counted] for row in job.read().collect()) == 22


@pytest.mark.parametrize("after_commit", [False, True])
def test_processes_rows_exactly_once_after_commit_crash(
    warehouse, deliver, monkeypatch, after_commit
):
    job = AccountMonths(warehouse)
    original_create = FileSystem.create
    month_end_row = {"trans_id": 1, "trans_date": "970630", "balance": "70"}

    def crash_on_commit(fs, path, line):
        if after_commit or "_committed" not in path:
            original_create(fs, path, line)
        if "_committed" in path:
            raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(FileSystem, "create", crash_on_commit)
        deliver(job, [month_end_row])

    months = deliver(
        job,
        [
            month_end_row,
            {"trans_id": 2, "trans_type": "VYDAJ", "amount": "30", "balance": "-30"},
        ],
    )
    assert months == [(1, date(1997, 6, 1), 2, 100, 30, -30, 70)]


def test_late_warning_merges_two_spells(warehouse, deliver):
    job = WarningSpells(warehouse)
    other_account_spell = (2, date(1997, 1, 1), date(1997, 1, 1), 1, 0, -1)
    first_batch = [
        make_overdraft(1, "970101"),
        make_overdraft(2, "970201"),
        make_overdraft(3, "970101", account_id=2),
    ]
    assert (
        len(deliver(job, [*first_batch, make_overdraft(4, "970115", balance="0")])) == 3
    )

    spells = deliver(
        job,
        [
            make_overdraft(5, "970131", balance="9", k_symbol="SANKC. UROK"),
            first_batch[0],
        ],
    )
    assert spells == [
        (1, date(1997, 1, 1), date(1997, 2, 1), 3, 1, -1),
        other_account_spell,
    ]


def test_each_incoming_loan_gets_exactly_one_decision(
    spark, warehouse, book, data_dir, deliver
):
    stages.release_fit(warehouse, book.fit)
    stages.load_tables(warehouse, data_dir)
    job = LoanDecisions(warehouse)
    loans = read_table(spark, data_dir, "raw_loans").orderBy("loan_date").collect()
    deliver(job, [{"loan_id": -1, "amount": "?"}], "raw_loans")
    deliver(job, [loan.asDict() for loan in loans[300:]], "raw_loans")
    decisions = deliver(
        job,
        [*(loan.asDict() for loan in loans[:300]), {"loan_id": -2, "account_id": -2}],
        "raw_loans",
    )

    assert len(decisions) == len(loans) + 2
    assert decisions[:2] == [
        (-2, "no_features", None, None, None),
        (-1, "invalid", None, None, None),
    ]
    expected = collect_by_key(
        book.scored.selectExpr("loan_id", "'scored'", "score", "grade", "approved"),
        "loan_id",
    )
    assert {
        row.loan_id: row for row in decisions if row.outcome == "scored"
    } == expected

    sample_loan = next(loan for loan in loans[300:] if loan.loan_id in expected)
    year_partitions = {
        f"trans_year={1900 + int(sample_loan.loan_date.strip()[:2]) - offset}"
        for offset in (0, 1)
    }
    ledger_files = list_data_files(warehouse.dataset("source").current().path("trans"))
    other_year_files = {
        file for file in ledger_files if file.parent.name not in year_partitions
    }
    with unreadable(
        other_year_files
        | list_files_without_account(
            f"{warehouse.location}/account_index", sample_loan.account_id
        )
    ):
        cloned_loan_decision = deliver(
            job, [sample_loan.asDict() | {"loan_id": -3}], "raw_loans"
        )[0]
    assert cloned_loan_decision[1:] == expected[sample_loan.loan_id][1:]


def test_out_of_order_missed_payment_updates_loan_status(
    spark, warehouse, tmp_path, deliver
):
    def make_payment(due_date, status, paid=0, loan=1):
        return {
            "application_id": loan,
            "due_date": due_date,
            "status": status,
            "amount_paid": Decimal(paid),
        }

    loan = {
        "application_id": 1,
        "principal_amount": Decimal(100),
        "disbursement_date": date(2026, 1, 1),
    }
    tables = retail_tables(
        spark, write_tables(tmp_path / "tables", loan_applications=[loan])
    )
    job = LoanStatuses(warehouse, tables, date(2026, 10, 3))
    later_due = date(2026, 9, 3)
    earlier_due = date(2026, 4, 6)

    payments = [
        make_payment(later_due, "missed", 10),
        make_payment(date(2026, 10, 4), "on_time", 50),
        make_payment(later_due, "missed", loan=9),
    ]
    assert deliver(job, payments, "loan_payments") == [
        (1, 1, 10, 90, later_due, 30, "delinquent")
    ]
    assert deliver(job, [make_payment(earlier_due, "missed")], "loan_payments") == [
        (1, 2, 10, 90, earlier_due, 180, "written_off")
    ]


def test_single_account_warning_reads_only_its_spells_partition(warehouse, deliver):
    job = WarningSpells(warehouse)
    deliver(job, [make_overdraft(i, "970101", account_id=i) for i in range(40)])
    job.read = lambda: warehouse.spark.range(0)
    with unreadable(
        list_files_without_account(f"{warehouse.location}/{WarningSpells.NAME}", 7)
    ):
        deliver(job, [make_overdraft(99, "970102", account_id=7)])
    assert sorted(
        row.n_warnings for row in WarningSpells(warehouse).read().collect()
    ) == [1] * 39 + [2]


def test_hot_key_is_deduplicated_before_reaching_state_store(spark, tmp_path):
    spark.range(100_000, numPartitions=2).selectExpr(
        "if(id < 5, id, 7) as id"
    ).write.parquet(str(tmp_path / "inbox"))
    deduplicated_df = deduplicate_stream(
        spark.readStream.schema("id bigint").parquet(str(tmp_path / "inbox")), "id"
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (
        state.numRowsUpdated == 6
        and state.customMetrics["numDroppedDuplicateRows"] < 20
    )
