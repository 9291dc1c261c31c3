"""Test that rows loaded per task stay bounded and results are unchanged, however skewed a single account is."""

import csv
from collections import Counter
from pathlib import Path

import pytest

from lendgauge.bank.activity import count_late_arriving_rows
from lendgauge.bank.features import (
    build_account_profiles,
    loan_features,
    compute_loan_metrics,
)
from lendgauge.bank.ingest import summarize_load
from lendgauge.bank.layouts import LAYOUTS
from lendgauge.bank.records import extract_records, parquet_records
from lendgauge.bank.tables import read_loaded_tables
from lendgauge.operators import sizing, skew
from lendgauge.plans import stages
from lendgauge.plans.lineage import SOURCE
from lendgauge.plans.run import run_scorecard
from lendgauge.queries.sql import statement
from lendgauge.sources.store import Version
from tests.builders import with_ids, utc, write_tables
from tests.compare import assert_matches_sql
from tests.conditions import list_data_files, read_rows_without_spark

ROWS_PER_TASK = 1_000
N_ON_TIME = 3_000
N_LATE = 1_000
N_RESENT = 500
# Allow headroom: row counts are estimated from a sample, and hash partitioning is not perfectly even.
MAX_ROWS_PER_TASK = 1.5 * ROWS_PER_TASK

# Synthetic single-account ledger. Late rows and re-sent duplicates arrive after the loan date of 1 July 1997.
ON_TIME = {"received_at": utc(1997, 6, 1)}
LATE = {"received_at": utc(1997, 8, 1)}
TRANSACTIONS = with_ids("trans_id", [ON_TIME] * N_ON_TIME + [LATE] * N_LATE)
LEDGER = TRANSACTIONS + [row | LATE for row in TRANSACTIONS[:N_RESENT]]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    """Lower the size limits so the account needs several tasks, even though the session has one shuffle partition."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 200)
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    configure("spark.sql.shuffle.partitions", "1")


@pytest.fixture
def busy_dir(spark, tmp_path) -> str:
    return write_tables(tmp_path / "tables", raw_ledger=LEDGER)


def get_max_task_rows(layer: Version) -> int:
    """Return the maximum number of ledger rows written by one task, using the task numbers in the file names."""
    files = list_data_files(layer.path("trans"))
    return max(
        Counter(
            file.name.split("-")[1]
            for file in files
            for _ in read_rows_without_spark(file, "trans_id")
        ).values()
    )


def test_loads_each_transaction_once_regardless_of_shuffle_partitions(
    warehouse, busy_dir
):
    layer = stages.load_tables(warehouse, busy_dir)
    assert get_max_task_rows(layer) <= MAX_ROWS_PER_TASK
    assert_matches_sql(
        read_loaded_tables(layer)["trans"], statement("ingest_transactions"), busy_dir
    )
    assert_matches_sql(
        loan_features(read_loaded_tables(layer)), statement("loan_features"), busy_dir
    )


def test_resent_duplicates_do_not_count_as_late_arrivals(warehouse, busy_dir):
    layer = stages.load_tables(warehouse, busy_dir)
    assert get_max_task_rows(layer) <= MAX_ROWS_PER_TASK
    tables = read_loaded_tables(layer)
    assert [
        row.n_late
        for row in count_late_arriving_rows(tables["loan"], tables.ledger).collect()
    ] == [N_LATE]


def test_loan_batch_lookup_reads_rows_written_by_all_tasks(warehouse, busy_dir):
    layer = stages.load_tables(warehouse, busy_dir)
    assert get_max_task_rows(layer) <= MAX_ROWS_PER_TASK
    tables = read_loaded_tables(layer)
    metrics_df = compute_loan_metrics(
        tables["loan"], build_account_profiles(tables), tables.ledger.of_accounts([1])
    )
    assert_matches_sql(
        metrics_df,
        f"SELECT * EXCLUDE (split) FROM ({statement('loan_features')})",
        busy_dir,
    )


def test_duplicates_are_counted_per_delivery(spark, warehouse, busy_dir):
    ledger_df = parquet_records(spark, busy_dir, "trans")
    on_time_df = ledger_df.filter(ledger_df.received_at < LATE["received_at"])
    deliveries = [
        (on_time_df, {1: N_ON_TIME}),
        (ledger_df, {1: len(TRANSACTIONS) - N_RESENT, 2: N_RESENT}),
    ]
    for delivery_no, (records_df, expected) in enumerate(deliveries, start=1):
        layer = stages.load_records(warehouse, {"trans": records_df}, delivery_no)
        assert get_max_task_rows(layer) <= MAX_ROWS_PER_TASK
        assert (
            Counter(
                n_copies
                for (n_copies,) in read_rows_without_spark(
                    layer.path("trans"), "n_copies"
                )
            )
            == expected
        )


def write_extracts(spark, data_dir: str, output_dir: Path) -> str:
    for table, layout in LAYOUTS.items():
        rows = (
            parquet_records(spark, data_dir, table).select(*layout.raw_types).collect()
        )
        with (output_dir / layout.file_name).open(
            "w", encoding="latin-1", newline=""
        ) as file:
            csv.writer(file, delimiter=";").writerows([layout.raw_types, *rows])
    return str(output_dir)


def test_extract_rows_with_null_ids_are_distributed_and_counted(
    spark, warehouse, tmp_path
):
    # Synthetic invalid rows that differ only in amount.
    invalid_rows = [
        {"trans_id": None, "amount": str(amount)} for amount in range(2 * ROWS_PER_TASK)
    ]
    extracts_path = write_extracts(
        spark,
        write_tables(tmp_path / "tables", raw_ledger=LEDGER + invalid_rows),
        tmp_path,
    )
    layer = stages.load_records(
        warehouse, {"trans": extract_records(spark, extracts_path, "trans")}
    )
    assert get_max_task_rows(layer) <= MAX_ROWS_PER_TASK
    expected = (
        "trans",
        len(LEDGER + invalid_rows),
        N_RESENT,
        len(invalid_rows),
        len(TRANSACTIONS),
        100 * len(TRANSACTIONS),
    )
    assert summarize_load(layer.tables()).collect() == [expected]


def test_restarted_run_resumes_from_existing_load(spark, warehouse, busy_dir, tmp_path):
    extracts_path = write_extracts(spark, busy_dir, tmp_path)
    stopped_run = run_scorecard(warehouse, extracts_path, stop_after="load")
    assert get_max_task_rows(warehouse.dataset(SOURCE).current()) <= MAX_ROWS_PER_TASK
    restarted_run = run_scorecard(warehouse, extracts_path, stop_after="features")
    assert warehouse.dataset(SOURCE).n_versions() == 1
    assert restarted_run.results["load"] == stopped_run.results["load"]
    assert restarted_run.results["features"].n_rows == 1
