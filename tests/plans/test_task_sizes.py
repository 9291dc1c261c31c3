"""Tests that rows per task stay bounded regardless of ledger size, without affecting results."""

from collections import Counter

import pytest

from lendgauge.bank.ingest import summarize_load
from lendgauge.bank.lookback import recent_transactions
from lendgauge.bank.records import all_parquet_records, parquet_records
from lendgauge.bank.stored_ledger import n_ledger_buckets
from lendgauge.bank.tables import read_loaded_tables
from lendgauge.operators import sizing, skew
from lendgauge.plans import reports, stages
from lendgauge.plans.lineage import SOURCE
from lendgauge.plans.publication import LEDGER, Publication
from lendgauge.plans.refresh import refresh
from lendgauge.plans.rescoring import find_late_arrivals
from lendgauge.plans.run import run_scorecard
from lendgauge.plans.stages import ScoringRun
from lendgauge.queries.sql import statement
from lendgauge.sources import layout
from lendgauge.sources.tables import read_table
from lendgauge.streaming.loans import LoanDecisions
from lendgauge.streaming.runtime import read_inbox
from tests.compare import assert_matches_sql, assert_same_frames
from tests.conditions import list_data_files, read_rows_without_spark

ROWS_PER_TASK, ROWS_PER_PIECE = 10_000, 2_000
# Allow headroom: row counts are estimated from a sample, and hash partitioning distributes accounts slightly unevenly.
MAX_ROWS_PER_TASK = 1.5 * ROWS_PER_TASK


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    """Lower the row limits so the sample ledger needs several tasks, even though its files would fit in one."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", ROWS_PER_PIECE)
    monkeypatch.setattr(layout, "MIN_BUCKET_BYTES", layout.MAX_BUCKET_BYTES)
    configure("spark.sql.autoBroadcastJoinThreshold", "200k")


def get_max_bucket_rows(path: str) -> int:
    """Return the largest bucket's row count, excluding skewed accounts because they are split across tasks."""
    rows = [
        (file.name.partition(".")[0].rpartition("_")[2], account)
        for file in list_data_files(path)
        for (account,) in read_rows_without_spark(file, "account_id")
    ]
    rows_per_account = Counter(account for _, account in rows)
    return max(
        Counter(
            bucket
            for bucket, account in rows
            if rows_per_account[account] <= ROWS_PER_PIECE
        ).values()
    )


def test_highly_compressed_ledger_buckets_are_sized_by_row_count(
    spark, warehouse, data_dir
):
    layer = stages.load_records(
        warehouse, {"trans": parquet_records(spark, data_dir, "trans")}
    )
    assert get_max_bucket_rows(layer.path("trans")) <= MAX_ROWS_PER_TASK
    assert_matches_sql(
        read_loaded_tables(layer)["trans"], statement("ingest_transactions"), data_dir
    )


def test_report_is_unchanged_with_small_buckets(warehouse, data_dir):
    layer = stages.load_tables(warehouse, data_dir)
    assert get_max_bucket_rows(layer.path("trans")) <= MAX_ROWS_PER_TASK
    features = stages.build_features(warehouse, read_loaded_tables(layer))
    stages.release_fit(warehouse, stages.fit_features(features), features)
    report = reports.publish_report(
        warehouse, ScoringRun.perform(warehouse), read_loaded_tables(layer)
    )
    assert_matches_sql(
        report.table(reports.HEADLINE_TABLE), statement("portfolio_report"), data_dir
    )
    assert_matches_sql(
        report.table("dataset_profile"), statement("dataset_profile"), data_dir
    )


def test_late_arrivals_are_unchanged_with_small_buckets(warehouse, book, data_dir):
    layer = stages.load_tables(warehouse, data_dir)
    assert get_max_bucket_rows(layer.path("trans")) <= MAX_ROWS_PER_TASK
    actual = find_late_arrivals(read_loaded_tables(layer))
    expected = find_late_arrivals(book.tables)
    assert not expected.loans.isEmpty()
    assert_same_frames(actual.loans, expected.loans)
    assert_same_frames(actual.features_on_the_day, expected.features_on_the_day)


def test_streaming_loan_decisions_are_unchanged_with_small_buckets(
    spark, warehouse, book, data_dir, tmp_path
):
    assert (
        get_max_bucket_rows(stages.load_tables(warehouse, data_dir).path("trans"))
        <= MAX_ROWS_PER_TASK
    )
    stages.release_fit(warehouse, book.fit)
    job = LoanDecisions(warehouse)
    inbox = str(tmp_path / "inbox")
    read_table(spark, data_dir, "raw_loans").write.parquet(inbox)
    job.start(read_inbox(spark, inbox, "raw_loans")).awaitTermination()
    scored = job.read().filter("outcome = 'scored'").drop("outcome")
    assert_same_frames(scored, book.scored.select(scored.columns))


def test_stored_and_published_buckets_are_sized_per_delivery(
    spark, warehouse, data_dir
):
    records = all_parquet_records(spark, data_dir)
    n_buckets = []
    for delivery_no, predicate in enumerate(["false", "true"], start=1):
        refresh(
            warehouse,
            delivery_no,
            records | {"trans": records["trans"].filter(predicate)},
        )
        n_buckets.append(n_ledger_buckets(warehouse.dataset(SOURCE).current()))
    assert n_buckets[0] == 1 < n_buckets[1]

    publication = Publication(warehouse)
    assert get_max_bucket_rows(publication.path(LEDGER)) <= MAX_ROWS_PER_TASK
    published = publication.table(LEDGER).drop("received_at", "trans_year")
    assert_matches_sql(published, statement("ingest_transactions"), data_dir)


def test_publish_task_size_is_bounded_regardless_of_split_size(
    spark, warehouse, data_dir, configure, request
):
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.minPartitionNum"))
    configure("spark.sql.files.maxPartitionBytes", "1g")
    configure("spark.sql.parquet.compression.codec", "gzip")
    refresh(warehouse, 1, all_parquet_records(spark, data_dir))

    publication = Publication(warehouse)
    files = list_data_files(publication.path(LEDGER))
    task_sizes = Counter(
        file.name.split("-")[1]
        for file in files
        for _ in read_rows_without_spark(file, "trans_id")
    )
    assert max(task_sizes.values()) <= MAX_ROWS_PER_TASK < sum(task_sizes.values())
    assert all(file.name.endswith(".gz.parquet") for file in files)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    published = publication.table(LEDGER).drop("received_at", "trans_year")
    assert_matches_sql(published, statement("ingest_transactions"), data_dir)


def test_text_extract_buckets_are_sized_by_row_count_without_data_loss(
    warehouse, extracts_dir, data_dir
):
    layer = stages.load_extracts(warehouse, extracts_dir)
    assert get_max_bucket_rows(layer.path("trans")) <= MAX_ROWS_PER_TASK
    assert_same_frames(
        summarize_load(layer.tables()),
        summarize_load(stages.load_tables(warehouse, data_dir).tables()),
    )


def test_resumed_run_scores_are_unchanged_with_small_buckets(
    warehouse, extracts_dir, data_dir
):
    run_scorecard(warehouse, extracts_dir, stop_after="features")
    assert (
        get_max_bucket_rows(warehouse.dataset(SOURCE).current().path("trans"))
        <= MAX_ROWS_PER_TASK
    )
    run_scorecard(warehouse, extracts_dir)
    assert_matches_sql(
        ScoringRun.latest(warehouse).scores, statement("loan_score"), data_dir
    )


def test_raw_ledger_task_size_is_bounded_regardless_of_shuffle_partitions(
    book, data_dir, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    loans = book.tables["loan"]
    ledger = book.tables.ledger

    def get_task_ids(accounts):
        return accounts.ledger.rows.selectExpr(
            "spark_partition_id() as task", f"{accounts.are_busy} as busy"
        )

    task_sizes = Counter(
        row.task
        for row in ledger.per_account(loans, None, get_task_ids).collect()
        if not row.busy
    )
    assert max(task_sizes.values()) <= MAX_ROWS_PER_TASK < sum(task_sizes.values())
    assert_matches_sql(
        recent_transactions(loans, ledger), statement("recent_transactions"), data_dir
    )
