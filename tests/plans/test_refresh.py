"""Test the published output of successive deliveries to one warehouse, as seen by an external reader."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from lendgauge.bank.records import all_parquet_records
from lendgauge.cli import main
from lendgauge.plans.lineage import SOURCE
from lendgauge.plans.publication import (
    LEDGER,
    LOAN_TABLES,
    ORIGIN,
    SCORE_CHECKS,
    Publication,
)
from lendgauge.plans.refresh import refresh
from lendgauge.plans.warehouse import Warehouse
from lendgauge.queries.sql import statement
from lendgauge.sources import layout
from tests.compare import assert_same_rows, connect
from tests.conditions import (
    list_data_files,
    list_files_without_account,
    read_rows_without_spark,
    unreadable,
)


@pytest.fixture(scope="module")
def story(spark, data_dir, tmp_path_factory):
    """Refresh a warehouse with three synthetic deliveries: a partial ledger, an empty (invalid) one, then the full one."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    all_records = all_parquet_records(spark, data_dir)
    outcomes, files = [], []
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(layout, "MAX_BUCKET_BYTES", 300_000)
        for delivery_no, predicate in enumerate(
            ["received_at < '1998-01-01'", "false", "true"], start=1
        ):
            outcomes.append(
                refresh(
                    warehouse,
                    delivery_no,
                    all_records | {"trans": all_records["trans"].filter(predicate)},
                )
            )
            files.append(list_data_files(f"{warehouse.location}/published"))
    return SimpleNamespace(warehouse=warehouse, outcomes=outcomes, files=files)


def test_invalid_delivery_leaves_published_data_unchanged(story):
    partial_outcome, invalid_outcome, full_outcome = story.outcomes
    assert (
        invalid_outcome.n_trans,
        invalid_outcome.n_features,
        invalid_outcome.failed_stage,
    ) == (0, 0, "features")
    assert [outcome.published_no for outcome in story.outcomes] == [1, 1, 3]
    assert (
        invalid_outcome.n_scored == partial_outcome.n_features
        and full_outcome.n_scored == full_outcome.n_features
    )
    assert story.files[0] == story.files[1] and not story.files[1] & story.files[2]


def test_published_files_match_full_recompute_of_latest_delivery(story, data_dir):
    published_dir = Path(story.warehouse.location, "published")
    duckdb_conn = connect(data_dir)
    extra_queries = {
        LEDGER: "ingest_transactions",
        SCORE_CHECKS: "check_scores",
        ORIGIN: "train_bad_rate_by_grade",
    }
    for table, query in ({name: name for name in LOAN_TABLES} | extra_queries).items():
        expected = duckdb_conn.sql(statement(query))
        assert_same_rows(
            read_rows_without_spark(published_dir / table, *expected.columns),
            expected.fetchall(),
        )


def test_refresh_is_idempotent(spark, story, data_dir, capsys):
    args = [
        "refresh",
        data_dir,
        "--parquet",
        "--delivery-no",
        "3",
        "--warehouse",
        story.warehouse.location,
    ]
    assert main(args, spark) == bool(story.outcomes[2].failed_stage)
    assert story.outcomes[2].train_bad_rate_by_grade in capsys.readouterr().out
    assert story.warehouse.dataset(SOURCE).n_versions() == 3
    assert list_data_files(f"{story.warehouse.location}/published") == story.files[2]


def test_lookups_by_loan_and_by_account_and_period(spark, story, data_dir, capsys):
    publication = Publication(story.warehouse)
    loan = (
        publication.table("loan_features")
        .filter("year(last_trans_date) = 1997")
        .orderBy("loan_id")
        .first()
    )
    for df in publication.loans([loan.loan_id, -1]).values():
        assert {row.loan_id for row in df.collect()} == {loan.loan_id}

    start_date = date(1997, 1, 1)
    end_date = loan.last_trans_date
    predicate = f"account_id = {loan.account_id} AND trans_date BETWEEN '{start_date}' AND '{end_date}'"
    expected = (
        connect(data_dir)
        .sql(statement("ingest_transactions"))
        .filter(predicate)
        .fetchall()
    )
    actual_df = publication.statement(loan.account_id, start_date, end_date).drop(
        "received_at"
    )
    with unreadable(
        list_files_without_account(
            publication.path(LEDGER), loan.account_id, "trans_year=1997"
        )
    ):
        assert_same_rows(actual_df.collect(), expected)

    for args in (
        ["statement", str(loan.account_id), str(start_date), str(end_date)],
        ["history"],
        ["publish"],
    ):
        assert main([*args, "--warehouse", story.warehouse.location], spark) == 0
    assert "[counts_ok]" in capsys.readouterr().out
