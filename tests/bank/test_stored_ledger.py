"""Test that a source layer's bucketed ledger gives the same results as the raw ledger, without a shuffle."""

import re
from datetime import date

import pytest

from lendgauge.bank.activity import window_totals
from lendgauge.bank.features import loan_features
from lendgauge.bank.lookback import lookback_window, recent_transactions
from lendgauge.bank.stored_ledger import n_ledger_buckets, read_ledger
from lendgauge.bank.tables import read_loaded_tables
from lendgauge.plans import stages
from lendgauge.plans.warehouse import Warehouse
from lendgauge.queries.sql import statement
from lendgauge.sources import layout
from tests.compare import assert_matches_sql
from tests.conditions import (
    list_files_without_account,
    large_input_paths,
    read_rows_without_spark,
    get_operators_above_scan,
    unreadable,
)


@pytest.fixture(scope="module")
def layer(spark, odd_dir):
    """Load the generated tables into several buckets, treating accounts with more than about 20 rows as hot keys."""
    with large_input_paths(spark), pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(layout, "MAX_BUCKET_BYTES", 30_000)
        return stages.load_tables(Warehouse.temporary(spark), odd_dir)


def test_jobs_on_bucketed_ledger_match_reference_sql(layer, odd_dir, as_if_large):
    tables = read_loaded_tables(layer)
    assert_matches_sql(loan_features(tables), statement("loan_features"), odd_dir)
    for job in (lookback_window, recent_transactions):
        assert_matches_sql(
            job(tables["loan"], tables.ledger), statement(job.__name__), odd_dir
        )


def test_aggregates_non_skewed_accounts_without_shuffle(layer, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = read_loaded_tables(layer)
    window_totals(
        tables["loan"].dropDuplicates(["account_id"]), tables.ledger
    ).explain()
    scan, *operators = get_operators_above_scan(
        capsys.readouterr().out, "Bucketed: true"
    )
    assert re.search(r"PartitionFilters: \[[^]]*trans_year", scan)
    assert any("Aggregate" in op for op in operators) and not any(
        "Exchange" in op for op in operators
    )


def test_each_account_has_a_single_busy_flag(layer):
    account_flags = set(
        read_rows_without_spark(layer.path("trans"), "account_id", "busy")
    )
    assert {busy for _, busy in account_flags} == {"true", "false"}
    assert len(account_flags) == len({account_id for account_id, _ in account_flags})


def test_prunes_to_one_file_by_account_and_year_without_catalog_entry(spark, layer):
    for table in spark.sql("show tables like 'lendgauge_*'").collect():
        spark.sql(f"drop table {table.tableName}")
    ledger = read_ledger(layer)
    account_id, year = ledger.ordinary_rows.select("account_id", "trans_year").first()
    expected = (
        read_loaded_tables(layer)["trans"]
        .filter(f"account_id = {account_id} and year(trans_date) = {year}")
        .count()
    )
    with unreadable(
        list_files_without_account(
            layer.path("trans"), account_id, f"trans_year={year}"
        )
    ):
        filtered_ledger = ledger.of_accounts([account_id]).dated(
            date(year, 1, 1), date(year + 1, 1, 1)
        )
        assert filtered_ledger.ordinary_rows.count() == expected > 0
    assert n_ledger_buckets(layer) > 1
