"""Ingestion and quarantine tests. All malformed values are synthetic."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

from lendgauge.bank import ingest
from lendgauge.bank.layouts import LAYOUTS
from lendgauge.bank.records import parquet_records
from lendgauge.bank.tables import read_loaded_tables, read_typed_tables
from lendgauge.plans.stages import load_records
from lendgauge.queries import ingestion
from tests.builders import collect_by_key, with_ids, write_tables
from tests.compare import assert_same_frames


def test_quarantined_rows_keep_reject_reason_and_raw_fields(spark, tmp_path, warehouse):
    ledger = with_ids(
        "trans_id", [{}, {"amount": "1 250,50"}, {"trans_date": "970229"}]
    )
    input_dir = write_tables(tmp_path, raw_ledger=[*ledger, *ledger[:2]])
    layer = load_records(
        warehouse, {"trans": parquet_records(spark, input_dir, "trans")}
    )

    assert ingest.summarize_load(layer.tables()).collect() == [
        ("trans", 5, 2, 2, 1, Decimal(100))
    ]
    rejected = collect_by_key(
        ingest.get_quarantined_rows(layer.tables()), "reject_reason"
    )
    assert set(rejected) == {
        "amount is missing or unreadable",
        "trans_date is missing or unreadable",
    }
    assert (
        json.loads(rejected["amount is missing or unreadable"].raw_record)["amount"]
        == "1 250,50"
    )


def test_ingests_clients_from_first_disposition_only(spark, tmp_path):
    holders = [
        {"disp_id": 2, "client_id": 1, "birth_number": "450204"},
        {"disp_id": 1, "client_id": 1, "birth_number": "706213"},
        {"disp_id": 3, "client_id": 2, "birth_number": None},
        {"disp_id": 4, "client_id": 2, "birth_number": "450204"},
    ]
    clients_df = ingestion.ingest_clients(
        spark, write_tables(tmp_path, raw_holders=holders)
    )
    assert clients_df.collect() == [(1, date(1970, 12, 13), "F", 1)]


def test_only_uppercase_b_and_d_statuses_count_as_defaulted(spark, tmp_path):
    loans = with_ids(
        "loan_id", [{"status": status} for status in ("A", " B", "C", "D", "b", "")]
    )
    rows = ingestion.ingest_loans(
        spark, write_tables(tmp_path, raw_loans=loans)
    ).collect()
    assert {row.status: row.is_bad for row in rows} == {
        "A": False,
        "B": True,
        "C": False,
        "D": True,
        "b": False,
    }


def test_loaded_layer_reconciles_with_source_records(spark, odd_dir, warehouse):
    layer = load_records(
        warehouse, {table: parquet_records(spark, odd_dir, table) for table in LAYOUTS}
    )
    rejected_counts = Counter()
    for row in ingestion.quarantine_summary(spark, odd_dir).collect():
        rejected_counts[row.table_name] += row.n_records

    for table, counts in collect_by_key(
        ingest.summarize_load(layer.tables()), "table_name"
    ).items():
        assert counts.n_read == parquet_records(spark, odd_dir, table).count()
        assert counts.n_read == counts.n_repeated + counts.n_rejected + counts.n_loaded
        assert counts.n_rejected == rejected_counts[table]
        assert_same_frames(
            read_loaded_tables(layer)[table], read_typed_tables(spark, odd_dir)[table]
        )
