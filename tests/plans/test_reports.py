import csv
from dataclasses import replace
from pathlib import Path

import pytest

from lendgauge.errors import QualityError
from lendgauge.functions.columns import column_mapping
from lendgauge.plans import reports, stages
from lendgauge.plans.stages import ScoringRun
from lendgauge.plans.warehouse import Warehouse
from lendgauge.queries.sql import statement
from tests.compare import assert_matches_sql, assert_same_frames
from tests.conditions import collect_scan_metrics

PII_COLUMNS = {"birth_date", "age_at_loan", "gender", "bank", "partner_account"}


@pytest.fixture(scope="module")
def run(spark, book):
    warehouse = Warehouse.temporary(spark)
    stages.store_features(warehouse, book.features)
    stages.release_fit(warehouse, book.fit)
    ScoringRun.perform(warehouse)
    # Reports must use the feature version that was scored, not the latest version.
    stages.store_features(warehouse, book.features.limit(1))
    return ScoringRun.latest(warehouse)


def test_published_report_tables_match_reference_sql(warehouse, run, book, data_dir):
    published_tables = reports.publish_report(warehouse, run, book.tables).tables()
    assert len(published_tables) == 15
    for name, df in published_tables.items():
        assert_matches_sql(
            df,
            statement("portfolio_report" if name == reports.HEADLINE_TABLE else name),
            data_dir,
        )


def test_report_with_nan_is_not_published(warehouse, run, book):
    run_with_nan = replace(
        run,
        features=run.features.withColumns(
            column_mapping(history_months="double('NaN')")
        ),
    )
    with pytest.raises(QualityError, match="history_profile"):
        reports.publish_report(warehouse, run_with_nan, book.tables)
    assert not warehouse.dataset(reports.REPORT).exists()


def test_validation_reports_are_queryable_as_views(spark, run, data_dir):
    reports.register_views(reports.build_validation_reports(run.scores, run.scored))
    assert_matches_sql(
        spark.sql("select * from validation_history"),
        statement("validation_history"),
        data_dir,
    )


def test_lookup_returns_header_and_detail_tables_for_requested_loans_only(
    warehouse, run, book
):
    reports.publish_drilldown(warehouse, run, book.tables)
    loan_ids = {
        loan.loan_id for loan in run.features.filter("penalty_events > 0").take(2)
    }
    result_tables = reports.look_up_loans(warehouse, loan_ids)
    assert len(result_tables) == 4 and reports.HEADER_TABLE in result_tables
    for df in result_tables.values():
        assert {row.loan_id for row in df.collect()} == loan_ids
        assert not PII_COLUMNS & set(df.columns)


def test_lookup_skips_decoding_non_matching_files(warehouse, run, book, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "12")
    drilldown_version = reports.publish_drilldown(warehouse, run, book.tables)
    loan_id = (
        run.features.filter("negative_balance_events between 1 and 5").first().loan_id
    )
    for name, df in reports.look_up_loans(warehouse, [loan_id]).items():
        [scan] = collect_scan_metrics(df)
        assert (
            scan.n_files == 12
            and 0 < scan.n_rows < drilldown_version.table(name).count() / 5
        )


def test_exports_round_trip_and_exclude_pii(warehouse, run, monkeypatch):
    pii_metric = run.scorecard.metrics[0].name
    monkeypatch.setattr(
        reports, "PERSONAL_METRICS", (*reports.PERSONAL_METRICS, pii_metric)
    )
    exported_tables = reports.read_exports(reports.publish_exports(warehouse, run))
    assert len(exported_tables) == 7
    for name, df in reports.export_tables(run).items():
        assert_same_frames(exported_tables[name], df)
        assert not {*PII_COLUMNS, pii_metric} & set(df.columns)
    assert {
        row.raw_value
        for row in exported_tables["loan_metric_points"].collect()
        if row.metric == pii_metric
    } == {None}


def test_external_reader_sees_only_latest_export(warehouse, run):
    reports.publish_exports(warehouse, run)
    second_run = replace(run, features=run.features.filter("split = 'test'"))
    reports.publish_exports(warehouse, second_run)
    files = Path(warehouse.location, "exports").rglob("loan_scores/*.csv")
    exported_ids = [
        int(row["loan_id"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted(exported_ids) == sorted(
        loan.loan_id for loan in second_run.features.collect()
    )
