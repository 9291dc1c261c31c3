import pytest

from lendgauge.cli import main
from lendgauge.plans import reports, retail
from lendgauge.plans.stages import ScoringRun
from lendgauge.queries.sql import statement
from lendgauge.streaming.ledger import AccountMonths
from tests.builders import utc, write_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conditions import list_data_files, read_rows_without_spark


def test_run_report_explain_query_and_refit_end_to_end(
    spark, warehouse, extracts_dir, capsys, caplog
):
    warehouse_args = ["--warehouse", warehouse.location]
    exit_code = main(["run", *warehouse_args, "--extracts", extracts_dir], spark)
    run = ScoringRun.latest(warehouse)
    has_failed = not all(check.ok for check in run.checks().collect())
    assert exit_code == int(has_failed)
    published_dir = f"{warehouse.location}/published"
    assert_same_rows(
        read_rows_without_spark(f"{published_dir}/loan_score", *run.scores.columns),
        run.scores.collect(),
    )

    assert main(["report", *warehouse_args], spark) == 0
    assert ("The latest run failed" in caplog.text) == has_failed
    assert (
        main(["explain", *warehouse_args, str(run.scores.first().loan_id)], spark) == 0
    )
    assert run.scorecard.metrics[0].name in capsys.readouterr().out

    reports.register_warehouse(warehouse)
    assert (
        spark.sql("select * from loan_score join loan using (loan_id)").count()
        == run.features.count()
    )
    assert spark.table("scorecard_weight").count() == len(run.scorecard.metrics)

    ledger_files = list_data_files(f"{published_dir}/ledger")
    assert main(["refit", *warehouse_args, "--min-strength", "0.2"], spark) == 0
    refit_run = ScoringRun.latest(warehouse)
    assert read_rows_without_spark(
        f"{published_dir}/publication", "model", "scores"
    ) == [(refit_run.model.name, refit_run.output.name)]
    assert (
        refit_run.model.number == 2
        and list_data_files(f"{published_dir}/ledger") == ledger_files
    )


def test_retail_jobs_succeed_and_scores_match_sql(spark, warehouse, data_dir):
    for job in ("score-customers", "update-loans"):
        assert (
            main(
                [
                    job,
                    "--warehouse",
                    warehouse.location,
                    "--data",
                    data_dir,
                    "--as-of",
                    "2026-10-03",
                ],
                spark,
            )
            == 0
        )
    assert_matches_sql(
        retail.customer_scores(warehouse), statement("customer_scorecard"), data_dir
    )


def test_job_with_missing_input_exits_with_error_message(spark, warehouse, caplog):
    assert main(["report", "--warehouse", warehouse.location], spark) == 1
    assert "Nothing has been published" in caplog.text


def test_postings_are_loaded_by_period(spark, warehouse, data_dir):
    periods = [
        "--posted-before 2026-07-01",
        "--posted-from 2026-07-01 --posted-before 2026-10-01",
    ]
    for load_no, period in enumerate([*periods, "--posted-from 2026-10-01"], start=1):
        path_args = ["--warehouse", warehouse.location, "--data", data_dir]
        assert (
            main(
                [
                    "apply-postings",
                    *path_args,
                    "--load-no",
                    str(load_no),
                    *period.split(),
                ],
                spark,
            )
            == 0
        )
    assert_matches_sql(
        retail.monthly_activity(warehouse), statement("merge_late_postings"), data_dir
    )


@pytest.mark.parametrize(
    ("options", "n_counted"), [([], 2), (["--horizon", "30 days"], 1)]
)
def test_stream_drops_late_rows_only_when_horizon_is_set(
    spark, warehouse, tmp_path, options, n_counted
):
    path_args = ["--warehouse", warehouse.location, "--inbox", str(tmp_path / "inbox")]
    for month in (6, 1):
        row = {"trans_id": month, "received_at": utc(1997, month, 1, 12)}
        write_table(tmp_path / "inbox" / f"{month}.parquet", "raw_ledger", [row])
        assert (
            main(["stream-ledger", "account-months", *path_args, *options], spark) == 0
        )
    assert [
        row.n_transactions for row in AccountMonths(warehouse).read().collect()
    ] == [n_counted]


def test_query_writes_result_to_parquet(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        main(
            ["query", "status_summary", "--data", data_dir, "--output", output_path],
            spark,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), statement("status_summary"), data_dir
    )


def test_downstream_jobs_run_on_warehouse_loaded_from_parquet(
    spark, warehouse, data_dir, capsys
):
    warehouse_args = ["--warehouse", warehouse.location]
    assert main(["run", *warehouse_args], spark) == 1
    jobs = {
        "n_loaded": ["load", "--data", data_dir],
        "skipped": ["run", "--stop-after", "fit"],
        "decision_changed": ["rescore"],
        "has_loan": ["prescreen", "--as-of", "1999-01-01", "--payment", "2000"],
        "kept_metrics": ["rolling-refit", "1998"],
    }
    for expected_output, args in jobs.items():
        assert main([*args, *warehouse_args], spark) == 0
        assert expected_output in capsys.readouterr().out
