"""Check each query against its declared schema and key and, where available, its reference SQL run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest

from lendgauge.plans.book import LoanBook
from lendgauge.queries import sql
from lendgauge.queries.catalogue import QUERIES
from tests.compare import assert_matches_sql
from tests.conditions import large_input_paths, setting
from tests.shapes import collect_and_validate

QUERIES_WITH_REFERENCE_SQL = sorted(set(QUERIES) & set(sql.names()))
QUERIES_TESTED_ELSEWHERE = {
    "approx_ledger_profile",
    "approx_metric_gini",
    "approx_quantile_cuts",
    "backtest_customer_scorecard",
    "gini_confidence",
    "interaction_model",
    "logistic_scorecard",
    "metric_evidence",
    "prescreen_accounts",
    "quarantine_summary",
    "release_model",
    "rescore_late_arrivals",
    "rolling_refit",
    "score_history",
}


def get_selected_query_names(request) -> list[str]:
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]


def compare_queries_concurrently(
    spark, input_dir: str, names: list[str]
) -> dict[str, Future]:
    """Check the queries concurrently using one shared model fit and return a completed future for each."""

    def check_query(name: str) -> None:
        if name in QUERIES_WITH_REFERENCE_SQL:
            assert_matches_sql(
                QUERIES[name](spark, input_dir), sql.statement(name), input_dir, name
            )
        else:
            assert collect_and_validate(name, QUERIES[name](spark, input_dir))

    shared_book = LoanBook.read(spark, input_dir)
    assert shared_book.fit.scorecard.metrics
    with patch.object(LoanBook, "read", return_value=shared_book), ThreadPoolExecutor(
        4
    ) as pool:
        return {name: pool.submit(check_query, name) for name in names}


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, data_dir):
        return compare_queries_concurrently(
            spark, data_dir, get_selected_query_names(request)
        )

    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestOddTablesAsIfLargeAndFarFromUtc(TestSampleTables):
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, odd_dir):
        with large_input_paths(spark), setting(
            spark, "spark.sql.session.timeZone", "Pacific/Auckland"
        ):
            return compare_queries_concurrently(
                spark, odd_dir, get_selected_query_names(request)
            )


class TestQueriesWithoutSql:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, data_dir):
        return compare_queries_concurrently(
            spark, data_dir, get_selected_query_names(request)
        )

    @pytest.mark.parametrize("name", sorted(QUERIES_TESTED_ELSEWHERE))
    def test_matches_declared_schema_and_key(self, comparisons, name):
        comparisons[name].result()


def test_all_queries_are_covered():
    assert set(QUERIES) - set(QUERIES_WITH_REFERENCE_SQL) == QUERIES_TESTED_ELSEWHERE


def test_metric_evidence_matches_reference_sql_and_names_correlated_metrics(
    spark, data_dir, book
):
    evidence_df = QUERIES["metric_evidence"](spark, data_dir)
    assert_matches_sql(
        evidence_df.drop("reason"), sql.statement("metric_evidence_figures"), data_dir
    )
    correlated_metrics = {
        row.metric: row.twin for row in book.fit.selection().collect()
    }
    assert any(correlated_metrics.values())
    assert all(
        row.reason and (correlated_metrics[row.metric] or "") in row.reason
        for row in evidence_df.collect()
    )
