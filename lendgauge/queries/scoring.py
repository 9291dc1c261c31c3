"""Queries that score loans with the fitted scorecard and report on the results."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lendgauge.bank.features import get_account_owners
from lendgauge.bank.tables import BankTables, read_loaded_tables, read_typed_tables
from lendgauge.concurrency import run_concurrently
from lendgauge.plans import lineage, prescreening, reports, rescoring, stages
from lendgauge.plans.book import LoanBook
from lendgauge.plans.stages import ScoringRun
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard import explanation, monitoring, portfolio, scoring, validation

# Accounts are prescreened on the day after the ledger ends, assuming a loan with this monthly payment.
SCAN_DATE = date(1999, 1, 1)
SCAN_PAYMENT = Decimal("2000.00")


def _build_scoring_run(warehouse: Warehouse, tables: BankTables) -> ScoringRun:
    """Store the features, fit and release a model, then score the stored features with the stored model."""
    features = stages.build_features(warehouse, tables)
    stages.release_fit(warehouse, stages.fit_features(features), features)
    return ScoringRun.perform(warehouse)


def loan_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's band and points for every selected metric."""
    book = LoanBook.read(spark, data_dir)
    return scoring.compute_metric_points(book.features, book.fit.scorecard)


def loan_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every loan with the stored model, store scores and points, and record their quality check results."""
    warehouse = Warehouse.temporary(spark)
    run = _build_scoring_run(warehouse, read_typed_tables(spark, data_dir))
    stages.gate_scores(warehouse, run)
    return run.scores


def check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on the stored scores and points."""
    return _build_scoring_run(
        Warehouse.temporary(spark), read_typed_tables(spark, data_dir)
    ).checks()


def train_bad_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-line summary of training default percentages by grade recorded with the score quality gate."""
    warehouse = Warehouse.temporary(spark)
    run = _build_scoring_run(warehouse, read_typed_tables(spark, data_dir))
    stages.gate_scores(warehouse, run)
    return lineage.latest_gate(warehouse, lineage.SCORES, run.output).table(
        stages.GRADE_SUMMARY_TABLE
    )


def rescore_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each loan with and without the transactions that arrived after origination, and flag changed decisions."""
    warehouse = Warehouse.temporary(spark)
    tables = read_typed_tables(spark, data_dir)
    rescoring_inputs = run_concurrently(
        spark,
        lambda: _build_scoring_run(warehouse, tables),
        lambda: rescoring.find_late_arrivals(tables),
    )
    return rescoring.revise_scores(warehouse, *rescoring_inputs)


def prescreen_accounts(
    spark: SparkSession,
    data_dir: str,
    scan_date: date = SCAN_DATE,
    payment: Decimal = SCAN_PAYMENT,
) -> DataFrame:
    """Score every account for a hypothetical loan, and select qualifying accounts with no prior loan."""
    warehouse = Warehouse.temporary(spark)
    book = LoanBook.read(spark, data_dir)
    stages.release_fit(warehouse, book.fit)
    return prescreening.prescreen_accounts(warehouse, book.tables, scan_date, payment)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored scores per split, and register all four validation reports as SQL views."""
    run = _build_scoring_run(
        Warehouse.temporary(spark), read_typed_tables(spark, data_dir)
    )
    results = reports.build_validation_reports(run.scores, run.scored)
    reports.register_views(results)
    return results["validation_summary"]


def validation_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan count, default count and default rate per split and grade."""
    return validation.compute_validation_by_grade(LoanBook.read(spark, data_dir).scored)


def validation_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini on matured loans, which are old enough for their outcome to be observed."""
    return validation.compute_matured_cohort_gini(LoanBook.read(spark, data_dir).scored)


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize defaults, scores and approvals by account age."""
    return validation.validation_history(LoanBook.read(spark, data_dir).scored)


def gini_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error and 95% confidence interval of the train and test Gini."""
    return validation.gini_confidence(LoanBook.read(spark, data_dir).scored)


def grade_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each grade's share and default rate per half-year with the training baseline."""
    return monitoring.compute_grade_drift(LoanBook.read(spark, data_dir).scored)


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each candidate metric's distribution shift between training loans and later loans."""
    return monitoring.compute_population_stability(
        LoanBook.read(spark, data_dir).features
    )


def approval_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval and default rates by gender and age group."""
    book = LoanBook.read(spark, data_dir)
    return monitoring.compute_approval_parity(
        book.scored, get_account_owners(book.tables)
    )


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard tables from one stored scoring run and return the headline KPIs."""
    warehouse = Warehouse.temporary(spark)
    tables = read_loaded_tables(stages.load_tables(warehouse, data_dir))
    return reports.publish_report(
        warehouse, _build_scoring_run(warehouse, tables), tables
    ).table(reports.HEADLINE_TABLE)


def loan_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the drill-down tables and return each metric's contribution to each loan's score."""
    warehouse = Warehouse.temporary(spark)
    tables = read_typed_tables(spark, data_dir)
    version = reports.publish_drilldown(
        warehouse, _build_scoring_run(warehouse, tables), tables
    )
    return version.table(reports.EXPLANATION_TABLE)


def loan_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the drill-down tables and return each loan's terms, decision, warning count and outcome."""
    warehouse = Warehouse.temporary(spark)
    tables = read_typed_tables(spark, data_dir)
    return reports.publish_drilldown(
        warehouse, _build_scoring_run(warehouse, tables), tables
    ).table(reports.HEADER_TABLE)


def example_loan_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the drill-down tables for all loans and look up the monthly cash flow of the three `example_loans`."""
    warehouse = Warehouse.temporary(spark)
    tables = read_typed_tables(spark, data_dir)
    run = _build_scoring_run(warehouse, tables)
    reports.publish_drilldown(warehouse, run, tables)
    examples = portfolio.select_example_loans(run.scored).select("example", "loan_id")
    cashflow = reports.look_up_loans(
        warehouse, [row.loan_id for row in examples.collect()]
    )[reports.CASHFLOW_TABLE]
    return examples.join(cashflow, "loan_id").select("example", *cashflow.columns)


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the metrics that lowered each rejected loan's score by points lost, descending."""
    book = LoanBook.read(spark, data_dir)
    return explanation.compute_decline_reasons(book.features, book.fit.scorecard)


def export_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven CSV extracts, then read them back and return their sizes."""
    warehouse = Warehouse.temporary(spark)
    run = _build_scoring_run(warehouse, read_typed_tables(spark, data_dir))
    return reports.export_summary(reports.publish_exports(warehouse, run))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans per five-point score bin and decision."""
    return portfolio.compute_score_histogram(LoanBook.read(spark, data_dir).scored)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the training loans into score deciles."""
    return portfolio.compute_score_deciles(LoanBook.read(spark, data_dir).scored)


def cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approvals, defaults and amounts at every integer approval cutoff."""
    return portfolio.compute_cutoff_tradeoff(LoanBook.read(spark, data_dir).scored)


def points_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean points per grade for every selected metric and criterion."""
    book = LoanBook.read(spark, data_dir)
    return portfolio.compute_points_by_grade(book.scored, book.fit.scorecard)


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans and defaults per grade, with totals, under both decision policies."""
    return portfolio.summarize_decisions(LoanBook.read(spark, data_dir).scored)


def example_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest- and lowest-scoring loans and the approved loan closest to the cutoff."""
    return portfolio.select_example_loans(LoanBook.read(spark, data_dir).scored)


def segment_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training default rates for cardholders, joint accounts, and borrowers with penalties or overdrafts."""
    return portfolio.compute_segment_default_rates(
        LoanBook.read(spark, data_dir).features
    )


def redundant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated metrics and the most correlated selected metric for each."""
    fit = LoanBook.read(spark, data_dir).fit
    return explanation.find_redundant_pairs(fit.correlations(), fit.evidence())


def scorecard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted scorecard as a single human-readable table."""
    return explanation.build_scorecard_table(
        spark, LoanBook.read(spark, data_dir).fit.metrics
    )
