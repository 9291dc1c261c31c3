"""Publish the outputs of a scoring run: SQL views, the portfolio report, loan drill-downs and CSV exports."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.bank import activity, lookback, profile
from lendgauge.bank.ledger import LOOKBACK_DAYS
from lendgauge.bank.tables import BankTables, read_loaded_tables
from lendgauge.concurrency import map_concurrently, run_concurrently
from lendgauge.errors import QualityError
from lendgauge.functions.literals import is_in
from lendgauge.operators.shaping import union_by_name
from lendgauge.operators.skew import salted_join
from lendgauge.plans.lineage import SCORES, build_lineage_notes
from lendgauge.plans.stages import ScoringRun
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard import explanation, model, portfolio, validation
from lendgauge.scorecard.scoring import metric_weight_expr
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS
from lendgauge.sources.extracts import read_export, write_export
from lendgauge.sources.files import FileSystem
from lendgauge.sources.layout import cluster_by_range
from lendgauge.sources.scratch import materialize
from lendgauge.sources.store import Version

REPORT = "report"
DRILLDOWN = "drilldown"
EXPORTS = "exports"
HEADLINE_TABLE = "portfolio_kpis"
CASHFLOW_TABLE = "monthly_cashflow"
HEADER_TABLE = "loan_headers"
EXPLANATION_TABLE = "score_explanation"
WARNING_TABLE = "warning_transactions"

# These metrics hold personal data rather than account data, so their values are never exported.
PERSONAL_METRICS = ("age_at_loan",)


def register_views(results: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in results.items():
        df.createOrReplaceTempView(name)


def register_warehouse(warehouse: Warehouse) -> None:
    """Register the latest run's outputs, validation reports and source tables as temporary views."""
    run = ScoringRun.latest(warehouse)
    sources = read_loaded_tables(run.source_layer(warehouse))
    register_views(
        {**sources, **run.tables(), **build_validation_reports(run.scores, run.scored)}
    )


def publish_all(warehouse: Warehouse) -> Version:
    """Publish the report, drill-downs and exports for the `reportable` run, and return the report version."""
    run = ScoringRun.reportable(warehouse)
    tables = read_loaded_tables(run.source_layer(warehouse))
    report = publish_report(warehouse, run, tables)
    publish_drilldown(warehouse, run, tables)
    publish_exports(warehouse, run)
    return report


def build_validation_reports(
    scores: DataFrame,
    scored_features: DataFrame,
    matured_by: date = validation.MATURED_BY,
) -> dict[str, DataFrame]:
    """Build the four standard validation reports, keyed by name. `scored_features` is `scores` joined to features."""
    return {
        "validation_summary": validation.validation_summary(scores),
        "validation_by_grade": validation.compute_validation_by_grade(scores),
        "validation_finished": validation.compute_matured_cohort_gini(
            scored_features, matured_by
        ),
        "validation_history": validation.validation_history(scored_features),
    }


def publish_report(
    warehouse: Warehouse, run: ScoringRun, tables: BankTables
) -> Version:
    """Atomically publish all dashboard tables for a run. Nothing is published if any table contains NaN."""
    evidence = run.model.table(model.EVIDENCE)
    correlations = run.model.table(model.CORRELATIONS)
    scores = run.scores
    scored_features = materialize(run.scored, "scored")
    builders = {
        "dataset_profile": lambda: profile.dataset_profile(tables),
        "history_profile": lambda: profile.history_profile(run.features),
        "status_summary": lambda: profile.status_summary(tables["loan"]),
        HEADLINE_TABLE: lambda: portfolio.compute_portfolio_kpis(scores, run.scorecard),
        "score_deciles": lambda: portfolio.compute_score_deciles(scores),
        "score_histogram": lambda: portfolio.compute_score_histogram(scores),
        "points_by_grade": lambda: portfolio.compute_points_by_grade(
            scored_features, run.scorecard
        ),
        "decision_summary": lambda: portfolio.summarize_decisions(scores),
        "example_loans": lambda: portfolio.select_example_loans(scored_features),
        "scorecard_table": lambda: explanation.build_scorecard_table(
            warehouse.spark, run.scorecard.metrics
        ),
        "redundant_pairs": lambda: explanation.find_redundant_pairs(
            correlations, evidence
        ),
    }
    with warehouse.dataset(REPORT).draft(
        build_lineage_notes(SCORES, run.output)
    ) as report:
        run_concurrently(
            warehouse.spark,
            lambda: map_concurrently(
                warehouse.spark,
                lambda name: report.write({name: builders[name]()}),
                builders,
            ),
            lambda: report.write(build_validation_reports(scores, scored_features)),
        )
        _require_no_nan(report.tables())
    return report


def _require_no_nan(tables: Mapping[str, DataFrame]) -> None:
    def find_nan_rows(name: str, df: DataFrame) -> DataFrame:
        predicates = [
            f"isnan({column})"
            for column, data_type in df.dtypes
            if data_type == "double"
        ]
        return df.filter(" or ".join(predicates) or "false").select(
            F.lit(name).alias("name")
        )

    nan_tables = (
        union_by_name(find_nan_rows(name, df) for name, df in tables.items())
        .distinct()
        .collect()
    )
    if nan_tables:
        raise QualityError(
            f"The report was not published: NaN in {', '.join(sorted(row.name for row in nan_tables))}"
        )


def publish_drilldown(
    warehouse: Warehouse, run: ScoringRun, tables: BankTables, days: int = LOOKBACK_DAYS
) -> Version:
    """Publish each loan's header, metric contributions, monthly cash flow and warning transactions.

    Birth date, gender and counterparty account are excluded. Files are range-partitioned by loan ID, so lookups can
    skip files that do not contain the requested loans.
    """
    loans, ledger = tables["loan"], tables.ledger
    # Range partitioning takes an extra pass over its input, so materialize first to avoid rescanning the ledger.
    cashflow, warnings = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            activity.compute_monthly_cashflow(loans, ledger, activity.Lookback(days)),
            "cashflow",
        ),
        lambda: materialize(
            lookback.find_warning_transactions(loans, ledger, days), "warnings"
        ),
    )
    drilldown_tables = {
        HEADER_TABLE: cluster_by_range(
            _build_loan_headers(run.scored, tables["account"], warnings), "loan_id"
        ),
        EXPLANATION_TABLE: explanation.explain_scores(
            cluster_by_range(run.features, "loan_id"), run.scorecard
        ),
        CASHFLOW_TABLE: cluster_by_range(cashflow, "loan_id", "month_start"),
        WARNING_TABLE: cluster_by_range(warnings, "loan_id", "trans_date", "trans_id"),
    }
    return warehouse.dataset(DRILLDOWN).publish(
        drilldown_tables, build_lineage_notes(SCORES, run.output)
    )


def _build_loan_headers(
    scored_features: DataFrame, accounts: DataFrame, warnings: DataFrame
) -> DataFrame:
    loans_with_counts = scored_features.join(
        warnings.groupBy("loan_id").count(), "loan_id", "left"
    )
    open_dates = accounts.select("account_id", "open_date")
    return salted_join(
        loans_with_counts,
        open_dates,
        ["account_id"],
        "loan_id",
        keys_from=scored_features,
    ).selectExpr(
        *"loan_id loan_date amount duration_months monthly_payment open_date months_observed".split(),
        *"split score grade approved".split(),
        "coalesce(count, 0) as n_warnings",
        "status",
        "is_bad",
    )


def look_up_loans(
    warehouse: Warehouse, loan_ids: Iterable[int]
) -> dict[str, DataFrame]:
    """Return the stored drill-down tables filtered to `loan_ids`."""
    loan_filter = F.col("loan_id").isin(list(loan_ids))
    return {
        name: df.filter(loan_filter)
        for name, df in warehouse.dataset(DRILLDOWN).current().tables().items()
    }


def export_tables(run: ScoringRun) -> dict[str, DataFrame]:
    """Build the extracts for external sharing. Explicit column lists keep schema changes from leaking personal data."""
    loan_terms = ["loan_date", "amount", "duration_months", "monthly_payment"]
    metrics = [
        metric
        for metric in DEFAULT_FIT_SETTINGS.metrics
        if metric not in PERSONAL_METRICS
    ]
    masked_value_expr = (
        f"if({is_in('metric', PERSONAL_METRICS)}, null, raw_value) as raw_value"
    )
    weight_expr = f"{metric_weight_expr(run.scorecard)} as weight"
    return {
        "loan_scores": run.scored.select(
            "loan_id",
            "split",
            "score",
            "grade",
            "approved",
            "status",
            "is_bad",
            *loan_terms,
        ),
        "loan_metrics": run.features.select(
            "loan_id", "split", "loan_date", "is_bad", "months_observed", *metrics
        ),
        "loan_metric_points": run.points.selectExpr(
            "loan_id",
            "metric",
            masked_value_expr,
            "band",
            "band_points",
            "points",
            weight_expr,
        ),
        "scorecard_buckets": run.model.table(model.BANDS)
        .select(model.BAND_COLUMNS)
        .drop("takes_nulls"),
        "scorecard_weights": run.model.table(model.WEIGHTS).select(
            "metric", "strength", "weight"
        ),
        "metric_evidence": run.model.table(model.EVIDENCE),
        "results_by_grade": validation.compute_validation_by_grade(run.scores),
    }


def publish_exports(warehouse: Warehouse, run: ScoringRun) -> Version:
    """Write each extract as CSV to `exports/<name>` in the warehouse, replacing the previous export.

    Extracts are written to a staging directory, which is then renamed. The previous export is archived as an audit
    trail of data shared outside the bank, under `_exports-until-<time>`, a name that Spark and Hadoop ignore.
    """
    extracts = export_tables(run)
    fs = FileSystem(warehouse.spark, warehouse.location)
    schemas = {name: df.schema for name, df in extracts.items()}
    export = Version(warehouse.spark, warehouse.location, EXPORTS, schemas=schemas)
    staging_dir = f"{warehouse.location}/_{EXPORTS}-{uuid.uuid4().hex}"
    map_concurrently(
        warehouse.spark,
        lambda name: write_export(extracts[name], f"{staging_dir}/{name}"),
        extracts,
    )
    if fs.exists(export.folder):
        now = datetime.now(timezone.utc)
        fs.rename(
            export.folder,
            f"{warehouse.location}/_{EXPORTS}-until-{now:%Y%m%dT%H%M%S%f}",
        )
    fs.rename(staging_dir, export.folder)
    return export


def read_exports(export: Version) -> dict[str, DataFrame]:
    """Read the CSV extracts of a published export, keyed by name."""
    return {
        name: read_export(export.spark, export.path(name), schema)
        for name, schema in export.schemas.items()
    }


def export_summary(export: Version) -> DataFrame:
    """Read back each extract and return its row and column counts."""
    return union_by_name(
        df.selectExpr(
            f"'{name}' as extract_name",
            "count(*) as n_rows",
            f"{len(df.columns)} as n_columns",
        )
        for name, df in read_exports(export).items()
    )
