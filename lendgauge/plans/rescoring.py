"""Rescore loans with late-arriving ledger rows, which the bank received only after the loan was granted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendgauge.bank.activity import Lookback, count_late_arriving_rows
from lendgauge.bank.features import build_account_profiles, compute_loan_metrics
from lendgauge.bank.ledger import LOOKBACK_DAYS, WINDOW_KEY
from lendgauge.bank.tables import BankTables, read_loaded_tables
from lendgauge.functions.columns import column_mapping
from lendgauge.functions.literals import is_in
from lendgauge.operators.skew import salted_join
from lendgauge.plans.lineage import SOURCE
from lendgauge.plans.stages import ScoringRun, source_tables
from lendgauge.plans.warehouse import Warehouse
from lendgauge.scorecard.scoring import with_scores
from lendgauge.scorecard.settings import APPROVED_GRADES
from lendgauge.sources.scratch import materialize

LATE_ARRIVALS = "late_arrivals"
REVISIONS = "score_revisions"


@dataclass(frozen=True)
class LateArrivals:
    """Loans with late-arriving rows (counted in `n_late`) and, where computable, their features without those rows."""

    loans: DataFrame
    features_on_the_day: DataFrame


def rescore(warehouse: Warehouse) -> DataFrame:
    """Run `revise_scores` with the active model, using only stored data. The ledger must have arrival times.

    Features that failed their quality gate or predate the source layer are rejected, so late rows and scores always
    come from the same layer. Late arrivals do not depend on the model and are computed once per layer.
    """
    source_tables(warehouse).ledger.require_arrival_times()
    run = ScoringRun.up_to_date(warehouse)
    layer = run.source_layer(warehouse)
    dataset = warehouse.dataset(LATE_ARRIVALS)
    lineage_notes = {SOURCE: layer.name}
    version = dataset.current_if(lineage_notes) or dataset.publish(
        vars(find_late_arrivals(read_loaded_tables(layer))), notes=lineage_notes
    )
    return revise_scores(warehouse, run, LateArrivals(**version.tables()))


def find_late_arrivals(tables: BankTables, days: int = LOOKBACK_DAYS) -> LateArrivals:
    """Compute point-in-time features only for loans with late-arriving rows. The ledger must have `received_at`."""
    late_counts = count_late_arriving_rows(tables["loan"], tables.ledger, days)
    loans = materialize(
        salted_join(tables["loan"], late_counts, WINDOW_KEY, "loan_id"),
        "loans-with-late-rows",
    )
    features = compute_loan_metrics(
        loans,
        build_account_profiles(tables),
        tables.ledger,
        Lookback(days, as_received=True),
    )
    return LateArrivals(loans, materialize(features, "features-on-the-day"))


def revise_scores(
    warehouse: Warehouse, run: ScoringRun, late_arrivals: LateArrivals
) -> DataFrame:
    """Insert each loan's score as of origination, then upsert the scores changed by late-arriving rows.

    `run` holds the scores computed on complete data. Each run, and therefore each model and source layer, has its own
    revisions table. The operation is idempotent.
    """
    origination_scores = with_scores(late_arrivals.features_on_the_day, run.scorecard)
    combined_scores = materialize(
        run.scores.join(
            late_arrivals.loans.select("loan_id", "n_late"), "loan_id", "left"
        )
        .join(
            origination_scores.selectExpr(
                "loan_id", "score as early_score", "grade as early_grade"
            ),
            "loan_id",
            "left",
        )
        .selectExpr(
            "loan_id",
            "coalesce(n_late, 0) as n_late",
            "nvl2(n_late, early_score, score) as first_score",
            "nvl2(n_late, early_grade, grade) as first_grade",
            "score",
            "grade",
        ),
        "both-scores",
    )

    table = warehouse.keyed_table(
        f"{REVISIONS}/{run.model.name}/{run.output.name}", ["loan_id"]
    )
    table.insert_new(
        combined_scores.withColumns(
            column_mapping(score="first_score", grade="first_grade")
        )
    )
    table.upsert_changed(combined_scores.filter("n_late > 0"))
    decision_changed_expr = (
        f"{is_in('first_grade', APPROVED_GRADES)} != {is_in('grade', APPROVED_GRADES)}"
    )
    return table.read().withColumns(
        column_mapping(decision_changed=decision_changed_expr)
    )
