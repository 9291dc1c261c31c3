"""Retail bank tables and the jobs that maintain them. All jobs are idempotent."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.concurrency import map_concurrently, run_concurrently
from lendgauge.errors import QualityError
from lendgauge.operators.shaping import union_by_name
from lendgauge.plans.warehouse import Warehouse
from lendgauge.retail import (
    activity,
    audits,
    consolidation,
    credit_sample,
    explanation,
    lending,
    scorecard,
    servicing,
)
from lendgauge.retail.scorecard import MAX_SCORE, MIN_SCORE
from lendgauge.retail.tables import (
    APPLICATIONS,
    CUSTOMERS,
    PAYMENTS,
    PRODUCTS,
    RetailTables,
    filter_as_of,
)
from lendgauge.sources.layout import cluster_by_range
from lendgauge.sources.partitioned import KeyedTable, PartitionedTable
from lendgauge.sources.scratch import materialize
from lendgauge.sources.store import Version

RETAIL = "retail"
CUSTOMER_SCORES = "customer_scores"
SCORE_HISTORY = "score_history"
SCORE_VALIDATION = "customer_score_validation"
LOANS = "loans"
OFFERS = "offers"
MONTHLY_ACTIVITY = "monthly_activity"
CREDIT_SAMPLE = "credit_sample"
CROSSTAB_TABLE = "grade_crosstab"
DISTRIBUTION_TABLE = "grade_distribution"
LINE_TABLE = "lines"
EXPLANATIONS = "customer_explanations"
EXPLANATION_TABLE = "explanations"
UNSCORED_TABLE = "unscored"
CONSOLIDATED = "consolidated"
PEOPLE_TABLE = "people"
MERGE_CHECK_TABLE = "checks"
CHANGE_TABLE = "decision_changes"

SPOT_CHECK_COUNT = 20


def score_customers(
    warehouse: Warehouse, tables: RetailTables, as_of: date
) -> DataFrame:
    """Create or replace the plain Parquet table `retail/customer_scores`. The older system's scores are only read."""
    scores = scorecard.customer_scorecard(tables, as_of)
    with warehouse.folder(RETAIL).change() as staging_dir:
        scores.write.parquet(path := f"{staging_dir}/{CUSTOMER_SCORES}")
        _validate_score_range(warehouse.spark.read.schema(scores.schema).parquet(path))
    return customer_scores(warehouse)


def customer_scores(warehouse: Warehouse) -> DataFrame:
    """Read the stored customer scores."""
    return warehouse.folder(RETAIL).table(CUSTOMER_SCORES)


def _validate_score_range(scores: DataFrame) -> DataFrame:
    if not scores.filter(~F.col("score_value").between(MIN_SCORE, MAX_SCORE)).isEmpty():
        raise QualityError(
            f"The scores were not published: some lie outside {MIN_SCORE} to {MAX_SCORE}"
        )
    return scores


def explain_customers(
    warehouse: Warehouse, tables: RetailTables, as_of: date
) -> Version:
    """Publish each customer's score breakdown and a table of unscored customers with reasons."""
    with warehouse.dataset(EXPLANATIONS).draft() as version:
        explanations = explanation.explain_scores(tables, as_of)
        version.write(
            {EXPLANATION_TABLE: cluster_by_range(explanations, "customer_id")}
        )
        version.write(
            {
                UNSCORED_TABLE: explanation.unscored_customers(
                    version.table(EXPLANATION_TABLE)
                )
            }
        )
    return version


def look_up_customers(warehouse: Warehouse, customer_ids: Iterable[int]) -> DataFrame:
    """Return the published score explanations for `customer_ids`."""
    explanations = warehouse.dataset(EXPLANATIONS).current().table(EXPLANATION_TABLE)
    return explanations.filter(F.col("customer_id").isin(list(customer_ids)))


def validate_customer_scores(warehouse: Warehouse, customers: DataFrame) -> Version:
    """Publish reports comparing the stored scores with the legacy scores, plus the first few rows for manual review."""
    scores = customer_scores(warehouse)
    reports = {
        CROSSTAB_TABLE: scorecard.grade_crosstab(scores, customers),
        DISTRIBUTION_TABLE: scorecard.grade_distribution(scores),
        "score_agreement": scorecard.score_agreement(scores, customers),
        "spot_checks": scores.orderBy("customer_id").limit(SPOT_CHECK_COUNT),
    }
    return warehouse.dataset(SCORE_VALIDATION).publish(reports)


def consolidate_customers(
    warehouse: Warehouse, tables: RetailTables, as_of: date
) -> Version:
    """Store customers, accounts and applications under one ID per person, along with the resulting decision changes.

    The customer-to-person mapping is also stored, and the input tables are not modified. If the merge drops or
    duplicates any account, application or list entry, `QualityError` is raised and the previous version stays current.
    """
    with warehouse.dataset(CONSOLIDATED).draft() as version:

        def merge_and_score() -> DataFrame:
            version.write({PEOPLE_TABLE: audits.duplicate_customers(tables[CUSTOMERS])})
            version.write(
                consolidation.merged_tables(tables, version.table(PEOPLE_TABLE))
            )
            version.write(
                {MERGE_CHECK_TABLE: consolidation.check_merge(tables, version.tables())}
            )
            if failed_items := sorted(
                row.item
                for row in version.table(MERGE_CHECK_TABLE).filter("not ok").collect()
            ):
                raise QualityError(
                    f"The merge lost or doubled some {', '.join(failed_items)}"
                )
            return scorecard.customer_scorecard({**tables, **version.tables()}, as_of)

        scores = run_concurrently(
            warehouse.spark,
            lambda: scorecard.customer_scorecard(tables, as_of),
            merge_and_score,
        )
        changes = consolidation.decision_changes(
            version.table(PEOPLE_TABLE), version.tables(), *scores
        )
        version.write({CHANGE_TABLE: changes})
    return version


def extend_score_history(
    warehouse: Warehouse, tables: RetailTables, dates: Iterable[date]
) -> None:
    """Compute point-in-time scores for all customers on each date, overwriting only that date's partition."""

    def score_as_of(as_of: date) -> tuple[date, DataFrame]:
        return as_of, _validate_score_range(
            materialize(
                scorecard.customer_scorecard(filter_as_of(tables, as_of), as_of),
                "scores",
            )
        )

    for as_of, scores in map_concurrently(warehouse.spark, score_as_of, set(dates)):
        _history_table(warehouse).replace(as_of.isoformat(), scores)


def score_history(warehouse: Warehouse) -> DataFrame:
    """Return the stored scores for all dates, each with its change since the previous scoring date."""
    history = _history_table(warehouse)
    return scorecard.score_changes(
        history.read(), list(map(date.fromisoformat, history.partitions()))
    )


def _history_table(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.partitioned_table(SCORE_HISTORY, "calculated_date")


def loan_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that stores each loan's balance and servicing status."""
    return warehouse.keyed_table(LOANS, ["application_id"])


def update_loans(
    warehouse: Warehouse,
    tables: RetailTables,
    as_of: date,
    loan_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Insert newly disbursed loans, upsert those whose balance or status has changed, and return the loan table.

    Pass `loan_ids` to recompute only those loans, e.g. after a payment correction. In either case, only buckets
    containing changed loans are rewritten.
    """
    applications = tables[APPLICATIONS]
    payments = tables[PAYMENTS]
    if loan_ids is not None:
        loan_filter = F.col("application_id").isin(list(loan_ids))
        applications = applications.filter(loan_filter)
        payments = payments.filter(loan_filter)
    loans = loan_table(warehouse)
    loans.insert_new(servicing.opening_status(applications))
    loans.upsert_changed(
        servicing.loan_status(applications, payments, tables[PRODUCTS], as_of)
    )
    return loans.read()


def roll_loans_forward(
    warehouse: Warehouse, tables: RetailTables, as_of: date
) -> DataFrame:
    """Run `update_loans` on an existing loan table and return the loan count for each status transition."""
    previous_statuses = materialize(
        loan_table(warehouse).read().select("application_id", "servicing_status"),
        "statuses",
    )
    return materialize(
        servicing.roll_rates(previous_statuses, update_loans(warehouse, tables, as_of)),
        "roll-rates",
    )


def scan_offers(
    warehouse: Warehouse, scores: DataFrame, tables: RetailTables
) -> DataFrame:
    """Insert offers that do not already exist and return the offer table."""
    offers = warehouse.keyed_table(OFFERS, ["customer_id", "product_id"])
    offers.insert_new(
        lending.offer_scan(scores, tables[PRODUCTS], tables[APPLICATIONS])
    )
    return offers.read()


def apply_postings(
    warehouse: Warehouse, transactions: DataFrame, accounts: DataFrame, load_no: int
) -> None:
    """Merge a batch of newly posted transactions into the monthly activity table.

    Only the affected month partitions are read and written. Each `load_no` is applied only once.
    """
    table = activity_table(warehouse)
    label = f"load-{load_no}"
    if table.has_label(label):
        return
    partial_totals = activity.monthly_activity(transactions, accounts).withColumn(
        "last_load", F.lit(load_no)
    )
    if table.exists():
        batch_totals = materialize(partial_totals, "postings")
        partial_totals = union_by_name([batch_totals, table.read(keys=batch_totals)])
    table.upsert(activity.merge_monthly_totals(partial_totals), label)


def activity_table(warehouse: Warehouse) -> KeyedTable:
    """Return the monthly activity table, partitioned by month."""
    return warehouse.keyed_table(
        MONTHLY_ACTIVITY, activity.MONTH_KEY, partition_by="month_start"
    )


def monthly_activity(warehouse: Warehouse) -> DataFrame:
    """Read the current contents of the monthly activity table."""
    return activity_table(warehouse).read()


def load_credit_sample(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse and store labelled applications, quarantine invalid lines, and return the valid typed rows."""
    with warehouse.dataset(CREDIT_SAMPLE).draft() as version:
        version.write(
            {LINE_TABLE: credit_sample.parse_and_validate_lines(lines)},
            partition_by=["quarantined"],
        )
    return (
        version.table(LINE_TABLE)
        .filter("not quarantined")
        .select(credit_sample.APPLICATION_COLUMNS)
    )
