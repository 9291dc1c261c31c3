"""Retail scorecard, servicing, lending and audit queries. `as_of` is the run date."""

from collections import ChainMap
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.literals import literal
from lendgauge.plans import reports
from lendgauge.plans import retail as jobs
from lendgauge.plans.warehouse import Warehouse
from lendgauge.retail import (
    audits,
    credit_sample,
    criteria,
    explanation,
    lending,
    scorecard,
    servicing,
)
from lendgauge.retail.tables import (
    ACCOUNTS,
    APPLICATIONS,
    CUSTOMERS,
    PAYMENTS,
    PRODUCTS,
    TRANSACTIONS,
    filter_posted_between,
    retail_tables,
)
from lendgauge.sources.tables import read_table

AS_OF = date(2026, 10, 3)
MONTH_ENDS = (date(2026, 7, 31), date(2026, 8, 31), date(2026, 9, 30))
# Transactions are loaded incrementally by posting date; a new batch starts on each of these dates.
LOAD_STARTS = (date(2026, 7, 1), date(2026, 10, 1))


def payment_behavior(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each borrower's on-time payments and worst delinquency."""
    return criteria.payment_behavior(retail_tables(spark, data_dir), as_of)


def income_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on income level, income diversity and requested amount."""
    return criteria.income_capacity(retail_tables(spark, data_dir))


def transaction_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on typical activity, low spending and balance growth."""
    return criteria.transaction_behavior(retail_tables(spark, data_dir))


def account_relationship(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each customer on tenure and active accounts."""
    return criteria.account_relationship(retail_tables(spark, data_dir), as_of)


def demographics(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each customer on age and on requested amount relative to the product's range."""
    return criteria.demographics(retail_tables(spark, data_dir), as_of)


def customer_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score every customer from 300 to 850 and store the scores."""
    return jobs.score_customers(
        Warehouse.temporary(spark), retail_tables(spark, data_dir), as_of
    )


def validate_customer_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish a comparison of the stored scores with the legacy scores, and return the grade crosstab."""
    warehouse = Warehouse.temporary(spark)
    tables = retail_tables(spark, data_dir)
    jobs.score_customers(warehouse, tables, as_of)
    return jobs.validate_customer_scores(warehouse, tables[CUSTOMERS]).table(
        jobs.CROSSTAB_TABLE
    )


def grade_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count customers per grade."""
    return scorecard.grade_distribution(
        scorecard.customer_scorecard(retail_tables(spark, data_dir), as_of)
    )


def score_agreement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the correlation between the new score and the latest legacy score."""
    tables = retail_tables(spark, data_dir)
    return scorecard.score_agreement(
        scorecard.customer_scorecard(tables, as_of), tables[CUSTOMERS]
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time scores for all customers at each of `MONTH_ENDS`, and return the stored history."""
    warehouse = Warehouse.temporary(spark)
    jobs.extend_score_history(warehouse, retail_tables(spark, data_dir), MONTH_ENDS)
    return jobs.score_history(warehouse)


def explain_customer_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return points, weight and score contribution per customer and metric, and why any customer is unscored."""
    version = jobs.explain_customers(
        Warehouse.temporary(spark), retail_tables(spark, data_dir), as_of
    )
    return version.table(jobs.EXPLANATION_TABLE)


def backtest_customer_scorecard(
    spark: SparkSession,
    data_dir: str,
    scored_on: date = MONTH_ENDS[0],
    as_of: date = AS_OF,
) -> DataFrame:
    """Measure how well the grades and points as of `scored_on` predicted subsequent missed payments."""
    return explanation.backtest(retail_tables(spark, data_dir), scored_on, as_of)


def installment_schedule(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every installment due by `as_of`."""
    tables = retail_tables(spark, data_dir)
    return servicing.installment_schedule(tables[APPLICATIONS], tables[PRODUCTS], as_of)


def loan_status(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Update the loan table's balances, days past due and servicing status."""
    return jobs.update_loans(
        Warehouse.temporary(spark), retail_tables(spark, data_dir), as_of
    )


def loan_roll_rates(
    spark: SparkSession, data_dir: str, since: date = MONTH_ENDS[1], as_of: date = AS_OF
) -> DataFrame:
    """Roll the loan table forward from `since` to `as_of`, and count loans per status transition."""
    warehouse = Warehouse.temporary(spark)
    tables = retail_tables(spark, data_dir)
    disbursed = tables[APPLICATIONS].filter(f"disbursement_date <= {literal(since)}")
    jobs.update_loans(warehouse, ChainMap({APPLICATIONS: disbursed}, tables), since)
    return jobs.roll_loans_forward(warehouse, tables, as_of)


def delinquency_events(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the delinquency stages that each loan has reached."""
    tables = retail_tables(spark, data_dir)
    return servicing.delinquency_events(tables[APPLICATIONS], tables[PAYMENTS], as_of)


def vintage_curves(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cumulative delinquency rate by disbursement quarter and loan age."""
    tables = retail_tables(spark, data_dir)
    return servicing.vintage_curves(tables[APPLICATIONS], tables[PAYMENTS], as_of)


def merge_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions incrementally; return monthly activity with the late postings that restated closed months."""
    warehouse = Warehouse.temporary(spark)
    tables = retail_tables(spark, data_dir)
    for batch_id, (start, end) in enumerate(
        pairwise([None, *LOAD_STARTS, None]), start=1
    ):
        jobs.apply_postings(
            warehouse,
            filter_posted_between(tables[TRANSACTIONS], start, end),
            tables[ACCOUNTS],
            batch_id,
        )
    return jobs.monthly_activity(warehouse)


def offer_scan(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Offer high-grade customers the products they have not applied for, and return the offer table."""
    tables = retail_tables(spark, data_dir)
    return jobs.scan_offers(
        Warehouse.temporary(spark), scorecard.customer_scorecard(tables, as_of), tables
    )


def application_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy decision for each application, and flag where the recorded decision overrode it."""
    tables = retail_tables(spark, data_dir)
    return lending.application_decisions(tables[APPLICATIONS], tables[CUSTOMERS])


def exposure_by_grade(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute outstanding, overdue and unsecured exposure per grade and product."""
    tables = retail_tables(spark, data_dir)
    return lending.exposure_by_grade(
        scorecard.customer_scorecard(tables, as_of), tables, as_of
    )


def read_credit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labeled applications as typed rows, quarantining malformed lines."""
    return jobs.load_credit_sample(
        Warehouse.temporary(spark), read_table(spark, data_dir, "credit_sample")
    )


def credit_sample_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate of the labeled applications by five factors."""
    return credit_sample.default_rates(
        credit_sample.get_valid_records(read_table(spark, data_dir, "credit_sample"))
    )


def match_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each labeled application to the product with the closest term, and clamp the amount to its range."""
    applications = credit_sample.get_valid_records(
        read_table(spark, data_dir, "credit_sample")
    )
    return lending.match_product(applications, read_table(spark, data_dir, PRODUCTS))


def check_retail_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uniqueness, foreign key, domain and lifecycle violations in the retail tables."""
    return audits.check_constraints(retail_tables(spark, data_dir))


def check_retail_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid codes, duplicate keys and nulls in incomes, prior scores, snapshots and collateral."""
    return audits.check_entries(retail_tables(spark, data_dir))


def masked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with PII masked or dropped, and register them as the SQL view `masked_customers`."""
    customers = audits.mask_customers(read_table(spark, data_dir, CUSTOMERS))
    reports.register_views({"masked_customers": customers})
    return customers


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer record to a `person_id` shared with its duplicates."""
    return audits.duplicate_customers(read_table(spark, data_dir, CUSTOMERS))


def consolidate_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Merge duplicate customer records, and compare each record's score and decision with the merged customer's."""
    version = jobs.consolidate_customers(
        Warehouse.temporary(spark), retail_tables(spark, data_dir), as_of
    )
    return version.table(jobs.CHANGE_TABLE)


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that were posted more than once under different IDs."""
    return audits.double_postings(read_table(spark, data_dir, TRANSACTIONS))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each spelling of a transaction category to the closest common label."""
    return audits.category_spellings(read_table(spark, data_dir, TRANSACTIONS))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed runs of the weekly balance snapshot."""
    return audits.snapshot_gaps(read_table(spark, data_dir, ACCOUNTS))


def declared_income_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's declared income with the income credited to their accounts."""
    return audits.check_declared_income(retail_tables(spark, data_dir))
