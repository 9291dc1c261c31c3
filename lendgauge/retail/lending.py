"""Score-based offers, application decisions and credit exposure, plus matching of loan requests to products."""

from datetime import date

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import (
    MONEY_TYPE,
    map_by_threshold,
    money_array_sum,
    money_sum,
)
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.literals import is_in
from lendgauge.operators.ranking import with_positions, with_running_totals
from lendgauge.operators.shaping import select_with_barrier, union_by_name
from lendgauge.operators.skew import salted_join
from lendgauge.retail.customers import latest_prior_score
from lendgauge.retail.servicing import get_disbursed_loans, payment_totals, with_status
from lendgauge.retail.tables import APPLICATIONS, PAYMENTS, PRODUCTS, RetailTables

OFFER_GRADES = ("A", "B", "C")
APPROVAL_SCORE = 600


def offer_scan(
    scores: DataFrame, products: DataFrame, applications: DataFrame
) -> DataFrame:
    """Generate offers for customers with an eligible grade, one per product they have never applied for."""
    qualified = scores.filter(is_in("risk_grade", OFFER_GRADES)).selectExpr(
        "customer_id", "score_value", "risk_grade", "calculated_date as offer_date"
    )
    applied_products = applications.select("customer_id", "product_id").distinct()
    return (
        _cross_join_products(qualified, products)
        .join(applied_products, ["customer_id", "product_id"], "left_anti")
        .selectExpr(
            "customer_id",
            "product_id",
            "score_value",
            "risk_grade",
            "offer_date",
            "'pending' as offer_status",
        )
    )


def application_decisions(
    applications: DataFrame, customers: DataFrame, approval_score: int = APPROVAL_SCORE
) -> DataFrame:
    """Derive the policy decision from the score as of each application date and flag overrides by the bank."""
    requests = applications.select(
        "application_id", "customer_id", "application_date", "status"
    )
    score_histories = customers.select("customer_id", "prior_scores")
    decision = map_by_threshold(
        "prior.score_value", [(approval_score, "approved")], "rejected"
    )
    decision_columns = aliased_columns(
        policy_decision=f"coalesce({decision}, 'pending')",
        is_override=f"coalesce(status in ('approved', 'rejected') and status != {decision}, false)",
    )
    return (
        salted_join(
            requests, score_histories, ["customer_id"], "application_id", "left"
        )
        .withColumns(column_mapping(prior=latest_prior_score(until="application_date")))
        .select(
            "application_id",
            "customer_id",
            "prior.score_date",
            "prior.score_value",
            *decision_columns,
        )
    )


def exposure_by_grade(
    scores: DataFrame, tables: RetailTables, as_of: date
) -> DataFrame:
    """Aggregate outstanding, overdue and unsecured balances by grade and product."""
    totals = payment_totals(tables[PAYMENTS], as_of)
    loans = with_status(
        get_disbursed_loans(tables[APPLICATIONS]), totals, tables[PRODUCTS], as_of
    )
    exposures = {
        "outstanding": "outstanding_balance",
        "overdue_outstanding": "if(servicing_status in ('delinquent', 'written_off'), outstanding_balance, 0)",
        "unsecured": f"greatest(outstanding_balance - {money_array_sum('collateral.estimated_value')}, 0)",
    }
    return (
        loans.groupBy("customer_id", "product_id")
        .agg(
            *aliased_columns(
                n_loans="count(*)",
                **{name: money_sum(amount) for name, amount in exposures.items()},
            )
        )
        .join(scores.select("customer_id", "risk_grade"), "customer_id", "left")
        .groupBy("risk_grade", "product_id")
        .agg(
            *aliased_columns(
                n_loans="sum(n_loans)",
                n_customers="count(*)",
                **{name: money_sum(name) for name in exposures},
            )
        )
    )


def match_product(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Match each request to the product with the nearest tenor (lowest id on ties) and clamp the amount to its range."""
    lowest_id_product = aliased_columns(
        product="min(struct(product_id, tenor_months, min_amount, max_amount))"
    )
    tenors = products.groupBy(*aliased_columns(duration_months="tenor_months")).agg(
        *lowest_id_product
    )
    sort_key = "product -> struct(abs(bigint(product.tenor_months) - duration_months) as gap, product)"
    nearest = f"array_min(transform(array_compact(neighbours), {sort_key}))"
    return (
        select_with_barrier(
            _with_adjacent_products(requests, tenors),
            ["line_id", "amount"],
            nearest=nearest,
        )
        .filter("nearest is not null")
        .selectExpr(
            "line_id", "amount", "int(nearest.gap) as tenor_gap", "nearest.product.*"
        )
        .withColumns(
            column_mapping(
                matched_amount=f"cast(least(greatest(amount, min_amount), max_amount) as {MONEY_TYPE})"
            )
        )
        .selectExpr(
            "line_id",
            "product_id",
            "tenor_gap",
            "matched_amount",
            "matched_amount != amount as clamped",
        )
    )


def _cross_join_products(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Cross join customers and products using an equi-join on row number, which scales to any catalogue size."""
    indexed_products = with_positions(
        products.select("product_id"), ["product_id"]
    ).select("position", "product_id")
    exploded_customers = customers.selectExpr(
        "*", f"explode(sequence(1L, {products.count()})) as position"
    )
    return salted_join(
        exploded_customers, indexed_products, ["position"], "customer_id"
    ).drop("position")


def _with_adjacent_products(requests: DataFrame, tenors: DataFrame) -> DataFrame:
    """Add the products with the nearest tenor below, and at or above, each requested duration.

    They are found by sorting the tenors and distinct durations together.
    """
    durations = (
        union_by_name([requests.select("duration_months"), tenors])
        .groupBy("duration_months")
        .agg(*aliased_columns(n="count(product)", product="max(product)"))
    )
    ranked = with_running_totals(durations, "duration_months", ["n"])
    indexed_products = ranked.filter("n = 1").selectExpr(
        "n_before as tenor_no", "product"
    )
    candidate_tenors = ranked.selectExpr(
        "duration_months", "explode(array(n_before - 1, n_before)) as tenor_no"
    )
    neighbours = (
        salted_join(candidate_tenors, indexed_products, ["tenor_no"], "duration_months")
        .groupBy("duration_months")
        .agg(*aliased_columns(neighbours="array(min(product), max(product))"))
    )
    return salted_join(requests, neighbours, ["duration_months"], "line_id")
