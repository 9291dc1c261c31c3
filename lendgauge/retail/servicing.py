"""Loan servicing: instalments, balances, days past due, delinquency events and vintage curves."""

from datetime import date

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    money_sum,
    rounded_ratio,
)
from lendgauge.functions.columns import (
    column_mapping,
    aliased_columns,
    explode_structs,
    named_struct,
)
from lendgauge.functions.literals import literal
from lendgauge.operators.skew import salted_join

DAYS_PER_INSTALMENT = 30
# Days-past-due threshold for each event, in increasing order of severity.
DELINQUENCY_THRESHOLDS = {"30dpd": 30, "60dpd": 60, "90dpd": 90, "write_off": 180}

# Aggregate expression for the due date of the earliest missed payment. Later payments do not cure the delinquency.
FIRST_MISSED_DATE = "min(due_date) filter (where status = 'missed')"
STATUS_COLUMNS = [
    "paid_total",
    "outstanding_balance",
    "first_missed_date",
    "days_past_due",
    "servicing_status",
]


def get_disbursed_loans(applications: DataFrame) -> DataFrame:
    """Return the applications that have been disbursed, regardless of their recorded status."""
    return applications.filter(
        "principal_amount is not null and disbursement_date is not null"
    )


def days_past_due(as_of: date) -> str:
    """Build a SQL expression for the days from `first_missed_date` to `as_of`, or 0 if no payment was missed."""
    return f"coalesce(datediff({literal(as_of)}, first_missed_date), 0)"


def installment_schedule(
    applications: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Generate each loan's equal, interest-free instalments due on or before `as_of`."""
    schedule_columns = column_mapping(
        n_due=f"int(least(tenor_months, {_periods_elapsed(as_of)}))",
        amount_due=rounded_ratio("principal_amount", "tenor_months", 2, MONEY_TYPE),
    )
    due_date = f"date_add(disbursement_date, installment_no * {DAYS_PER_INSTALMENT}) as due_date"
    return (
        _with_tenor(get_disbursed_loans(applications), products, "inner")
        .withColumns(schedule_columns)
        .filter("n_due >= 1")
        .selectExpr("*", "explode(sequence(1, n_due)) as installment_no")
        .selectExpr("application_id", "installment_no", due_date, "amount_due")
    )


def payment_totals(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute `n_payments`, `paid_total` and `first_missed_date` per loan from the payments due by `as_of`.

    Also supports streaming DataFrames.
    """
    aggs = aliased_columns(
        n_payments="count(*)",
        paid_total="sum(amount_paid)",
        first_missed_date=FIRST_MISSED_DATE,
    )
    return (
        payments.filter(f"due_date <= {literal(as_of)}")
        .groupBy("application_id")
        .agg(*aggs)
    )


def with_status(
    loans: DataFrame,
    totals: DataFrame,
    products: DataFrame,
    as_of: date,
    how: str = "left",
) -> DataFrame:
    """Add `STATUS_COLUMNS` to loans from their `payment_totals`. An inner join keeps only loans that have totals."""
    derived_columns = column_mapping(
        paid_total=f"cast(coalesce(paid_total, 0) as {MONEY_TOTAL_TYPE})",
        outstanding_balance=f"cast(greatest(principal_amount - coalesce(paid_total, 0), 0) as {MONEY_TOTAL_TYPE})",
        days_past_due=days_past_due(as_of),
    )
    status = f"""case
        when days_past_due >= {max(DELINQUENCY_THRESHOLDS.values())} then 'written_off'
        when days_past_due >= {min(DELINQUENCY_THRESHOLDS.values())} then 'delinquent'
        when outstanding_balance = 0 and {_periods_elapsed(as_of)} >= tenor_months then 'closed'
        else 'current' end"""
    return (
        _with_tenor(loans, products, "left")
        .join(totals, "application_id", how)
        .withColumns(derived_columns)
        .withColumns(column_mapping(servicing_status=status))
    )


def loan_status(
    applications: DataFrame, payments: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return each loan's total paid, outstanding balance, days past due and servicing status on `as_of`."""
    loans = with_status(
        get_disbursed_loans(applications),
        payment_totals(payments, as_of),
        products,
        as_of,
    )
    return loans.select("application_id", "customer_id", *STATUS_COLUMNS)


def opening_status(applications: DataFrame) -> DataFrame:
    """Return the initial `loan_status` rows at disbursement: current, with the full principal outstanding."""
    return get_disbursed_loans(applications).selectExpr(
        "application_id",
        "customer_id",
        f"cast(0 as {MONEY_TOTAL_TYPE}) as paid_total",
        f"cast(principal_amount as {MONEY_TOTAL_TYPE}) as outstanding_balance",
        "date(null) as first_missed_date",
        "0 as days_past_due",
        "'current' as servicing_status",
    )


def roll_rates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the loan count and current outstanding balance per status transition between two loan snapshots.

    `roll_rate` is the transition's share of loans with the same previous status. Loans disbursed since the first
    snapshot have the previous status `new`.
    """
    previous_status = before.selectExpr("application_id", "servicing_status as earlier")
    return (
        after.join(previous_status, "application_id", "left")
        .groupBy(
            *aliased_columns(
                status_before="coalesce(earlier, 'new')",
                status_after="servicing_status",
            )
        )
        .agg(
            *aliased_columns(
                n_loans="count(*)", outstanding_balance=money_sum("outstanding_balance")
            )
        )
        .withColumns(
            column_mapping(
                roll_rate="n_loans / sum(n_loans) over (partition by status_before)"
            )
        )
    )


def delinquency_events(
    applications: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return a dated event for each delinquency threshold a loan's earliest missed payment has reached by `as_of`."""
    thresholds = (
        named_struct(event_type=literal(name), days_past_due=literal(days))
        for name, days in DELINQUENCY_THRESHOLDS.items()
    )
    event_date = "date_add(first_missed_date, days_past_due) as event_date"
    return (
        payments.filter("status = 'missed'")
        .groupBy("application_id")
        .agg(*aliased_columns(first_missed_date=FIRST_MISSED_DATE))
        .join(get_disbursed_loans(applications), "application_id")
        .selectExpr("application_id", "first_missed_date", explode_structs(*thresholds))
        .selectExpr("application_id", "event_type", "days_past_due", event_date)
        .filter(f"event_date <= {literal(as_of)}")
    )


def vintage_curves(
    applications: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute cumulative delinquency rates by disbursement quarter, to compare vintages at the same loan age.

    Returns one row per quarter and instalment period since disbursement. `n_delinquent` counts the loans that reached
    the first delinquency threshold by the end of the period. Each curve stops at the age of the quarter's most recent
    loan, so every point covers the whole vintage.
    """
    first_missed = (
        payments.filter("status = 'missed'")
        .groupBy("application_id")
        .agg(*aliased_columns(missed_on="min(due_date)"))
    )
    days_to_delinquency = f"datediff(missed_on, disbursement_date) + {min(DELINQUENCY_THRESHOLDS.values())}"
    group_keys = aliased_columns(
        payout_quarter="trunc(disbursement_date, 'quarter')",
        turned_in=f"nvl2(missed_on, greatest(int(ceil(({days_to_delinquency}) / {DAYS_PER_INSTALMENT})), 1), null)",
    )
    # The collected list is bounded: each quarter has at most one entry per instalment period.
    quarter_aggs = aliased_columns(
        n_loans="sum(n)",
        age="int(min(age))",
        steps="collect_list(struct(turned_in, n))",
    )
    cumulative_count = "aggregate(filter(steps, step -> step.turned_in <= period), 0L, (total, step) -> total + step.n)"
    return (
        get_disbursed_loans(applications)
        .filter(f"disbursement_date <= {literal(as_of)}")
        .join(first_missed, "application_id", "left")
        .groupBy(*group_keys)
        .agg(*aliased_columns(n="count(*)", age=f"min({_periods_elapsed(as_of)})"))
        .groupBy("payout_quarter")
        .agg(*quarter_aggs)
        .filter("age >= 1")
        .selectExpr("*", "explode(sequence(1, age)) as period")
        .selectExpr(
            "payout_quarter", "period", "n_loans", f"{cumulative_count} as n_delinquent"
        )
        .withColumns(column_mapping(delinquency_rate="n_delinquent / n_loans"))
    )


def _periods_elapsed(as_of: date) -> str:
    return (
        f"floor(datediff({literal(as_of)}, disbursement_date) / {DAYS_PER_INSTALMENT})"
    )


def _with_tenor(loans: DataFrame, products: DataFrame, how: str) -> DataFrame:
    return salted_join(
        loans,
        products.select("product_id", "tenor_months"),
        ["product_id"],
        "application_id",
        how,
    )
