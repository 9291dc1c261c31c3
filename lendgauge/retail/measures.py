"""What the rule-based scorecard measures. Each function gives one row per customer that its criterion covers."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import (
    to_big_integer,
    to_cents,
    map_by_threshold,
    positive_or_null,
    ratio,
    rounded_ratio,
)
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.dates import SECONDS_PER_DAY, completed_years, elapsed_years
from lendgauge.functions.literals import literal
from lendgauge.operators.ranking import middle_values
from lendgauge.operators.shaping import unpivot_numeric
from lendgauge.operators.skew import salted_join
from lendgauge.retail.activity import activity_totals
from lendgauge.retail.customers import declared_income, latest_applications
from lendgauge.retail.servicing import (
    DELINQUENCY_THRESHOLDS,
    FIRST_MISSED_DATE,
    days_past_due,
    get_disbursed_loans,
)
from lendgauge.retail.tables import (
    ACCOUNTS,
    APPLICATIONS,
    CUSTOMERS,
    PAYMENTS,
    PRODUCTS,
    TRANSACTIONS,
    RetailTables,
)

# The age at which borrowers are taken to be safest.
PRIME_AGE = 42


def repayment(tables: RetailTables, as_of: date) -> DataFrame:
    """For borrowers who have been billed: the percentage paid on time, and the worst delinquency step, 0 to 4.

    `pct_on_time` has two decimals and `on_time_share` is the same figure unrounded.
    """
    per_loan = aliased_columns(
        n_bills="count(*)",
        n_on_time="count_if(status = 'on_time')",
        first_missed_date=FIRST_MISSED_DATE,
    )
    bills = tables[PAYMENTS].groupBy("application_id").agg(*per_loan)
    severities = [
        (days, severity)
        for severity, days in enumerate(DELINQUENCY_THRESHOLDS.values(), start=1)
    ]
    per_customer = aliased_columns(
        on_time_share="100 * sum(n_on_time) / sum(n_bills)",
        pct_on_time=rounded_ratio(
            "100 * sum(n_on_time)", "sum(n_bills)", 2, "decimal(5,2)"
        ),
        worst_severity=map_by_threshold(
            f"max({days_past_due(as_of)})", reversed(severities), 0
        ),
    )
    return (
        get_disbursed_loans(tables[APPLICATIONS])
        .join(bills, "application_id")
        .groupBy("customer_id")
        .agg(*per_customer)
    )


def income(tables: RetailTables) -> DataFrame:
    """For customers who declared an income: that income, and their latest request as a multiple of it."""
    multiple = ratio(
        to_cents("requested_amount"), to_cents(positive_or_null("total_monthly_income"))
    )
    return (
        declared_income(tables[CUSTOMERS])
        .join(latest_applications(tables[APPLICATIONS]), "customer_id", "left")
        .select(
            "customer_id",
            "total_monthly_income",
            "income_type_count",
            *aliased_columns(amount_to_income_ratio=multiple),
        )
    )


def account_use(tables: RetailTables) -> DataFrame:
    """For customers with transactions: how many per active month, spending against income, and the balance trend."""
    ratios = aliased_columns(
        avg_monthly_tx_count="n_rows / n_months",
        spend_to_income_ratio=ratio(
            to_cents("spending"), to_cents(positive_or_null("income"))
        ),
    )
    return (
        activity_totals(tables[TRANSACTIONS], tables[ACCOUNTS])
        .select("customer_id", "n_rows", "n_months", *ratios)
        .join(_balance_slopes(tables[ACCOUNTS]), "customer_id", "left")
    )


def with_volume_gap(measures: DataFrame) -> DataFrame:
    """Add `volume_gap`, the distance of `avg_monthly_tx_count` from its median over all customers.

    The median is kept as a fraction, so that equal distances on either side of it tie. This reads `measures`.
    """
    volumes = (
        unpivot_numeric(
            measures, ["n_rows", "n_months"], ["avg_monthly_tx_count"], "measure"
        )
        .filter("value is not null")
        .groupBy("measure", "value")
        .agg(
            *aliased_columns(
                n="count(*)", n_rows="min(n_rows)", n_months="min(n_months)"
            )
        )
    )
    middle = [
        Fraction(row.n_rows, row.n_months)
        for row in middle_values(volumes, by="measure").collect()
    ]
    median = sum(middle) / len(middle) if middle else Fraction(0)
    rows = to_big_integer("n_rows")
    months = to_big_integer("n_months")
    distance = f"abs({rows} * {median.denominator} - {months} * {median.numerator})"
    return measures.withColumns(
        column_mapping(volume_gap=ratio(distance, f"{months} * {median.denominator}"))
    )


def relationship(tables: RetailTables, as_of: date) -> DataFrame:
    """For customers with accounts: since when, how many, and how many are active."""
    per_customer = aliased_columns(
        earliest_open_date="min(open_date)",
        n_accounts="count(*)",
        n_active="count_if(status = 'active')",
        tenure_days=f"datediff({literal(as_of)}, min(open_date))",
        tenure_years=elapsed_years("min(open_date)", literal(as_of)),
    )
    return tables[ACCOUNTS].groupBy("customer_id").agg(*per_customer)


def demographics(tables: RetailTables, as_of: date) -> DataFrame:
    """For all customers: their age, and where their latest request lies in its product's range of amounts."""
    ranges = (
        tables[PRODUCTS]
        .filter("max_amount > min_amount")
        .select("product_id", "min_amount", "max_amount")
    )
    position = ratio(
        to_cents("requested_amount - min_amount"), to_cents("max_amount - min_amount")
    )
    requests = salted_join(
        latest_applications(tables[APPLICATIONS]), ranges, ["product_id"], "customer_id"
    )
    age = completed_years("date_of_birth", literal(as_of))
    return (
        tables[CUSTOMERS]
        .select(
            "customer_id",
            *aliased_columns(age=age, age_gap=f"abs({age} - {PRIME_AGE})"),
        )
        .join(
            requests.select("customer_id", *aliased_columns(pct_of_range=position)),
            "customer_id",
            "left",
        )
    )


def _balance_slopes(accounts: DataFrame) -> DataFrame:
    """The least-squares slope per second, from exact sums so that flat or parallel balances tie."""
    rise = to_cents("count(*) * sum(x * y) - sum(x) * sum(y)")
    run = "count(*) * sum(x * x) - sum(x) * sum(x)"
    return (
        accounts.selectExpr("customer_id", "inline(snapshots)")
        .filter("snapshot_date is not null and closing_balance is not null")
        .selectExpr(
            "customer_id",
            "cast(unix_date(snapshot_date) as decimal(7,0)) as x",
            "closing_balance as y",
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                balance_slope=f"{ratio(rise, run)} / {100 * SECONDS_PER_DAY}"
            )
        )
    )
