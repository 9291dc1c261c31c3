"""Audits for silent data quality issues in the retail tables, and a PII-masked customer view for sharing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    to_cents,
    positive_or_null,
    money_sum,
    ratio,
)
from lendgauge.functions.columns import (
    column_mapping,
    aliased_columns,
    explode_structs,
    named_struct,
)
from lendgauge.functions.literals import nested_literal
from lendgauge.functions.text import to_upper_alphanumeric, mask_text, normalize_text
from lendgauge.operators.components import connected_components
from lendgauge.operators.constraints import (
    check_rules,
    forbid,
    one_of,
    foreign_key,
    unique,
)
from lendgauge.operators.skew import salted_join
from lendgauge.retail.activity import IS_INCOME, activity_totals
from lendgauge.retail.customers import declared_income
from lendgauge.retail.scorecard import MAX_SCORE, MIN_SCORE
from lendgauge.retail.tables import (
    ACCOUNTS,
    APPLICATIONS,
    CUSTOMERS,
    PAYMENTS,
    PRODUCTS,
    TRANSACTIONS,
    RetailTables,
)
from lendgauge.sources.scratch import materialize

VISIBLE_ID_CHARACTERS = 4
SNAPSHOT_INTERVAL_DAYS = 7
# A label is common if it covers at least 1 / MAX_COMMON_LABELS of the rows, which bounds the number of common labels.
MAX_COMMON_LABELS = 100
MAX_SPELLING_DISTANCE = 2

_HAS_INVALID_SCORE = f"exists(prior_scores.score_value, x -> x is null or x < {MIN_SCORE} or x > {MAX_SCORE})"
CONSTRAINTS = (
    foreign_key(ACCOUNTS, "customer_id", CUSTOMERS),
    foreign_key(TRANSACTIONS, "account_id", ACCOUNTS),
    foreign_key(APPLICATIONS, "customer_id", CUSTOMERS),
    foreign_key(APPLICATIONS, "product_id", PRODUCTS),
    foreign_key(PAYMENTS, "application_id", APPLICATIONS),
    unique(CUSTOMERS, "national_id"),
    unique(PAYMENTS, "due_date", within=["application_id"]),
    one_of(ACCOUNTS, "account_type", ["savings", "current"]),
    one_of(ACCOUNTS, "status", ["active", "dormant", "closed"]),
    one_of(APPLICATIONS, "status", ["approved", "rejected", "pending"]),
    one_of(PAYMENTS, "status", ["on_time", "late", "missed"]),
    forbid(
        "domain",
        CUSTOMERS,
        "incomes",
        "exists(incomes.monthly_income, x -> x is null or x < 0)",
    ),
    forbid("domain", CUSTOMERS, "prior_scores", _HAS_INVALID_SCORE),
    forbid(
        "lifecycle", TRANSACTIONS, "transaction_date", "transaction_date < open_date"
    ),
    forbid(
        "lifecycle",
        APPLICATIONS,
        "disbursement_date",
        "disbursement_date is not null and status != 'approved'",
    ),
)
# Maps each nested array column to its parent table and struct fields.
ENTRY_LISTS = {
    "incomes": (
        CUSTOMERS,
        ("income_id", "income_type", "monthly_income", "effective_date"),
    ),
    "prior_scores": (
        CUSTOMERS,
        ("score_id", "score_value", "risk_grade", "score_date"),
    ),
    "snapshots": (ACCOUNTS, ("snapshot_date", "closing_balance")),
    "collateral": (APPLICATIONS, ("collateral_type", "estimated_value")),
}
ENTRY_CONSTRAINTS = (
    one_of("incomes", "income_type", ["salary", "business", "rental", "other"]),
    one_of("prior_scores", "risk_grade", ["A", "B", "C", "D", "E"]),
    unique("incomes", "income_id"),
    unique("prior_scores", "score_id"),
    unique("snapshots", "snapshot_date", within=["account_id"]),
    *(
        forbid("not_null", name, field, f"{field} is null")
        for name in ENTRY_LISTS
        for field in ENTRY_LISTS[name][1]
    ),
)


def check_entries(tables: RetailTables) -> DataFrame:
    """Count invalid codes, duplicate keys and nulls in the nested arrays. A null element is null in every field."""
    exploded_tables = {
        name: tables[table].selectExpr("*", f"inline({name})")
        for name, (table, _) in ENTRY_LISTS.items()
    }
    return check_rules(exploded_tables, ENTRY_CONSTRAINTS).withColumnRenamed(
        "n_rows", "n_entries"
    )


def check_constraints(tables: RetailTables) -> DataFrame:
    """Count foreign key, uniqueness, domain and lifecycle violations."""
    open_dates = tables[ACCOUNTS].select("account_id", "open_date")
    transactions = tables[TRANSACTIONS].select(
        "transaction_id", "account_id", "transaction_date"
    )
    with_open_date = salted_join(
        transactions, open_dates, ["account_id"], "transaction_id", "left"
    )
    return check_rules({**tables, TRANSACTIONS: with_open_date}, CONSTRAINTS)


def mask_customers(customers: DataFrame) -> DataFrame:
    """Mask the national ID and drop names, birth dates, incomes and scores."""
    masked_id_expr = (
        f"{mask_text('national_id', VISIBLE_ID_CHARACTERS)} as national_id_masked"
    )
    return customers.selectExpr("customer_id", masked_id_expr, "customer_since_date")


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Assign each customer a `person_id`, the lowest ID among the `n_records` records of the same person.

    Records match on normalized national ID, or on normalized name and birth date.
    Matches are resolved transitively using connected components.
    """
    match_keys = explode_structs(
        named_struct(kind="'id'", text=to_upper_alphanumeric("national_id")),
        named_struct(kind="string(date_of_birth)", text=normalize_text("full_name")),
    )
    edges = customers.selectExpr("customer_id", match_keys).filter("text != ''")
    components = connected_components(
        edges.selectExpr("customer_id as node", "concat(kind, ' ', text) as link")
    )
    return customers.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(component, customer_id) as person_id",
        "coalesce(size, 1) as n_records",
    )


def double_postings(transactions: DataFrame) -> DataFrame:
    """Return one row per group of transactions with different IDs but the same account, date, amount and category.

    These duplicates inflate the scorecard's activity and spending metrics; `excess_amount` is the overstated amount.
    """
    aggs = aliased_columns(
        first_transaction_id="min(transaction_id)",
        n_postings="count(*)",
        excess_amount=f"cast(amount * (count(*) - 1) as {MONEY_TOTAL_TYPE})",
    )
    grouped = transactions.groupBy(
        "account_id", "transaction_date", "amount", "category"
    )
    return grouped.agg(*aggs).filter("n_postings > 1")


def category_spellings(transactions: DataFrame) -> DataFrame:
    """Return each category spelling with its row count, total amount and closest common label by edit distance."""
    aggs = aliased_columns(
        n_rows="count(*)",
        amount_total=money_sum("amount"),
        normalized=normalize_text("category"),
    )
    spellings = materialize(transactions.groupBy("category").agg(*aggs), "spellings")
    label_counts = (
        spellings.filter("normalized != ''")
        .groupBy(*aliased_columns(text="normalized"))
        .agg(*aliased_columns(n="sum(n_rows)"))
    )
    is_common = (
        F.col("n") * MAX_COMMON_LABELS >= spellings.agg(F.sum("n_rows")).scalar()
    )
    common_labels = [row.asDict() for row in label_counts.filter(is_common).collect()]

    distance = f"levenshtein(normalized, label.text, {MAX_SPELLING_DISTANCE})"
    sort_key = named_struct(
        distance=distance, rarity="-label.n", suggested="label.text"
    )
    candidates = f"transform({nested_literal(common_labels, 'array<struct<text: string, n: bigint>>')}, label -> {sort_key})"
    best_match = column_mapping(
        closest=f"array_min(filter({candidates}, label -> label.distance >= 0))"
    )
    return spellings.withColumns(best_match).select(
        *spellings.columns, "closest.suggested", "closest.distance"
    )


def snapshot_gaps(
    accounts: DataFrame, interval_days: int = SNAPSHOT_INTERVAL_DAYS
) -> DataFrame:
    """Find gaps between consecutive balance snapshots in which at least one run was missed."""
    gap_bounds = named_struct(gap_after="day", gap_before="get(days, i + 1)")
    return (
        accounts.selectExpr("account_id", "sort_array(snapshots.snapshot_date) as days")
        .selectExpr("account_id", f"inline(transform(days, (day, i) -> {gap_bounds}))")
        .withColumns(column_mapping(gap_days="datediff(gap_before, gap_after)"))
        .filter(f"gap_days > {interval_days}")
        .withColumns(
            column_mapping(n_missed=f"int((gap_days - 1) div {interval_days})")
        )
    )


def check_declared_income(tables: RetailTables) -> DataFrame:
    """Compare each customer's declared income with observed income, averaged over months with income transactions."""
    income_totals = activity_totals(
        tables[TRANSACTIONS].filter(IS_INCOME), tables[ACCOUNTS]
    )
    comparison_cols = aliased_columns(
        declared_income="total_monthly_income",
        income_months="int(coalesce(n_months, 0))",
        observed_income=ratio(to_cents("income"), "n_months * 100"),
        declared_to_observed=ratio(
            f"{to_cents('total_monthly_income')} * n_months",
            to_cents(positive_or_null("income")),
        ),
    )
    return (
        declared_income(tables[CUSTOMERS])
        .join(income_totals, "customer_id", "left")
        .select("customer_id", *comparison_cols)
    )
