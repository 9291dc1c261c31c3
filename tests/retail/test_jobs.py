"""Tests for the retail jobs against a warehouse that already contains output from previous runs."""

from collections import Counter
from datetime import date
from math import log

import pytest

from lendgauge.errors import QualityError
from lendgauge.functions.literals import create_literal_df
from lendgauge.plans import retail as jobs
from lendgauge.queries.retail import AS_OF, MONTH_ENDS
from lendgauge.queries.sql import statement
from lendgauge.retail import activity, explanation, scorecard
from lendgauge.retail.tables import (
    ACCOUNTS,
    PAYMENTS,
    TRANSACTIONS,
    filter_as_of,
    retail_tables,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    connect,
)
from tests.conditions import list_data_files, read_rows_without_spark, unreadable

AS_OF_VIEWS = {
    "retail_customers": """
        SELECT * REPLACE ([e FOR e IN incomes IF e.effective_date <= {day}] AS incomes)
        FROM {file} WHERE customer_since_date <= {day}""",
    "retail_accounts": """
        SELECT * REPLACE ([e FOR e IN snapshots IF e.snapshot_date <= {day}] AS snapshots)
        FROM {file} WHERE open_date <= {day}""",
    "retail_transactions": "FROM {file} WHERE make_timestamp(epoch_us(posted_at))::DATE <= {day}",
    "loan_applications": "FROM {file} WHERE application_date <= {day}",
    "loan_payments": "FROM {file} WHERE due_date <= {day}",
}


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return retail_tables(spark, odd_dir)


def query_as_of(data_dir: str, as_of: date, query_name: str):
    connection = connect(data_dir)
    for table, view_sql in AS_OF_VIEWS.items():
        connection.sql(
            view_sql.format(file=f"'{data_dir}/{table}.parquet'", day=f"DATE '{as_of}'")
        ).create_view(table)
    return connection.sql(statement(query_name).replace(str(AS_OF), str(as_of)))


def reference_scores(data_dir: str, as_of: date) -> dict:
    scores = query_as_of(data_dir, as_of, "customer_scorecard")
    rows = scores.select(
        "customer_id, composite_score, score_value, risk_grade"
    ).fetchall()
    return {customer: values for customer, *values in rows}


def test_score_history_has_one_point_in_time_snapshot_per_date(
    warehouse, tables, odd_dir
):
    jobs.extend_score_history(warehouse, tables, MONTH_ENDS[1:])
    jobs.extend_score_history(warehouse, tables, MONTH_ENDS[:2])

    expected, previous = [], {}
    for as_of in MONTH_ENDS:
        current = reference_scores(odd_dir, as_of)
        for customer, (composite, score, grade) in current.items():
            _, previous_score, previous_grade = previous.get(
                customer, (None, None, None)
            )
            change = score - previous_score if score and previous_score else None
            expected.append(
                (customer, as_of, composite, score, grade, previous_grade, change)
            )
        previous = current
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.score_history(warehouse).collect(), expected)


def test_out_of_range_scores_do_not_overwrite_stored_scores(
    spark, warehouse, tables, monkeypatch
):
    def run_with_score(score):
        scores = create_literal_df(
            spark, [(1, score)], "customer_id bigint, score_value int"
        )
        monkeypatch.setattr(scorecard, "customer_scorecard", lambda *_: scores)
        jobs.score_customers(warehouse, tables, AS_OF)

    run_with_score(300)
    run_with_score(850)
    with pytest.raises(QualityError):
        run_with_score(851)
    assert jobs.customer_scores(warehouse).collect() == [(1, 850)]
    assert read_rows_without_spark(
        f"{warehouse.location}/retail/customer_scores", "score_value"
    ) == [(850,)]


def test_loan_update_reflects_payments_and_is_idempotent(warehouse, tables, odd_dir):
    initial_date = date(2026, 4, 1)
    initial_count = jobs.update_loans(
        warehouse, filter_as_of(tables, initial_date), initial_date
    ).count()
    loans = jobs.update_loans(warehouse, tables, AS_OF)
    table_path = jobs.loan_table(warehouse).location
    assert_matches_sql(loans, statement("loan_status"), odd_dir)
    assert initial_count < loans.count()
    files = list_data_files(table_path)
    assert_matches_sql(
        jobs.update_loans(warehouse, tables, AS_OF), statement("loan_status"), odd_dir
    )
    assert list_data_files(table_path) == files


def test_corrected_payment_rewrites_one_loan_table_bucket(spark, warehouse, data_dir):
    tables = dict(retail_tables(spark, data_dir))
    before = set(jobs.update_loans(warehouse, tables, AS_OF).collect())
    files = list_data_files(jobs.loan_table(warehouse).location)
    loan_id = min(
        loan.application_id for loan in before if loan.servicing_status == "written_off"
    )
    tables[PAYMENTS] = tables[PAYMENTS].replace("missed", "late", "status")
    [changed] = (
        set(jobs.update_loans(warehouse, tables, AS_OF, [loan_id]).collect()) - before
    )
    assert (changed.application_id, changed.days_past_due) == (loan_id, 0)
    assert (
        len(files - list_data_files(jobs.loan_table(warehouse).location))
        == 1
        < len(files)
    )


def test_later_scan_does_not_duplicate_offers(spark, warehouse, tables):
    def run_scan(as_of, *customers):
        schema = "customer_id bigint, score_value int, risk_grade string, calculated_date date"
        scores = create_literal_df(
            spark, [(customer, 700, "B", as_of) for customer in customers], schema
        )
        return (
            jobs.scan_offers(warehouse, scores, tables)
            .groupBy("customer_id", "offer_date")
            .count()
            .collect()
        )

    run_scan(MONTH_ENDS[0], 901)
    assert sorted(run_scan(AS_OF, 901, 902)) == [
        (901, MONTH_ENDS[0], 5),
        (902, AS_OF, 5),
    ]


def test_reapplying_load_is_idempotent(warehouse, tables):
    for load_no in (1, 2, 1):
        postings = tables[TRANSACTIONS].filter(f"transaction_id % 2 = {load_no - 1}")
        jobs.apply_postings(warehouse, postings, tables[ACCOUNTS], load_no)
    expected = activity.monthly_activity(tables[TRANSACTIONS], tables[ACCOUNTS])
    assert_same_frames(jobs.monthly_activity(warehouse).drop("last_load"), expected)


def test_single_posting_load_reads_only_its_month_partition(warehouse, tables):
    jobs.apply_postings(warehouse, tables[TRANSACTIONS], tables[ACCOUNTS], 1)
    posting = (
        tables[TRANSACTIONS]
        .join(tables[ACCOUNTS], "account_id", "left_semi")
        .orderBy("transaction_id")
        .limit(1)
    )
    table = jobs.activity_table(warehouse)
    partition = f"{posting.first().transaction_date:month_start=%Y-%m-01}"
    other_partition_files = {
        file
        for file in list_data_files(table.location)
        if file.parent.name != partition
    }
    with unreadable(other_partition_files):
        jobs.apply_postings(warehouse, posting, tables[ACCOUNTS], 2)
    assert other_partition_files and table.read().filter("last_load = 2").count() == 1


def test_unscored_customers_are_listed_with_missing_criteria(
    warehouse, tables, odd_dir
):
    unscored = dict(
        jobs.explain_customers(warehouse, tables, AS_OF)
        .table(jobs.UNSCORED_TABLE)
        .collect()
    )
    expected = (
        connect(odd_dir)
        .sql(statement("customer_scorecard"))
        .filter("score_value IS NULL")
        .fetchall()
    )
    assert unscored.keys() == {row[0] for row in expected}
    customer, missing_criteria = min(unscored.items())
    rows = jobs.look_up_customers(warehouse, [customer]).collect()
    assert (
        len(rows) == 12
        and sorted({row.criterion for row in rows if row.blocks_score})
        == missing_criteria
    )


def test_backtest_evaluates_historical_points_against_later_payments(tables, odd_dir):
    cutoff = MONTH_ENDS[0]
    outcomes_sql = f"""
        SELECT customer_id, bool_or(loan_payments.status = 'missed') FROM ({statement("loan_status")})
        JOIN loan_payments USING (application_id) WHERE due_date > '{cutoff}' AND due_date <= '{AS_OF}' GROUP BY ALL"""
    is_bad = dict(connect(odd_dir).sql(outcomes_sql).fetchall())
    scores = query_as_of(odd_dir, cutoff, "explain_customer_scores").select(
        "customer_id, metric, points, risk_grade"
    )
    bands = {
        (customer, *band)
        for customer, metric, points, grade in scores.fetchall()
        for band in [(metric, str(points)), ("risk_grade", grade)]
        if grade and customer in is_bad
    }
    n = Counter(band[1:] for band in bands)
    n_bad = Counter(band[1:] for band in bands if is_bad[band[0]])

    def compute_smoothed_shares(counts):
        return {
            key: (counts[key] + 0.5)
            / sum(counts[other] + 0.5 for other in n if other[0] == key[0])
            for key in n
        }

    good = compute_smoothed_shares(n - n_bad)
    bad = compute_smoothed_shares(n_bad)
    iv = Counter()
    for key in n:
        iv[key[0]] += (good[key] - bad[key]) * log(good[key] / bad[key])
    expected = [
        (
            *key,
            n[key],
            n_bad[key],
            n_bad[key] / n[key],
            log(good[key] / bad[key]),
            iv[key[0]],
        )
        for key in n
    ]
    assert n_bad and len(iv) == 13
    assert_same_rows(explanation.backtest(tables, cutoff, AS_OF).collect(), expected)
