import pytest

from lendgauge.errors import LendgaugeError
from lendgauge.functions.literals import create_literal_df
from lendgauge.plans import stages
from lendgauge.plans.book import LoanBook
from lendgauge.plans.rescoring import rescore
from lendgauge.queries.scoring import rescore_late_arrivals
from lendgauge.queries.sql import statement
from lendgauge.scorecard.scoring import with_scores
from tests.builders import collect_by_key
from tests.compare import assert_same_rows, connect
from tests.shapes import collect_and_validate

ARRIVALS_SQL = "SELECT DISTINCT trans_id, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM raw_ledger"
IS_LATE = "received_on >= trans_date + days_before"


def test_initial_scores_exclude_late_arriving_rows(
    spark, odd_dir, warehouse, as_if_large
):
    book = LoanBook.read(spark, odd_dir)
    conn = connect(odd_dir)
    join_sql = (
        f"({statement('lookback_window')}) JOIN ({ARRIVALS_SQL}) USING (trans_id)"
    )
    n_late = dict(
        conn.sql(
            f"SELECT loan_id, count(*) FILTER ({IS_LATE}) FROM {join_sql} GROUP BY ALL"
        ).fetchall()
    )
    rows = conn.sql(
        statement(
            "loan_features", lookback_window=f"FROM {join_sql} WHERE NOT {IS_LATE}"
        )
    ).fetchall()
    initial_features = create_literal_df(
        spark, rows, book.features.schema.toDDL().replace("NOT NULL", "")
    )
    initial_scores = collect_by_key(
        with_scores(initial_features, book.fit.scorecard), "loan_id"
    )

    def build_expected_row(loan):
        prior = initial_scores.get(loan.loan_id)
        score, grade, changed = (
            (prior.score, prior.grade, prior.approved != loan.approved)
            if prior
            else [None] * 3
        )
        return (
            loan.loan_id,
            n_late[loan.loan_id],
            score,
            grade,
            loan.score,
            loan.grade,
            changed,
        )

    expected = [build_expected_row(loan) for loan in book.scored.collect()]
    assert {row[-1] for row in expected} == {True, False, None}
    assert_same_rows(
        collect_and_validate(
            "rescore_late_arrivals", rescore_late_arrivals(spark, odd_dir)
        ),
        expected,
    )

    stages.load_tables(warehouse, odd_dir)
    stages.store_features(warehouse, book.features)
    stages.release_fit(warehouse, book.fit)
    for _ in range(2):
        assert_same_rows(rescore(warehouse).collect(), expected)


def test_rejects_ledger_without_arrival_timestamps(warehouse, extracts_dir):
    stages.load_extracts(warehouse, extracts_dir)
    with pytest.raises(LendgaugeError, match="received_at"):
        rescore(warehouse)
