from datetime import date
from decimal import Decimal

import pytest

from lendgauge.functions.literals import create_literal_df
from lendgauge.queries import retail as queries
from lendgauge.retail import credit_sample
from lendgauge.retail.criteria import CRITERIA, with_points
from lendgauge.retail.scorecard import combine_points
from tests.builders import with_ids, write_tables

DAY = date(2026, 1, 1)


def compute_composite_score(spark, *points_per_criterion):
    customer = {"customer_id": 1}
    for (criterion, names), points in zip(
        CRITERIA.items(), points_per_criterion, strict=True
    ):
        customer |= {
            f"has_{criterion}": bool(points),
            **dict.fromkeys(names),
            **dict(zip(names, points, strict=False)),
        }
    schema = ", ".join(
        f"{name} {'boolean' if name.startswith('has_') else 'int'}" for name in customer
    )
    [row] = combine_points(create_literal_df(spark, [customer], schema)).collect()
    return (
        row.composite_score and float(row.composite_score),
        row.score_value,
        row.risk_grade,
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        (
            [(100, 100), (40, 60, 100), (10, 70, 70), (40, 100), (70, 40)],
            (74.17, 708, "B"),
        ),
        ([(), (70, 100, 55), (70, 10, 40), (70, 100), (10, 55)], (59.23, 626, "C")),
        (
            [(100, 100), (100, 100, 100), (70, 70, 70), (40, 40), (20, 55)],
            (81.75, 750, "B"),
        ),
        ([(100, 100), (), (70, 70, 70), (40, 40), (10, 55)], (None, None, None)),
    ],
    ids=[
        "all criteria",
        "never borrowed",
        "rounds up to the next grade's edge",
        "no income",
    ],
)
def test_criteria_combine_into_score_and_grade(spark, points, expected):
    assert compute_composite_score(spark, *points) == expected


def test_quartile_ties_are_broken_by_customer_id(spark):
    df = create_literal_df(
        spark,
        [(n, 5, None) for n in range(10)],
        "customer_id int, age_gap int, pct_of_range int",
    )
    rows = sorted(with_points(df, ["demographics"]).collect())
    assert [row.points_age for row in rows] == [
        100,
        100,
        100,
        70,
        70,
        70,
        40,
        40,
        10,
        10,
    ]
    assert {row.points_amount_range for row in rows} == {55}


def test_score_uses_unrounded_on_time_payment_rate(spark, tmp_path):
    rows = [
        {"application_id": 1, "due_date": DAY, "status": status}
        for status in ["on_time"] * 1519 + ["late"] * 80
    ]
    loan = {
        "application_id": 1,
        "customer_id": 1,
        "principal_amount": Decimal(1),
        "disbursement_date": DAY,
    }
    tables_dir = write_tables(
        tmp_path,
        retail_customers=[{"customer_id": 1, "date_of_birth": DAY}],
        loan_applications=[loan],
        loan_payments=with_ids("payment_id", rows),
    )
    assert queries.payment_behavior(spark, tables_dir).collect() == [
        (1, Decimal("95.00"), 100, 0, 100)
    ]
    assert (
        queries.customer_scorecard(spark, tables_dir).first().payment_behavior_points
        == (70 + 100) / 2
    )


def test_reads_labelled_applications_from_text_file(spark, tmp_path):
    # Synthetic input: one complete line, one blank line and one truncated line.
    line = "A11 6 x x 1169 x A75 4 x x x x 67 x x x x x x x 2"
    (tmp_path / "sample.data").write_text(f" {line}\r\n\n{line[:20]}\n")
    valid_df = credit_sample.get_valid_records(
        credit_sample.read_lines(spark, str(tmp_path))
    )
    assert valid_df.drop("line_id").collect() == [
        (6, 1169, 67, True, "A11", "A75", "4")
    ]
