from dataclasses import replace
from fractions import Fraction

import pytest

from lendgauge.functions.literals import create_literal_df
from lendgauge.scorecard.explanation import compute_decline_reasons, explain_scores
from lendgauge.scorecard.model import Band, Calibration, KeptMetric, Outcomes, Scorecard
from lendgauge.scorecard.scoring import with_scores
from lendgauge.scorecard.settings import Candidate
from tests.builders import collect_by_key

# Both metrics average 60 points.
BANDS = (Band(1.0, Outcomes(5, 0), 100), Band(None, Outcomes(4, 2), 10))
SCORECARD = Scorecard(
    metrics=(
        KeptMetric(
            Candidate("burden", "income", window_metric=True),
            Fraction(2, 5),
            BANDS,
            null_band=1,
        ),
        KeptMetric(Candidate("arrears", "payment"), Fraction(1, 5), BANDS, null_band=1),
    ),
    criteria=("income", "payment", "unused"),
    calibration=Calibration(
        6, {"A": 80.0, "B": 70.0, "C": 60.0, "D": 40.0}, 0.5, Outcomes(9, 2), {}
    ),
)


@pytest.fixture(scope="module")
def loans(spark):
    rows = [
        ("on the cut", 3.0, 1.0, 1.0),
        ("no history", 0.0, -1e9, 0.0),
        ("unknown", 6.0, None, None),
        ("in arrears", 6.0, 0.5, 1e9),
    ]
    return create_literal_df(
        spark,
        rows,
        "loan_id string, months_observed double, burden double, arrears double",
    )


def test_points_scores_and_grades(loans):
    scored = with_scores(loans, SCORECARD)
    assert scored.drop("months_observed", "burden", "arrears").collect() == [
        ("on the cut", 73.33, 100, None, 82.22, "A", True),
        ("no history", 60, 100, None, 73.33, "B", True),
        ("unknown", 35, 10, None, 26.67, "E", False),
        ("in arrears", 80, 10, None, 56.67, "D", False),
    ]


def test_grade_uses_unrounded_score(loans):
    thresholds = SCORECARD.calibration.thresholds | {"C": 56.67}
    adjusted_scorecard = replace(
        SCORECARD, calibration=replace(SCORECARD.calibration, thresholds=thresholds)
    )
    loan = collect_by_key(with_scores(loans, adjusted_scorecard), "loan_id")[
        "in arrears"
    ]
    assert (loan.score, loan.grade, loan.approved) == (56.67, "D", False)


def test_contributions_sum_to_score(loans):
    totals = (
        explain_scores(loans, SCORECARD).groupBy("loan_id", "score").sum("contribution")
    )
    for _, score, total in totals.collect():
        assert total == pytest.approx(score, abs=0.005)


def test_decline_reasons_are_ranked_by_points_lost(loans):
    assert sorted(compute_decline_reasons(loans, SCORECARD).collect()) == [
        ("in arrears", "D", 1, "arrears", "> 1", 30),
        ("unknown", "E", 1, "burden", "> 1", 30),
        ("unknown", "E", 2, "arrears", "> 1", 30),
    ]
