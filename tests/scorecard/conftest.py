from datetime import date
from random import Random

import pytest

from lendgauge.functions.literals import create_literal_df
from lendgauge.scorecard.fit import ScorecardFit
from lendgauge.scorecard.settings import Candidate, FitSettings
from lendgauge.sources.scratch import materialize


@pytest.fixture(scope="package")
def settings():
    return FitSettings(
        candidates=(
            Candidate("burden", "income", window_metric=True, label_decimals=2),
            Candidate("echo", "income"),
            Candidate("has_savings", "balance", is_flag=True),
            Candidate("left", "other", is_flag=True),
            Candidate("right", "other", is_flag=True),
        )
    )


@pytest.fixture(scope="package")
def features(spark):
    """Generate synthetic loan features with known risk drivers.

    Default risk increases with `burden`, decreases with savings, and increases when `left` and `right` differ
    (an XOR interaction). `echo` is a noisy copy of `burden`.
    """
    rng = Random(5)

    def make_loan(loan_id):
        burden, savings, left, right = round(rng.random(), 3), *(
            rng.randint(0, 1) for _ in range(3)
        )
        is_bad = rng.random() < 0.45 * burden + 0.15 * (1 - savings) + 0.35 * (
            left != right
        )
        day = date(1995 + loan_id // 600, 1 + loan_id % 12, 1)
        metrics = (
            None if loan_id % 40 == 0 else burden,
            burden + rng.gauss(0, 0.25),
            savings,
            left,
            right,
        )
        return (
            loan_id,
            day,
            "test" if day.year == 1998 else "train",
            is_bad,
            "A",
            rng.choice([2.5, 11.99]),
            *metrics,
        )

    schema = """
        loan_id bigint, loan_date date, split string, is_bad boolean, status string, months_observed double,
        burden double, echo double, has_savings int, left int, right int"""
    return materialize(
        create_literal_df(spark, map(make_loan, range(2400)), schema), "features"
    )


@pytest.fixture(scope="package")
def fit(features, settings):
    return ScorecardFit(features, settings)
