"""Tests that approximate results match brute-force references within their stated error bounds."""

from bisect import bisect_left, bisect_right
from math import ceil

import numpy as np
import pytest

from lendgauge.functions.literals import create_literal_df
from lendgauge.scorecard.approximate import approx_metric_gini, approx_quantile_cuts
from lendgauge.scorecard.validation import gini_confidence
from tests import brute_force
from tests.builders import collect_by_key


@pytest.mark.parametrize("accuracy", [50, 5000])
def test_approx_quartiles_are_observed_values_within_rank_error(
    features, settings, accuracy
):
    train = features.filter("split = 'train'").collect()
    cuts = approx_quantile_cuts(features.repartition(4), settings, accuracy).collect()
    assert len(cuts) == 3 * len(settings.metrics)
    for metric, quartile, n, cut in cuts:
        values = sorted(loan[metric] for loan in train if loan[metric] is not None)
        rank_tol = n / accuracy + 1
        assert n == len(values) and cut in values
        assert (
            bisect_left(values, cut) + 1 - rank_tol
            <= ceil(quartile * n / 4)
            <= bisect_right(values, cut) + rank_tol
        )


@pytest.mark.parametrize("bins", [10, 200])
def test_binned_gini_is_within_error_bound(features, settings, bins):
    one_year_without_defaults = features.filter("year(loan_date) != 1996 or not is_bad")
    loans = one_year_without_defaults.collect()
    estimates = approx_metric_gini(one_year_without_defaults, settings, bins).collect()
    assert len(estimates) == 4 * len(settings.metrics)
    for metric, year, n, n_bad, gini in estimates:
        rows = [
            (loan[metric], loan.is_bad) for loan in loans if loan.loan_date.year == year
        ]
        labels = [is_bad for value, is_bad in rows if value is not None]
        assert (n, n_bad) == (len(labels), sum(labels))
        assert gini == pytest.approx(brute_force.gini(rows), abs=1.2 / bins)


def test_gini_standard_error_matches_stratified_bootstrap(spark):
    rng = np.random.default_rng(6)
    good = rng.integers(3, 12, 60)
    bad = rng.integers(0, 8, 7)

    def bootstrap_gini():
        return np.sign(
            np.subtract.outer(rng.choice(good, len(good)), rng.choice(bad, len(bad)))
        ).mean()

    rows = [
        ("mixed", float(score), is_bad)
        for scores, is_bad in ((good, False), (bad, True))
        for score in scores
    ]
    rows += [
        ("separated", 2.0, False),
        ("separated", 1.0, True),
        ("all good", 1.0, False),
    ]
    actual = collect_by_key(
        gini_confidence(
            create_literal_df(spark, rows, "split string, score double, is_bad boolean")
        ),
        "split",
    )

    assert actual["mixed"].standard_error == pytest.approx(
        np.std([bootstrap_gini() for _ in range(20_000)]), rel=0.02
    )
    assert actual["mixed"].gini_low == pytest.approx(
        actual["mixed"].gini - 1.96 * actual["mixed"].standard_error
    )
    assert actual["separated"] == ("separated", 2, 1, 1.0, 0.0, 1.0, 1.0)
    assert actual["all good"] == ("all good", 1, 0, None, None, None, None)
