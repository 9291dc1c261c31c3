from fractions import Fraction

import pytest

from lendgauge.scorecard.explanation import format_band_labels
from lendgauge.scorecard.model import Band, KeptMetric, Outcomes, compute_weights
from lendgauge.scorecard.selection import (
    DUPLICATE,
    SELECTED,
    WEAK,
    SelectionResult,
    MetricProfile,
    band_metric,
    select_metrics,
)
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, Candidate

NO_LOANS = Outcomes()


def make_profile(name="metric", gini="1/2", defaults=(), missing=NO_LOANS):
    """Build a metric profile with four loans per band."""
    edges = [*map(float, range(1, len(defaults))), None]
    bands = tuple(
        Band(edge, Outcomes(4, n_bad))
        for edge, n_bad in zip(edges, defaults, strict=False)
    )
    return MetricProfile(
        Candidate(name, "income"), gini and Fraction(gini), bands, missing
    )


@pytest.mark.parametrize(
    ("defaults", "cuts", "points"),
    [
        ((0, 1, 2, 3), [1, 2, 3], [100, 70, 40, 10]),
        ((3, 2, 1, 0), [1, 2, 3], [10, 40, 70, 100]),
        ((0, 1, 2), [1, 2], [100, 55, 10]),
        ((1, 1, 3), [1, 2], [100, 55, 10]),
        ((1, 0, 3), [2], [100, 10]),
        ((2, 3, 0, 4), [3], [100, 10]),
        ((2, 4, 0, 2), [1, 3], [100, 55, 10]),
    ],
)
def test_bands_are_merged_until_bad_rate_is_monotonic(defaults, cuts, points):
    metric = band_metric(make_profile(defaults=defaults))
    assert (metric.cuts, [band.points for band in metric.bands]) == (cuts, points)


def test_single_band_metric_is_dropped():
    assert band_metric(make_profile(defaults=(2,))) is None


@pytest.mark.parametrize(
    ("gini", "defaults", "null_band"), [("1/2", (0, 2), 1), ("-1/2", (2, 0), 0)]
)
def test_null_values_are_assigned_to_highest_risk_band(gini, defaults, null_band):
    metric = band_metric(
        make_profile(gini=gini, defaults=defaults, missing=Outcomes(2, 1))
    )
    assert metric.null_band == null_band
    assert metric.bands[null_band].outcomes == Outcomes(6, 3)
    assert metric.avg_points == 46


def test_correlation_filter_only_compares_against_selected_metrics():
    ginis = {
        "unknown": None,
        "weak": "-99/1000",
        "third": "1/10",
        "first": "-1/2",
        "second": "1/2",
    }
    correlations = {
        ("first", "second"): -0.5,
        ("second", "third"): 0.9,
        ("first", "third"): 0.49,
    }
    profiles = [make_profile(name, gini) for name, gini in ginis.items()]
    results = select_metrics(
        profiles,
        {frozenset(pair): r for pair, r in correlations.items()},
        DEFAULT_FIT_SETTINGS,
    )
    assert list(results.items()) == [
        ("first", SelectionResult(SELECTED)),
        ("second", SelectionResult(DUPLICATE, "first", -0.5)),
        ("third", SelectionResult(SELECTED)),
        ("weak", SelectionResult(WEAK)),
        ("unknown", SelectionResult(WEAK)),
    ]


def test_weights_are_proportional_to_absolute_gini():
    metrics = [
        band_metric(make_profile("a", "-2/5", (2, 0))),
        band_metric(make_profile("b", "1/5", (0, 2))),
    ]
    assert compute_weights(metrics) == {"a": Fraction(2, 3), "b": Fraction(1, 3)}


def test_labels_round_half_away_from_zero_and_preserve_negative_sign():
    bands = tuple(Band(edge, NO_LOANS) for edge in (-0.004, 1.005, None))
    metric = KeptMetric(
        Candidate("trend", "balance", label_decimals=2), Fraction(1), bands, 0
    )
    assert format_band_labels(metric) == ["≤ -0.00", "> -0.00 to ≤ 1.01", "> 1.01"]
