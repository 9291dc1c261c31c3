"""Metric selection and monotonic binning.

These steps are inherently sequential and run on the driver. They use Spark aggregates whose size is independent of
the number of loans: a few counts per metric and one correlation per pair of metrics.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from lendgauge.scorecard.model import Band, KeptMetric, Outcomes
from lendgauge.scorecard.settings import (
    RISKIEST_POINTS,
    SAFEST_POINTS,
    Candidate,
    FitSettings,
)

SELECTED = "selected"
WEAK = "dropped_weak"
DUPLICATE = "dropped_duplicate"


@dataclass(frozen=True)
class MetricProfile:
    """Training statistics for a candidate metric: its Gini, unpooled bands and outcome counts for null values.

    `gini_all` and `quartile_rates` are for reporting only. `gini_all` includes test loans, so fitting must not use it.
    """

    candidate: Candidate
    gini: Fraction | None
    bands: tuple[Band, ...]
    missing: Outcomes
    gini_all: Fraction | None = None
    quartile_rates: tuple[Fraction, ...] = ()

    @property
    def strength(self) -> Fraction | None:
        """The metric's discriminatory power, measured as the absolute Gini."""
        return None if self.gini is None else abs(self.gini)


@dataclass(frozen=True)
class SelectionResult:
    """The selection result for a candidate. For a duplicate, `twin` is the stronger metric it correlates with."""

    verdict: str
    twin: str | None = None
    twin_spearman: float | None = None


def select_metrics(
    profiles: Sequence[MetricProfile],
    correlations: Mapping[frozenset[str], float],
    settings: FitSettings,
) -> dict[str, SelectionResult]:
    """Select or drop each metric, strongest first. Correlation is checked only against metrics already selected."""
    results: dict[str, SelectionResult] = {}
    for profile in sorted(
        profiles, key=lambda profile: (profile.gini is None, -(profile.strength or 0))
    ):
        name = profile.candidate.name
        duplicate_results = (
            SelectionResult(DUPLICATE, other_name, spearman)
            for other_name, result in results.items()
            if result.verdict == SELECTED
            and abs(spearman := correlations[frozenset((name, other_name))])
            >= settings.max_correlation
        )
        meets_min_strength = profile.gini and profile.strength >= settings.min_strength
        results[name] = (
            next(duplicate_results, SelectionResult(SELECTED))
            if meets_min_strength
            else SelectionResult(WEAK)
        )
    return results


def band_metric(profile: MetricProfile) -> KeptMetric | None:
    """Build monotonic bands for a metric and assign points. Return None if pooling leaves a single band.

    Null values are assigned to the highest-risk end of the range, as indicated by the sign of the Gini.
    """
    bands = list(profile.bands)
    null_index = -1 if profile.gini > 0 else 0
    bands[null_index] = replace(
        bands[null_index], outcomes=bands[null_index].outcomes + profile.missing
    )
    bands = pool_adjacent_violators(bands)
    if len(bands) == 1:
        return None
    return KeptMetric(
        profile.candidate,
        profile.strength,
        assign_points(bands),
        null_index % len(bands),
    )


def pool_adjacent_violators(bands: Sequence[Band]) -> list[Band]:
    """Apply isotonic regression to the default rate, inferring the direction from the first and last bands.

    Adjacent bands with equal rates are not merged.
    """
    direction = -1 if _is_bad_rate_decreasing(bands) else 1
    pooled: list[Band] = []
    for band in bands:
        while (
            pooled
            and direction * (band.outcomes.bad_rate - pooled[-1].outcomes.bad_rate) < 0
        ):
            band = replace(band, outcomes=band.outcomes + pooled.pop().outcomes)
        pooled.append(band)
    return pooled


def assign_points(bands: Sequence[Band]) -> tuple[Band, ...]:
    """Assign evenly spaced points to monotonic bands, decreasing from the safest band to the riskiest."""
    step = Fraction(SAFEST_POINTS - RISKIEST_POINTS, len(bands) - 1)
    start, increment = (
        (RISKIEST_POINTS, step)
        if _is_bad_rate_decreasing(bands)
        else (SAFEST_POINTS, -step)
    )
    return tuple(
        replace(band, points=round(start + index * increment))
        for index, band in enumerate(bands)
    )


def _is_bad_rate_decreasing(bands: Sequence[Band]) -> bool:
    return bands[0].outcomes.bad_rate > bands[-1].outcomes.bad_rate
