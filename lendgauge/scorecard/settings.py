"""Candidate metrics and settings for fitting a scorecard."""

from dataclasses import dataclass
from fractions import Fraction

GRADES = ("A", "B", "C", "D", "E")
APPROVED_GRADES = ("A", "B", "C")
SPLITS = ("train", "test")
SAFEST_POINTS = 100
RISKIEST_POINTS = 10


@dataclass(frozen=True)
class Candidate:
    """A feature table column that is eligible for the scorecard.

    Attributes:
        window_metric: whether points are shrunk toward the mean, more strongly when fewer ledger months were observed.
        is_flag: whether the metric is binary (0 or 1) and banded by value rather than by quartile.
        label_decimals: the number of decimal places used to display band edges.
    """

    name: str
    criterion: str
    window_metric: bool = False
    is_flag: bool = False
    label_decimals: int = 0


# Ties between metrics go to the one listed first. Gender is deliberately excluded.
CANDIDATES = (
    Candidate("penalty_events", "payment", window_metric=True),
    Candidate("negative_balance_events", "payment", window_metric=True),
    Candidate("dti", "income", window_metric=True, label_decimals=2),
    Candidate("income_sources", "income"),
    Candidate("monthly_inflow", "income"),
    Candidate("balance_volatility", "balance", window_metric=True, label_decimals=2),
    Candidate("min_balance", "balance", window_metric=True),
    Candidate("balance_trend", "balance", label_decimals=2),
    Candidate("spend_to_income", "balance", label_decimals=2),
    Candidate("history_months", "relationship"),
    Candidate("has_card", "relationship", is_flag=True),
    Candidate("joint_account", "relationship", is_flag=True),
    Candidate("age_at_loan", "demographics"),
    Candidate("district_unemployment", "demographics"),
)


@dataclass(frozen=True)
class FitSettings:
    """Candidate metrics and hyperparameters for a scorecard fit.

    Attributes:
        min_strength: the minimum absolute Gini required to select a metric.
        max_correlation: the absolute rank correlation at or above which two metrics are treated as duplicates.
        shrink_ks: the shrinkage constants to try, in order. Each is the number of months of history at which a
            window metric's points are shrunk halfway to the mean.
    """

    candidates: tuple[Candidate, ...] = CANDIDATES
    min_strength: Fraction = Fraction(1, 10)
    max_correlation: float = 0.5
    shrink_ks: tuple[int, ...] = (3, 6, 12)

    @property
    def metrics(self) -> list[str]:
        """The candidate metric names."""
        return [candidate.name for candidate in self.candidates]

    @property
    def criteria(self) -> tuple[str, ...]:
        """The distinct criteria, in order of first appearance."""
        return tuple(
            dict.fromkeys(candidate.criterion for candidate in self.candidates)
        )


DEFAULT_FIT_SETTINGS = FitSettings()
