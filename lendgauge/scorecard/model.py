"""Fitted scorecard model: the few dozen constants needed for scoring, and their serialization to tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession

from lendgauge.concurrency import map_concurrently
from lendgauge.functions.literals import create_literal_df
from lendgauge.scorecard.settings import APPROVED_GRADES, GRADES, Candidate

EVIDENCE = "metric_evidence"
CORRELATIONS = "metric_correlation"
BANDS = "scorecard_band"
WEIGHTS = "scorecard_weight"
CRITERION_WEIGHTS = "criterion_weight"
PARAMETERS = "scorecard_param"

# The stored tables have additional columns after these so that a model can be reloaded losslessly.
BAND_COLUMNS = (
    "metric band lower_edge upper_edge points bad_rate n_train takes_nulls".split()
)
WEIGHT_COLUMNS = "metric criterion strength weight criterion_weight null_band window_metric avg_points".split()


@dataclass(frozen=True)
class Outcomes:
    """Loan and default counts for a group of loans."""

    n: int = 0
    n_bad: int = 0

    @classmethod
    def total(cls, rows: Sequence[Row], count_col: str = "n") -> "Outcomes":
        """Sum the `<count_col>` and `<count_col>_bad` columns of aggregated rows."""
        return cls(
            sum(row[count_col] for row in rows),
            sum(row[f"{count_col}_bad"] for row in rows),
        )

    def __add__(self, other: "Outcomes") -> "Outcomes":
        return Outcomes(self.n + other.n, self.n_bad + other.n_bad)

    def __sub__(self, other: "Outcomes") -> "Outcomes":
        return Outcomes(self.n - other.n, self.n_bad - other.n_bad)

    def gini(self, net_pairs: Iterable[Decimal]) -> Fraction | None:
        """Return the exact Gini from partial sums of `net_pairs`, or None unless both classes are present."""
        n_pairs = self.n_bad * (self.n - self.n_bad)
        return Fraction(sum(map(int, net_pairs)), n_pairs) if n_pairs else None

    @property
    def bad_rate(self) -> Fraction:
        """The default rate, as an exact fraction so that equality comparisons are reliable."""
        return Fraction(self.n_bad, self.n)


@dataclass(frozen=True)
class Band:
    """A bin from the previous band's edge (exclusive) to `upper_edge` (inclusive; None for the last band)."""

    upper_edge: float | None
    outcomes: Outcomes
    points: int | None = None


@dataclass(frozen=True)
class KeptMetric:
    """A metric selected for the scorecard. `strength` is its absolute training Gini."""

    candidate: Candidate
    strength: Fraction
    bands: tuple[Band, ...]
    null_band: int

    @property
    def name(self) -> str:
        """The metric's column name in the feature table."""
        return self.candidate.name

    @property
    def cuts(self) -> list[float]:
        """The cut points between bands, in ascending order."""
        return [band.upper_edge for band in self.bands[:-1]]

    @property
    def avg_points(self) -> Fraction:
        """The mean points across the training loans."""
        return Fraction(
            sum(b.points * b.outcomes.n for b in self.bands),
            sum(b.outcomes.n for b in self.bands),
        )


def compute_weights(metrics: Sequence[KeptMetric]) -> dict[str, Fraction]:
    """Compute each metric's weight as its share of the total strength."""
    total_strength = sum(metric.strength for metric in metrics)
    return {metric.name: metric.strength / total_strength for metric in metrics}


def filter_by_criterion(
    metrics: Sequence[KeptMetric], criterion: str
) -> list[KeptMetric]:
    """Return the metrics that belong to `criterion`."""
    return [metric for metric in metrics if metric.candidate.criterion == criterion]


@dataclass(frozen=True)
class Calibration:
    """Parameters that map points to grades, with the resulting training statistics."""

    shrink_k: int
    thresholds: Mapping[str, float]
    train_gini: float
    train: Outcomes
    train_grade_counts: Mapping[str, int]

    @property
    def approve_cutoff(self) -> float:
        """The minimum score required for approval."""
        return self.thresholds[APPROVED_GRADES[-1]]

    def parameters(self) -> dict[str, float]:
        """Flatten the calibration into a dict of numeric parameters."""
        return {
            "shrink_k": self.shrink_k,
            "approve_cutoff": self.approve_cutoff,
            **{
                f"grade_{grade}": threshold
                for grade, threshold in self.thresholds.items()
            },
            "train_gini": self.train_gini,
            "portfolio_bad_rate": float(self.train.bad_rate),
            "n_train": self.train.n,
            "n_train_bad": self.train.n_bad,
            **{
                f"n_train_grade_{grade}": count
                for grade, count in self.train_grade_counts.items()
            },
        }

    @classmethod
    def from_parameters(cls, params: Mapping[str, float]) -> "Calibration":
        """Rebuild a calibration from the output of `parameters()`."""
        return cls(
            shrink_k=int(params["shrink_k"]),
            thresholds={grade: params[f"grade_{grade}"] for grade in GRADES[:-1]},
            train_gini=params["train_gini"],
            train=Outcomes(int(params["n_train"]), int(params["n_train_bad"])),
            train_grade_counts={
                grade: int(params[f"n_train_grade_{grade}"]) for grade in GRADES
            },
        )


@dataclass(frozen=True)
class Scorecard:
    """The selected metrics in candidate order, all criteria (even those with no metrics), and the calibration."""

    metrics: tuple[KeptMetric, ...]
    criteria: tuple[str, ...]
    calibration: Calibration

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the scorecard to four small DataFrames, keyed by table name."""
        parameters = self.calibration.parameters().items()
        return {
            BANDS: build_band_table(spark, self.metrics),
            WEIGHTS: build_weight_table(spark, self.metrics),
            CRITERION_WEIGHTS: build_criterion_table(
                spark, self.metrics, self.criteria
            ),
            PARAMETERS: create_literal_df(
                spark, parameters, "param_name string, param_value double"
            ),
        }

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> "Scorecard":
        """Rebuild a scorecard from the output of `tables()`."""
        band_rows, weight_rows, criterion_rows, parameter_rows = map_concurrently(
            tables[BANDS].sparkSession,
            lambda name: tables[name].collect(),
            [BANDS, WEIGHTS, CRITERION_WEIGHTS, PARAMETERS],
        )
        metrics = [
            KeptMetric(
                Candidate(
                    row.metric,
                    row.criterion,
                    row.window_metric,
                    row.is_flag,
                    row.label_decimals,
                ),
                Fraction(row.exact_strength),
                tuple(
                    Band(
                        band.upper_edge, Outcomes(band.n_train, band.n_bad), band.points
                    )
                    for band in sorted(band_rows, key=lambda band: band.band)
                    if band.metric == row.metric
                ),
                row.null_band,
            )
            for row in sorted(weight_rows, key=lambda row: row.position)
        ]
        criteria = (
            row.criterion
            for row in sorted(criterion_rows, key=lambda row: row.position)
        )
        return cls(
            tuple(metrics),
            tuple(criteria),
            Calibration.from_parameters(dict(parameter_rows)),
        )


def build_band_table(spark: SparkSession, metrics: Sequence[KeptMetric]) -> DataFrame:
    """Build one row per metric and band. Lower edges are exclusive, upper edges inclusive, and null is unbounded."""
    rows = [
        {
            "metric": metric.name,
            "band": band_index,
            "lower_edge": lower_edge,
            "upper_edge": band.upper_edge,
            "points": band.points,
            "bad_rate": float(band.outcomes.bad_rate),
            "n_train": band.outcomes.n,
            "takes_nulls": band_index == metric.null_band,
            "n_bad": band.outcomes.n_bad,
        }
        for metric in metrics
        for band_index, (lower_edge, band) in enumerate(
            zip([None, *metric.cuts], metric.bands, strict=True)
        )
    ]
    schema = """
        metric string, band int, lower_edge double, upper_edge double, points int,
        bad_rate double, n_train bigint, takes_nulls boolean, n_bad bigint"""
    return create_literal_df(spark, rows, schema)


def build_weight_table(spark: SparkSession, metrics: Sequence[KeptMetric]) -> DataFrame:
    """Build one row per metric with its weight and other scoring constants."""
    weights = compute_weights(metrics)
    rows = [
        {
            "metric": metric.name,
            "criterion": metric.candidate.criterion,
            "strength": float(metric.strength),
            "weight": float(weights[metric.name]),
            "criterion_weight": _compute_criterion_weight(
                metrics, metric.candidate.criterion
            ),
            "null_band": metric.null_band,
            "window_metric": metric.candidate.window_metric,
            "avg_points": float(metric.avg_points),
            "exact_strength": str(metric.strength),
            "is_flag": metric.candidate.is_flag,
            "label_decimals": metric.candidate.label_decimals,
            "position": position,
        }
        for position, metric in enumerate(metrics)
    ]
    schema = """
        metric string, criterion string, strength double, weight double,
        criterion_weight double, null_band int, window_metric boolean,
        avg_points double, exact_strength string, is_flag boolean, label_decimals int, position int"""
    return create_literal_df(spark, rows, schema)


def build_criterion_table(
    spark: SparkSession, metrics: Sequence[KeptMetric], criteria: Sequence[str]
) -> DataFrame:
    """Build one row per criterion with its weight, which is 0 if none of its metrics was selected."""
    rows = [
        (criterion, _compute_criterion_weight(metrics, criterion), position)
        for position, criterion in enumerate(criteria)
    ]
    return create_literal_df(
        spark, rows, "criterion string, weight double, position int"
    )


def _compute_criterion_weight(metrics: Sequence[KeptMetric], criterion: str) -> float:
    weights = compute_weights(metrics)
    return float(
        sum(weights[metric.name] for metric in filter_by_criterion(metrics, criterion))
    )
