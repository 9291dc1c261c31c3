"""Brute-force reference implementations of statistics, for small inputs."""

from collections.abc import Iterable, Sequence
from statistics import correlation, fmean


def gini(rows: Iterable[tuple[float | None, bool]]) -> float | None:
    """Compute the Gini coefficient as P(bad > good) - P(bad < good) over all pairs of non-null bad and good values."""
    non_null_rows = [(value, is_bad) for value, is_bad in rows if value is not None]
    bad, good = (
        [value for value, is_bad in non_null_rows if is_bad == outcome]
        for outcome in (True, False)
    )
    return fmean((b > g) - (b < g) for b in bad for g in good) if bad and good else None


def spearman(
    x_values: Sequence[float | None], y_values: Sequence[float | None]
) -> float:
    pairs = [pair for pair in zip(x_values, y_values, strict=True) if None not in pair]
    columns = list(zip(*pairs, strict=True))
    if not pairs or any(len(set(column)) < 2 for column in columns):
        return 0.0
    return correlation(
        *(
            [sum(v < x for v in column) + column.count(x) / 2 for x in column]
            for column in columns
        )
    )
