"""Outcome rates by segment, for several groupings of the same DataFrame."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendgauge.functions.columns import aliased_columns, explode_structs, named_struct
from lendgauge.functions.literals import literal
from lendgauge.operators.gini import OUTCOME_COUNTS


def bad_rates_by(
    df: DataFrame, groupings: Mapping[str, str], name_col: str, value_col: str
) -> DataFrame:
    """Compute `n`, `n_bad` and `bad_rate` for each value of each named grouping expression, in a single scan."""
    segments = (
        named_struct(**{name_col: literal(name), value_col: expr})
        for name, expr in groupings.items()
    )
    return (
        df.selectExpr("is_bad", explode_structs(*segments))
        .groupBy(name_col, value_col)
        .agg(*aliased_columns(**OUTCOME_COUNTS))
        .selectExpr("*", "n_bad / n as bad_rate")
    )
