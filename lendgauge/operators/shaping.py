"""Helpers for reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from lendgauge.functions.columns import explode_structs, named_struct
from lendgauge.functions.literals import literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Merge one-row DataFrames with different columns into a single row."""
    combined_df = union_by_name(summaries)
    return combined_df.selectExpr(
        *(f"max(`{name}`) as `{name}`" for name in combined_df.columns)
    )


def unpivot_numeric(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot `value_cols` to long format: `id_cols`, the column name in `name_col`, and its `value` as a double."""
    structs = (
        named_struct(**{name_col: literal(column)}, value=f"double(`{column}`)")
        for column in value_cols
    )
    return df.selectExpr(*id_cols, explode_structs(*structs))


def select_with_barrier(
    df: DataFrame, passthrough_cols: Sequence[str], **expressions: str
) -> DataFrame:
    """Select `passthrough_cols` and `expressions`, so that later filters and joins do not re-evaluate the expressions.

    Predicate pushdown inlines a column's expression into every pushed predicate, which repeats expensive work such
    as text parsing. The optimizer cannot push a predicate below the generator that produces its column.
    """
    return df.selectExpr(
        *passthrough_cols, explode_structs(named_struct(**expressions))
    )
