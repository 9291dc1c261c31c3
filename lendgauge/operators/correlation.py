"""Correlation coefficients."""

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from lendgauge.functions.columns import aliased_columns
from lendgauge.functions.literals import literal, nested_literal, create_literal_df
from lendgauge.operators.ranking import with_running_totals
from lendgauge.operators.shaping import unpivot_numeric, union_by_name
from lendgauge.operators.skew import salted_join
from lendgauge.operators.totals import collect_aggregates


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs. It is null if either is constant, where `corr` raises."""
    args = f"{x}, {y}"
    return f"try_divide(regr_sxy({args}), sqrt(regr_sxx({args}) * regr_syy({args})))"


class RankCorrelation:
    """Pairwise Spearman correlation of numeric `columns`, using the rows where both values are non-null.

    Ties get their average rank. `key` must be unique. If the columns that may contain nulls are known, pass them as
    `nullable_columns` to save a scan.

    A column's ranks depend on the other column in a pair only through that column's nulls. Each column is therefore ranked
    in a single sort over several `populations`: all rows, and the non-null rows of each nullable column.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        key: str,
        nullable_columns: Collection[str] | None = None,
    ):
        self._rows = df
        self._columns = list(columns)
        self._key = key
        if nullable_columns is None:
            has_nulls = collect_aggregates(
                df, **{column: f"max(`{column}` is null)" for column in columns}
            )
            nullable_columns = list(filter(has_nulls.get, columns))
        self._incomplete = [column for column in columns if column in nullable_columns]

    @property
    def populations(self) -> dict[str, str]:
        """A mapping from each population's count column (`n` for all rows) to the SQL predicate that selects its rows."""
        return {"n": "true"} | {
            f"n{i}": f"`{column}` is not null"
            for i, column in enumerate(self._incomplete)
        }

    def matrix(
        self, ranked_values: DataFrame | None = None, name_col: str = "name"
    ) -> DataFrame:
        """Return `column_a`, `column_b` (later in `columns`), `n` and `spearman`, which is 0 if either is constant.

        Pass precomputed `ranked_values` to skip the sort: one row per column name (`name_col`) and `value`, with the
        running totals of the `populations` over the non-null values.
        """
        ranks = self._centred_ranks(
            self._ranked_values(name_col) if ranked_values is None else ranked_values,
            name_col,
        )
        names = literal(self._columns)
        nullable_columns = self._incomplete
        population_indices = literal(
            [
                nullable_columns.index(column) + 1 if column in nullable_columns else 0
                for column in self._columns
            ]
        )

        pairs = list(combinations(range(len(self._columns)), 2))
        pairs_literal = nested_literal(
            [{"a": a, "b": b} for a, b in pairs], "array<struct<a: int, b: int>>"
        )
        paired_ranks = (
            ranks.selectExpr("ranks", f"inline({pairs_literal})")
            .selectExpr(
                "a",
                "b",
                f"get(ranks[a], {population_indices}[b]) as x",
                f"get(ranks[b], {population_indices}[a]) as y",
            )
            .filter("x is not null and y is not null")
        )
        spearman = "coalesce(try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y))), 0)"
        return (
            union_by_name(
                [
                    paired_ranks,
                    create_literal_df(ranks.sparkSession, pairs, "a int, b int"),
                ]
            )
            .groupBy("a", "b")
            .agg(*aliased_columns(n="count(x)", spearman=spearman))
            .selectExpr(
                f"{names}[a] as column_a", f"{names}[b] as column_b", "n", "spearman"
            )
        )

    def _ranked_values(self, name_col: str) -> DataFrame:
        population_flags = [
            f"{condition} as {count_col}"
            for count_col, condition in self.populations.items()
        ]
        values = unpivot_numeric(
            self._rows, population_flags, self._columns, name_col
        ).filter("value is not null")
        counts = aliased_columns(
            **{count_col: f"count_if({count_col})" for count_col in self.populations}
        )
        return with_running_totals(
            values.groupBy(name_col, "value").agg(*counts),
            "value",
            list(self.populations),
            name_col,
        )

    def _centred_ranks(self, ranked_values: DataFrame, name_col: str) -> DataFrame:
        """Compute each row's `ranks[column][population]`: the count of lower values minus the count of higher ones."""
        rank_exprs = ", ".join(
            f"double(2 * {n}_before + {n} - {n}_total)" for n in self.populations
        )
        column_index = f"int(array_position({literal(self._columns)}, {name_col})) - 1 as column_no"
        value_ranks = ranked_values.selectExpr(
            column_index, "value", f"array({rank_exprs}) as ranks"
        )
        double_casts = ", ".join(f"double(`{column}`)" for column in self._columns)
        values = self._rows.selectExpr(
            self._key, f"posexplode(array({double_casts})) as (column_no, value)"
        )
        ranked = salted_join(
            values, value_ranks, ["column_no", "value"], self._key, "left"
        )
        # Each list has exactly one entry per column.
        return ranked.groupBy(self._key).agg(
            *aliased_columns(
                ranks="sort_array(collect_list(struct(column_no, ranks))).ranks"
            )
        )


def spearman_matrix(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Compute the pairwise Spearman correlations of `columns`. See `RankCorrelation.matrix`."""
    return RankCorrelation(df, columns, key).matrix()
