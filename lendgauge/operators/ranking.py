"""Exact global row numbers and running totals, without a single-partition window.

Rows are range-partitioned, then numbered or summed within each partition. Materializing the result pins every row to
its partition, and the write observes per-partition totals, from which each partition's starting offset is derived.
The number of offsets does not grow with the row count, so they are looked up in an array literal.

`by` names a non-null column with a small, fixed set of values, such as metric names. Each group is ordered
independently and may be of any size.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendgauge.functions.columns import column_mapping, aliased_columns, named_struct
from lendgauge.functions.literals import literal, nested_literal
from lendgauge.operators.shaping import unpivot_numeric
from lendgauge.sources.scratch import materialize_with_totals

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
_MAX_SLICES = 1_000_000


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], by: str | None = None
) -> DataFrame:
    """Add the 1-based row number `position` and the group size `n_positions`. `order_by` must not have ties."""
    sort_keys = [by, *order_by] if by else order_by
    group_expr = by or "0"
    index_cols = column_mapping(
        _slice="spark_partition_id()",
        _index=f"monotonically_increasing_id() & {_ROW_INDEX_MASK}",
    )
    indexed_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(index_cols)
    )
    materialized_df, observed = materialize_with_totals(
        indexed_df,
        "positions",
        slices=_value_counts_sql("_slice"),
        groups=_value_counts_sql(group_expr),
    )
    partition_sizes = dict(observed["slices"])
    group_sizes = dict(sorted(observed["groups"]))
    partition_offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    group_offsets = list(accumulate(group_sizes.values(), initial=0))
    group_index = (
        f"int(array_position({literal(list(group_sizes))}, {group_expr})) - 1"
        if group_sizes
        else "0"
    )
    offset = f"{_array_lookup_sql(partition_offsets, '_slice')} - {_array_lookup_sql(group_offsets, group_index)}"
    group_size = _array_lookup_sql(list(group_sizes.values()) or [0], group_index)
    return materialized_df.selectExpr(
        *df.columns,
        f"{offset} + _index + 1 as position",
        f"{group_size} as n_positions",
    )


def with_running_totals(
    df: DataFrame,
    order_by: str,
    count_cols: Sequence[str],
    by: str | None = None,
    partition_expr: str | None = None,
) -> DataFrame:
    """For each of `count_cols`, add `<col>_before`, its sum over all preceding rows, and `<col>_total`.

    The `order_by` expression must not have ties, so aggregate to one row per value first. That also removes skew
    from very frequent values. If the distribution is known, pass `partition_expr`, an expression for a small integer
    that is non-decreasing in sort order, to avoid a sampling pass and a shuffle.
    """
    group_keys = [by] if by else []
    window = f"partition by {', '.join(['_slice', *group_keys])} order by {order_by}"
    partitioned_df = (
        df if partition_expr else df.repartitionByRange(*group_keys, F.expr(order_by))
    )
    partitioned_df = partitioned_df.selectExpr(
        "*", f"{partition_expr or 'spark_partition_id()'} as _slice"
    )
    running_sums = (
        f"sum({col}) over ({window} rows unbounded preceding) as _{col}_so_far"
        for col in count_cols
    )
    summed_df = partitioned_df.selectExpr(
        "*", *running_sums, f"lead(_slice) over ({window}) is null as _is_last"
    )
    subtotal = named_struct(
        _slice="_slice",
        _group=by or "true",
        **{col: f"_{col}_so_far" for col in count_cols},
    )
    materialized_df, observed = materialize_with_totals(
        summed_df,
        "running-totals",
        cells=f"collect_list(if(_is_last, {subtotal}, null))",
    )
    return _with_offsets(materialized_df, by, observed["cells"], count_cols).selectExpr(
        *df.columns,
        *(
            f"_{col}_before + _{col}_so_far - {col} as {col}_before"
            for col in count_cols
        ),
        *(f"_{col}_total as {col}_total" for col in count_cols),
    )


def with_windowed_running_totals(
    df: DataFrame, order_by: str, count_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Like `with_running_totals`, but using a plain window. Only for groups known to have a bounded row count."""
    partition_clause = f"partition by {', '.join(by)}" if by else ""
    window_prefix = (
        f"{partition_clause} order by {order_by} rows between unbounded preceding and"
    )
    return df.selectExpr(
        "*",
        *(
            f"sum({col}) over ({window_prefix} current row) - {col} as {col}_before"
            for col in count_cols
        ),
        *(
            f"sum({col}) over ({window_prefix} unbounded following) as {col}_total"
            for col in count_cols
        ),
    )


def equal_size_bucket(n_buckets: int, position: str = "position") -> str:
    """Return SQL for a position's 0-based bucket, splitting `n_positions` near-equally with larger buckets first."""
    base_size = f"(n_positions div {n_buckets})"
    remainder = f"n_positions % {n_buckets}"
    large_bucket_index = f"({position} - 1) div ({base_size} + 1)"
    small_bucket_index = f"({position} - 1 - {remainder}) div greatest({base_size}, 1)"
    return f"int(greatest({large_bucket_index}, {small_bucket_index}))"


def quantile_bucket(n_buckets: int) -> str:
    """Return SQL for a value's 0-based nearest-rank quantile bucket, given the running totals of `n`.

    Frequent ties leave some buckets empty.
    """
    return f"int(n_before * {n_buckets} div greatest(n_total, 1))"


def tile_columns(
    df: DataFrame, columns: Sequence[str], key: str, n_buckets: int
) -> dict[str, str]:
    """For each numeric column, return SQL for a row's `equal_size_bucket` among the non-null values.

    Ties are broken by the unique `key`. All columns are ranked in one sort and only the last row of
    each bucket is collected, so the ranks never have to be joined back.
    """
    values_df = unpivot_numeric(df, [key], columns, "measure").filter(
        "value is not null"
    )
    is_boundary = f"position < n_positions and {equal_size_bucket(n_buckets)} != {equal_size_bucket(n_buckets, 'position + 1')}"
    boundaries_df = with_positions(values_df, ["value", key], by="measure").filter(
        is_boundary
    )

    bucket_exprs = {column: f"nvl2(`{column}`, 0, null)" for column in columns}
    for column, last_value, last_key in sorted(
        boundaries_df.select("measure", "value", key).collect()
    ):
        value = f"double(`{column}`)"
        bound = literal(last_value)
        bucket_exprs[
            column
        ] += f" + int({value} > {bound} or {value} = {bound} and `{key}` > {literal(last_key)})"
    return bucket_exprs


def middle_values(counts_df: DataFrame, by: str) -> DataFrame:
    """Return the one or two rows per group that average to the exact median, given each `value` and its count `n`."""
    ranked_df = with_running_totals(counts_df, "value", ["n"], by)
    return ranked_df.filter(
        "2 * n_before <= n_total and 2 * (n_before + n) >= n_total"
    ).select(counts_df.columns)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the interpolated median of each numeric column, ignoring nulls."""
    values_df = unpivot_numeric(df, [], columns, "measure").filter("value is not null")
    middle_df = middle_values(
        values_df.groupBy("measure", "value").agg(*aliased_columns(n="count(*)")),
        by="measure",
    )
    return middle_df.agg(
        *aliased_columns(
            **{
                name: f"avg(value) filter (where measure = {literal(name)})"
                for name in columns
            }
        )
    )


def _with_offsets(
    df: DataFrame, by: str | None, subtotals: Iterable[Row], count_cols: Sequence[str]
) -> DataFrame:
    """Add `_<col>_before`, the group's sum over preceding partitions, and `_<col>_total`, its sum over all of them.

    `subtotals` holds the sums of `count_cols` for each `_group` within each partition (`_slice`).
    """
    subtotals_by_group = defaultdict(dict)
    for subtotal in subtotals:
        subtotals_by_group[subtotal["_group"]][subtotal["_slice"]] = subtotal
    offsets = {
        f"_{col}_{suffix}": [] for col in count_cols for suffix in ("before", "total")
    }
    index_shift, n_entries = "0", 0
    for group, by_partition in subtotals_by_group.items():
        partitions = range(min(by_partition), max(by_partition) + 1)
        index_shift = f"if({by or 'true'} <=> {literal(group)}, {n_entries - partitions.start}, {index_shift})"
        n_entries += len(partitions)
        for col in count_cols:
            *prefix_sums, total = accumulate(
                (by_partition[i][col] if i in by_partition else 0 for i in partitions),
                initial=0,
            )
            offsets[f"_{col}_before"] += prefix_sums
            offsets[f"_{col}_total"] += [total] * len(partitions)
    lookups = {
        name: _array_lookup_sql(values, "_entry") for name, values in offsets.items()
    }
    return df.selectExpr("*", f"_slice + {index_shift} as _entry").withColumns(
        column_mapping(**lookups)
    )


def _array_lookup_sql(values: Sequence[int], index: str) -> str:
    return f"{nested_literal(values, 'array<bigint>')}[{index}]"


def _value_counts_sql(expr: str) -> str:
    """Return a SQL aggregate of row counts per value. The sketch is exact: its capacity far exceeds the cardinality."""
    return f"approx_top_k({expr}, {_MAX_SLICES}, {_MAX_SLICES})"
