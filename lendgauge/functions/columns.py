"""Helpers for building named columns and structs from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for `select`, `groupBy` and `agg`."""
    return [F.expr(f"{sql} as `{name}`") for name, sql in expressions.items()]


def column_mapping(**expressions: str) -> dict[str, Column]:
    """Return a name-to-column mapping for `withColumns`."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def named_struct(**expressions: str) -> str:
    """Build a struct expression with one field per keyword argument."""
    return (
        "struct("
        + ", ".join(f"{sql} as `{name}`" for name, sql in expressions.items())
        + ")"
    )


def explode_structs(*structs: str) -> str:
    """Build a generator expression that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"
