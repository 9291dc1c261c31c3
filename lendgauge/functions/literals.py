"""SQL literal helpers for models and lookup lists whose size does not depend on the data."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The dollar sign is escaped so that Spark does not substitute `${...}` as a variable.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Any) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, sequences arrays, and mappings maps."""
    match value:
        case None:
            return "null"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case float():
            return f"double('{value!r}')"
        case Decimal():
            return f"{value:f}bd"
        case date():
            return f"date'{value.isoformat()}'"
        case Mapping():
            return (
                "map("
                + ", ".join(
                    f"{literal(key)}, {literal(item)}" for key, item in value.items()
                )
                + ")"
            )
        case Sequence():
            return f"array({', '.join(map(literal, value))})"
        case int():
            return str(value).lower()
    raise TypeError(f"There is no SQL literal for {type(value).__name__}")


def is_in(value: str, options: Iterable[Any]) -> str:
    """Build an `IN` predicate that tests `value` against the literals in `options`, which must not be empty."""
    return f"({value} in ({', '.join(map(literal, options))}))"


def nested_literal(value: Any, data_type: str) -> str:
    """Build a typed literal from JSON, for values that may be large or empty. The optimizer parses it only once."""
    return f"from_json({literal(json.dumps(value, default=str))}, '{data_type}', map('mode', 'FAILFAST'))"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any] | Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so that reading it needs no Python worker.

    Each row is either a sequence in `schema` order or a mapping, where missing columns default to null.
    """
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    array_literal = nested_literal(records, f"array<{struct_type.simpleString()}>")
    return spark.range(1, numPartitions=1).selectExpr(f"inline({array_literal})")
