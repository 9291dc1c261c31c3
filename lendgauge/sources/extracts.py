"""Delimited text I/O for the bank's extract files and CSV exports."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lendgauge.errors import ExtractError
from lendgauge.functions import fields
from lendgauge.functions.literals import create_literal_df
from lendgauge.sources.files import FileSystem
from lendgauge.sources.layout import create_task_per_file_session

# Semicolon-delimited Latin-1; embedded quotes are doubled and backslashes are literal. By default Spark would treat
# NUL as `charToEscapeQuoteEscaping` and drop it, so that option is set to a character outside Latin-1.
EXTRACT_FORMAT = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": "\uffff",
    "encoding": "ISO-8859-1",
    "header": "true",
}

# Standard UTF-8 CSV, configured so that any string round-trips unchanged.
EXPORT_FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_extract(
    spark: SparkSession,
    path: str,
    schema: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an extract file or directory into a DataFrame with one row per data line.

    `schema` is a DDL string of `string` or integer fields. Fields are matched case-insensitively by header
    name, and column order may differ between files. `aliases` maps alternative header names to schema
    field names. Strings are returned unchanged, and empty fields are read as null.

    Raises:
        ExtractError: if the path does not exist or a header is missing a schema field.
    """
    parsed_schema = StructType.fromDDL(schema)
    paths_by_header = _group_files_by_header(spark, path, aliases or {})
    dfs = [
        _read_files_with_header(spark, paths, header, parsed_schema)
        for header, paths in paths_by_header.items()
    ]
    return reduce(DataFrame.union, dfs) if dfs else create_literal_df(spark, [], schema)


def _group_files_by_header(
    spark: SparkSession, path: str, aliases: Mapping[str, str]
) -> dict[tuple, list[str]]:
    """Group file paths by normalized header, since Spark applies a single header to all files in a read."""
    if not FileSystem(spark, path).exists(path):
        raise ExtractError(f"There is no extract at {path}")
    paths_by_header = defaultdict(list)
    for uri, line in sorted(_read_first_lines(spark, path)):
        column_names = (
            name.strip(fields.PADDING + '"').lower()
            for name in line.split(EXTRACT_FORMAT["sep"])
        )
        paths_by_header[tuple(aliases.get(name, name) for name in column_names)].append(
            unquote(uri)
        )
    return paths_by_header


def _read_first_lines(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Return the URI and first line of each non-empty file, reading one line per task on the executors.

    Uses the RDD API because no DataFrame operator can stop reading each partition early.
    """
    session = create_task_per_file_session(spark)
    decode_expr = f"decode(binary(value), '{EXTRACT_FORMAT['encoding']}')"
    lines_df = session.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path", decode_expr
    )
    return lines_df.rdd.mapPartitions(lambda rows: islice(rows, 1)).collect()


def _read_files_with_header(
    spark: SparkSession, paths: list[str], header: Sequence[str], schema: StructType
) -> DataFrame:
    missing_fields = [name for name in schema.names if name not in header]
    if missing_fields:
        raise ExtractError(
            f"The header of {paths[0]} lacks the declared field(s) {', '.join(missing_fields)}"
        )

    def field_expr(field: StructField) -> str:
        value_expr = f"field_{header.index(field.name)}"
        if not isinstance(field.dataType, StringType):
            value_expr = fields.whole_number(value_expr, field.dataType.simpleString())
        return f"{value_expr} as `{field.name}`"

    positional_schema = ", ".join(
        f"field_{position} string" for position in range(len(header))
    )
    raw_df = spark.read.options(**EXTRACT_FORMAT).schema(positional_schema).csv(paths)
    return raw_df.selectExpr(*map(field_expr, schema))


def write_export(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls are written as empty fields."""
    df.write.options(**EXPORT_FORMAT).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_export`, failing on any record that does not match `schema`."""
    # Unquoted empty fields are always null. Override `nullValue` so that quoted empty strings are preserved.
    return (
        spark.read.options(**EXPORT_FORMAT, mode="FAILFAST", nullValue="\0")
        .schema(schema)
        .csv(path)
    )
