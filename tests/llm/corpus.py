"""Small test corpora. All text is synthetic."""

import random
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendgauge.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row hash block words score fingerprint component_id row_no length lot judgement _salt listed".split()


def generate_text(
    n_words: int, seed: int, letters: str = "abcdefghiklmnoprstuw"
) -> str:
    """Generate random text in which every fifth word is an English stop word."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words))
    return " ".join(
        word if index % 5 else rng.choice(["the", "of", "and"])
        for index, word in enumerate(words)
    )


LONG_TEXT = generate_text(200_000, seed=-1)
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "Ünï\x00çode\u00a0İ ǅ 😀 中文 \u0301"),
    (905, "x" * 50_000),
    (906, LONG_TEXT),
    (907, generate_text(40, seed=907)),
    (907, generate_text(40, seed=907)),
    (None, generate_text(40, seed=908)),
]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with the rows distributed across several partitions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' as {name}" for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns that collide with internal column names."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for table in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    return connection


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
