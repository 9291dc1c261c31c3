"""Build small input tables. Every person, id and amount in the tests is synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendgauge.functions.literals import create_literal_df
from lendgauge.sources.tables import SCHEMAS

# A valid default row for each table; tests override only the fields they need.
DEFAULTS = {
    "raw_districts": {
        "a1": 1,
        "a2": "Lowtown",
        "a3": "North",
        "a12": "2.50",
        "a13": "3.00",
    },
    "raw_accounts": {
        "account_id": 1,
        "district_id": 1,
        "frequency": "POPLATEK MESICNE",
        "open_date": "930101",
    },
    "raw_holders": {
        "disp_id": 1,
        "client_id": 1,
        "account_id": 1,
        "disp_type": "OWNER",
        "birth_number": "600101",
        "district_id": 1,
    },
    "raw_loans": {
        "loan_id": 1,
        "account_id": 1,
        "loan_date": "970701",
        "amount": "24000",
        "duration": "12",
        "payments": "2000.00",
        "status": "A",
    },
    "raw_ledger": {
        "account_id": 1,
        "trans_date": "970601",
        "trans_type": "PRIJEM",
        "amount": "100",
        "balance": "1000",
        "received_at": datetime(1993, 1, 1, tzinfo=timezone.utc),
    },
}


def write_table(path: str | Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = pa.schema(to_arrow_schema(StructType.fromDDL(SCHEMAS[table])))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{**DEFAULTS.get(table, {}), **row} for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: str | Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables. Omitted tables get one default row, except `raw_ledger` and those without defaults."""
    for table in SCHEMAS:
        default_rows = [{}] if table in DEFAULTS and table != "raw_ledger" else []
        write_table(
            Path(output_dir, f"{table}.parquet"), table, tables.get(table, default_rows)
        )
    return str(output_dir)


def with_ids(key: str, rows: Iterable[Mapping]) -> list[dict]:
    """Return the rows with sequential ids starting at 1, preserving any existing ids."""
    return [{key: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def evaluate_expression(
    spark: SparkSession, expression: str, schema: str, rows: Sequence[Sequence]
) -> list:
    """Evaluate a SQL expression for each row."""
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect the rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)
