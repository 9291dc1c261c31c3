"""Readers for the bank's text extracts and raw Parquet tables. Both yield the same untyped records per source table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendgauge.bank.layouts import LAYOUTS
from lendgauge.concurrency import map_concurrently
from lendgauge.functions.columns import aliased_columns
from lendgauge.sources.extracts import read_extract
from lendgauge.sources.files import FileSystem
from lendgauge.sources.tables import read_table

_PARQUET_TABLES = {
    "district": "raw_districts",
    "account": "raw_accounts",
    "client": "raw_holders",
    "disposition": "raw_holders",
    "card": "raw_holders",
    "loan": "raw_loans",
    "standing_order": "raw_accounts",
    "trans": "raw_ledger",
}


def extract_records(spark: SparkSession, extracts_dir: str, table: str) -> DataFrame:
    """Read text extracts from a directory named after the table, falling back to the bank's single file."""
    layout = LAYOUTS[table]
    table_dir = f"{extracts_dir}/{table}"
    path = (
        table_dir
        if FileSystem(spark, table_dir).exists(table_dir)
        else f"{extracts_dir}/{layout.file_name}"
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in layout.raw_types.items()
    )
    return read_extract(spark, path, schema, layout.aliases)


def parquet_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read records from the denormalized `raw_*` Parquet tables, which embed clients, cards and standing orders."""
    raw_df = read_table(spark, data_dir, _PARQUET_TABLES[table])
    if table == "client":
        first_occurrence = aliased_columns(
            client="min_by(struct(birth_number, district_id), disp_id)"
        )
        return (
            raw_df.groupBy("client_id")
            .agg(*first_occurrence)
            .select("client_id", "client.*")
        )
    if table == "card":
        return raw_df.selectExpr("disp_id", "inline(cards)")
    if table == "standing_order":
        return raw_df.selectExpr("account_id", "inline(standing_orders)")
    return raw_df


def all_extract_records(spark: SparkSession, extracts_dir: str) -> dict[str, DataFrame]:
    """Read every source table with `extract_records`. All headers are validated before this returns."""
    return dict(
        zip(
            LAYOUTS,
            map_concurrently(
                spark, partial(extract_records, spark, extracts_dir), LAYOUTS
            ),
            strict=True,
        )
    )


def all_parquet_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read every source table with `parquet_records`."""
    return {table: parquet_records(spark, data_dir, table) for table in LAYOUTS}
