"""Validate a query's result against the schema and unique key declared in `shapes.ini`."""

from configparser import ConfigParser
from pathlib import Path

from pyspark.sql import DataFrame, Row

SHAPES = ConfigParser()
SHAPES.read(Path(__file__).with_suffix(".ini"))


def collect_and_validate(query: str, result: DataFrame) -> list[Row]:
    expected_schema = " ".join(SHAPES[query]["columns"].split())
    key = SHAPES[query]["key"].replace(",", " ").split()
    assert ", ".join(map(" ".join, result.dtypes)) == expected_schema
    rows = result.collect()
    assert not key or len({tuple(row[name] for name in key) for row in rows}) == len(
        rows
    ), f"{key} is not unique"
    return rows
