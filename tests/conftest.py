"""Shared fixtures: a single Spark session and common test inputs."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from lendgauge.plans.book import LoanBook
from lendgauge.plans.warehouse import Warehouse
from lendgauge.session import build_session
from tests.conditions import large_input_paths, setting
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Generate small edge-case tables with dirty data, ties and hot keys, and return their directory."""
    output_dir = str(tmp_path_factory.mktemp("odd-tables"))
    write_edge_case_tables(output_dir)
    return output_dir


@pytest.fixture(scope="session")
def book(spark, data_dir) -> LoanBook:
    return LoanBook.read(spark, data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(setting(spark, key, value))


@pytest.fixture
def as_if_large(spark):
    with large_input_paths(spark):
        yield
