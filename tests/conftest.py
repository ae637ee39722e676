"""Shared fixtures, including a session-scoped SparkSession and a fresh warehouse per test."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from sparkmart import Warehouse, get_session
from sparkmart.operators.frames import literal_frame
from tests.raw_tables import write_edge_case_tables, write_raw_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        # Tests run many query plans on few rows, so the optimising JIT compiler would not pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""
    return lambda schema, *rows: literal_frame(spark, rows, schema)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest generated CRM dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write CRM tables with nulls, ties, duplicates and boundary values for every rule."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty CRM tables."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
