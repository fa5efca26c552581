"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from rowyard.session import build_session
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import SCHEMAS
from tests.awkward_tables import generate_edge_case_tables, write_input_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "FATAL",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def run_sql():
    """Return a function that runs SQL in DuckDB against the tables in a data directory."""

    def run_query(sql: str, input_dir: str):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in SCHEMAS:
                connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
            return connection.sql(sql).to_arrow_table()

    return run_query


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
