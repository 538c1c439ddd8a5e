"""Shared fixtures, including one Spark session for all tests.

The session uses a time zone with daylight saving so that nothing relies on UTC. Even tiny shuffles keep
several partitions so that nothing relies on a single partition. Failed tasks are retried.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from lakelevel.scratch import create_local_dataframe, unique_name
from lakelevel.sources.jdbc import JdbcSource
from lakelevel.sources.workspace import Workspace
from tests.odd_tables import write_empty_tables, write_edge_case_tables

# Derby is embedded in Spark's own JVM and keeps its tables in memory; no server is involved.
DERBY_URL = "jdbc:derby:memory:tests;create=true"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={spark_dir}")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(spark_dir / "warehouse"))
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[Sequence[tuple], str], DataFrame]:
    """Build a DataFrame from tuples and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark)


@pytest.fixture(scope="session")
def run_in_database(spark: SparkSession) -> Callable[[str], None]:
    """Execute one SQL statement in the embedded database."""
    spark._jvm.java.lang.Class.forName("org.apache.derby.iapi.jdbc.AutoloadedDriver")
    connection = spark._jvm.java.sql.DriverManager.getConnection(DERBY_URL)
    return lambda statement: connection.createStatement().execute(statement)


@pytest.fixture(scope="session")
def in_database(run_in_database: Callable[[str], None]) -> Callable[..., JdbcSource]:
    """Create a database table from column definitions and tuples."""

    def create_table(
        column_defs: str, rows: Sequence[tuple], url: str = DERBY_URL
    ) -> JdbcSource:
        source = JdbcSource(url, unique_name("source"))
        run_in_database(f"CREATE TABLE {source.table} ({column_defs})")
        for offset in range(0, len(rows), 100):
            values = [
                ", ".join(
                    "NULL" if value is None else source.dialect.literal(value)
                    for value in row
                )
                for row in rows[offset : offset + 100]
            ]
            run_in_database(
                f"INSERT INTO {source.table} VALUES ({'), ('.join(values)})"
            )
        return source

    return create_table


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the transit data directories: two provided scale factors, generated edge cases and empty tables."""
    data_root = os.environ.get("TEST_DATA_DIR")
    if not data_root:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return {
        "given": os.path.join(data_root, "sf0.01"),
        "large": os.path.join(data_root, "sf0.1"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }
