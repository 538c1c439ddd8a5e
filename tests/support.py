"""Helpers for building small tables and comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from hypothesis import HealthCheck, settings
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from lakelevel.sources.workspace import Workspace
from lakelevel.transit.tables import SCHEMAS

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock timestamp."""
    return datetime.fromisoformat(text)


def _exact(value: object) -> object:
    """Return a hashable representation in which NaN equals itself and 0.0 differs from -0.0."""
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, dict):
        return tuple((key, _exact(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_exact, value))
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples of native Python values."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(
        map(_exact, collect_rows(rows) if isinstance(rows, DataFrame) else rows)
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_files_read(df: DataFrame, table: str) -> int:
    """Execute ``df`` and count the files scanned from ``table`` (an unqualified table name)."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    n_files = 0
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "FileSourceScanExec" and node.nodeName().strip().endswith(
            f".{table}"
        ):
            n_files += node.metrics().apply("numFiles").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return n_files


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Add a pass-through filter that increments ``accumulator`` each time a row is read."""
    count_row = udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()
    return df.where(count_row())


def get_parquet_mtimes(
    workspace: Workspace, path_substring: str = ""
) -> dict[str, int]:
    """Return modification times by path for workspace Parquet files matching ``path_substring``."""
    files = Path(workspace.path("").removeprefix("file:")).rglob("part-*.parquet")
    return {
        str(path): path.stat().st_mtime_ns
        for path in files
        if path_substring in str(path)
    }


def fail_on_nth_call(monkeypatch, module, name, call_no):
    """Patch a module's function to raise on call ``call_no``, simulating a killed job."""
    original, calls = getattr(module, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_no:
            raise InterruptedError
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, failing_wrapper)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the transit tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()
