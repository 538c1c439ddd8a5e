"""Tests that each transit query with a reference SQL statement returns exactly the same rows as that SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from lakelevel.transit import (
    extracts,
    key_checks,
    maintenance,
    matching,
    reconciliation,
    splits,
    streams,
    syncs,
    upkeep,
)
from tests.support import to_multiset, collect_rows, run_sql

QUERIES_WITH_SQL = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (
        extracts,
        key_checks,
        maintenance,
        matching,
        reconciliation,
        splits,
        streams,
        syncs,
        upkeep,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, since a single query on these small tables leaves most cores idle."""

    def run_query(name, dataset):
        df = QUERIES_WITH_SQL[name][0](spark, data_dirs[dataset])
        return df.columns, collect_rows(df)

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["given", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dirs, name, data):
    expected_columns, expected_rows = run_sql(
        data_dirs[data], QUERIES_WITH_SQL[name][1]
    )
    columns, rows = results[name, data].result()
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
