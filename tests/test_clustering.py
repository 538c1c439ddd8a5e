"""Test Hilbert curve ordering, and check data-skipping lookups against full scans."""

from __future__ import annotations

import math
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from lakelevel.jobs.clustering import cluster_table, lookup_by_ranges
from lakelevel.operators.curves import with_hilbert_index
from lakelevel.sources.tables import sink_append
from lakelevel.transit import upkeep
from tests.support import to_multiset, count_files_read, collect_rows, run_sql


@pytest.mark.parametrize("n_axes, bits", [(1, 3), (2, 4), (3, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(frame, n_axes, bits):
    axes = [f"x{i}" for i in range(n_axes)]
    grid = frame(
        list(product(range(2**bits), repeat=n_axes)),
        ", ".join(f"{axis} int" for axis in axes),
    )
    indexed = with_hilbert_index(
        grid.withColumn("cell", array(*axes)), axes, bits, "index"
    )
    indices, cells = zip(*sorted(collect_rows(indexed.select("index", "cell"))))
    assert indices == tuple(range(2 ** (n_axes * bits))) and {
        math.dist(a, b) for a, b in pairwise(cells)
    } == {1}


def test_lookups_skip_files_on_either_clustering_column(spark, workspace):
    df = spark.range(40_000).selectExpr(
        "if(id % 50 = 0, NULL, exp(id / 500)) AS x",
        "if(id % 3 = 0, 'hot', md5(string(id))) AS name",
        "id",
    )
    table = workspace.table("clustered")
    stats_table = workspace.table("statistics")
    cluster_table(df, table, stats_table, "x,name", min_files=64)
    assert spark.table(stats_table).agg(F.max("n_rows")).first()[0] < 2 * 40_000 / 64

    cases = [
        ({"x": (1e9, 2e9)}, 16),
        ({"NAME": ("a1", "a2")}, 16),
        ({"x": (1e9, 2e9), "name": ("hot", "hot")}, 6),
    ]
    for ranges, max_files in [
        *cases,
        ({"x": (-2, -1)}, 0),
        ({"id": (5, 9)}, 64),
        ({}, 64),
    ]:
        result = lookup_by_ranges(spark, table, stats_table, **ranges)
        expected = df
        for column, bounds in ranges.items():
            expected = expected.where(col(column).between(*bounds))
        assert to_multiset(result.rows.drop("file_no")) == to_multiset(expected)
        assert (
            count_files_read(result.rows, "clustered")
            == result.files_opened
            <= max_files
            and result.n_files == 64
        )

    sink_append(spark.sql("SELECT -1.5D, 'added later', -1L, 64"), table)
    assert [
        row.id
        for row in lookup_by_ranges(
            spark, table, stats_table, x=(-2, -1)
        ).rows.collect()
    ] == [-1]


@pytest.mark.parametrize("data", ["given", "odd", "empty"])
def test_transit_lookups_match_full_scans(spark, data_dirs, data):
    actual = upkeep.cluster_lake_for_lookups(spark, data_dirs[data])
    assert to_multiset(actual.drop("file_no")) == to_multiset(
        run_sql(data_dirs[data], upkeep.ROWS_OF_LOOKUPS_SQL)[1]
    )
    if data == "given":
        lake = (
            actual.where("lookup = 'all'")
            .select("file_no", "modified_at", "line_id")
            .toPandas()
        )
        rows_per_file = lake.groupby("file_no").size()
        assert (
            len(rows_per_file) >= 64 and rows_per_file.max() <= 2 * rows_per_file.mean()
        )
        for column in ("modified_at", "line_id"):
            bounds = lake.groupby("file_no")[column].agg(["min", "max"]).dropna()
            total_coverage = sum(
                lake[column].dropna().between(low, high).mean()
                for low, high in bounds.to_numpy()
            )
            assert total_coverage / len(rows_per_file) < 0.2
