"""Tests that incremental reclustering keeps a growing table clustered, rewriting only new data and small runs."""

from __future__ import annotations

import math

import pytest

from lakelevel.jobs import reclustering
from lakelevel.jobs.clustering import lookup_by_ranges
from lakelevel.jobs.reclustering import GROWTH, recluster, select_runs_to_merge
from lakelevel.sources.tables import sink_append


def make_unclustered_df(spark, start, end):
    """Build eight partitions that each span the range of ``x`` and ``y``; a third of the rows have ``y = 0``."""
    x_expr = "if(id % 50 = 0, NULL, pmod(hash(id), 1000)) AS x"
    y_expr = "if(id % 3 = 0, 0, pmod(hash(id, 1), 1000)) AS y"
    return spark.range(start, end, numPartitions=8).selectExpr("id", x_expr, y_expr)


def test_run_count_and_write_amplification_are_logarithmic():
    run_sizes, n_written, n_loads = {}, 0, 5_000
    for load_no in range(n_loads):
        merged_size = 1 + sum(map(run_sizes.pop, select_runs_to_merge(run_sizes, 1)))
        run_sizes[str(load_no)], n_written = merged_size, n_written + merged_size
        assert len(run_sizes) <= 1 + math.log(load_no + 1, GROWTH)
    assert n_written / n_loads < GROWTH * math.log(n_loads, GROWTH)


def test_recluster_does_not_publish_when_rows_are_lost(spark, workspace, monkeypatch):
    lake_table = workspace.with_snapshots(make_unclustered_df(spark, 0, 20), "lake")
    monkeypatch.setattr(reclustering, "along_curve", lambda df, *_: df.where("id > 0"))
    with pytest.raises(RuntimeError, match="unchanged"):
        recluster(spark, lake_table, workspace.table("statistics"), "x")
    assert spark.table(lake_table).count() == 20
