"""Tests for summary-based reconciliation: parity with the exact comparison, and execution cost."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from lakelevel import anti_join_full_row
from lakelevel.jobs import levelling, summaries
from lakelevel.jobs.summaries import fetch_differing_rows, reconcile_from_summaries
from lakelevel.operators import invertible, skew
from lakelevel.operators.compare import count_copies
from lakelevel.transit.tables import load
from tests.support import to_multiset, get_final_plan


def make_differing_tables(spark, n_rows, diff_interval):
    """Return two DataFrames that differ in every ``diff_interval``-th row."""
    source = spark.range(n_rows).selectExpr("id", "string(id) AS v")
    return source, source.selectExpr(
        "id", f"if(id % {diff_interval} = 0, NULL, v) AS v"
    )


@pytest.mark.parametrize("table", ["veh_trip", "veh_diag"])
def test_differing_rows_and_counts_match_exact_comparison(
    spark, workspace, data_dirs, table
):
    source, lake = (
        load(spark, data_dirs["odd"], name) for name in (table, f"{table}_raw")
    )
    differences = workspace.table("differences")
    report = workspace.table("report")
    staging = workspace.empty(source.schema, "staging")
    metrics = reconcile_from_summaries(source, lake, differences, staging, report)
    expected = count_copies(source_copies=source, lake_copies=lake).where(
        "source_copies != lake_copies"
    )
    assert to_multiset(spark.table(differences)) == to_multiset(
        expected
    ) and to_multiset(spark.table(report)) == to_multiset([metrics])
    assert to_multiset(spark.table(staging)) == to_multiset(
        anti_join_full_row(source, lake)
    )
    assert metrics.rows_fetched == sum(
        row.source_copies + row.lake_copies for row in expected.collect()
    )


def test_data_transfer_scales_with_diff_size_not_table_size(spark):
    small, large, drifted = (
        fetch_differing_rows(*make_differing_tables(spark, *params))[2]
        for params in ((50_000, 25), (500_000, 250), (500_000, 25))
    )
    assert [metrics.rows_fetched for metrics in (small, large, drifted)] == [
        4_000,
        4_000,
        40_000,
    ]
    assert (
        large.summary_bytes < 1.5 * small.summary_bytes
        and drifted.summary_bytes < 10 * small.summary_bytes
    )
    for metrics in (small, large, drifted):
        assert metrics.expected_differences == pytest.approx(
            metrics.rows_fetched, rel=0.15
        )
        assert metrics.parts_compared_in_full == 0


def test_undecodable_partitions_fall_back_to_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(invertible, "_PARTS_PER_TASK", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    source, lake = make_differing_tables(spark, 79_000, 10)
    fetched_source_df, fetched_lake_df, metrics = fetch_differing_rows(
        source, lake, expected_differences=10_000
    )
    assert 0 < metrics.parts_compared_in_full < metrics.n_parts
    assert to_multiset(
        anti_join_full_row(fetched_source_df, fetched_lake_df)
    ) == to_multiset(source.where("id % 10 = 0"))
    assert to_multiset(
        anti_join_full_row(fetched_lake_df, fetched_source_df)
    ) == to_multiset(lake.where("id % 10 = 0"))


@pytest.mark.parametrize("parts_per_task", [256, 2])
def test_iblt_has_one_row_per_partition_for_any_aggregation_strategy(
    spark, monkeypatch, parts_per_task
):
    monkeypatch.setattr(invertible, "_PARTS_PER_TASK", parts_per_task)
    source, lake = make_differing_tables(spark, 20_000, 10)
    source_iblt, lake_iblt = (
        invertible.build_iblt(df, 5)
        for df in (source.union(source.where("id = 1")), lake)
    )
    assert source_iblt.count() == 5
    diff_df = source.where("id % 10 = 0 OR id = 1").union(lake.where("id % 10 = 0"))
    assert to_multiset(
        invertible.decode_iblt_difference(source_iblt, lake_iblt)
    ) == to_multiset(diff_df.select(*invertible.row_id_columns(diff_df, 5).values()))


def test_avoids_full_table_join_when_diff_exceeds_broadcast_limit(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 0)
    join_input_counts = []

    def counting_join(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return skew.lookup_join(df, *args, **kwargs)

    for module in (summaries, levelling):
        monkeypatch.setattr(module, "lookup_join", counting_join)
    source, stale_df = make_differing_tables(spark, 20_000, 100)
    lake = workspace.with_snapshots(
        stale_df.selectExpr("*", "TIMESTAMP_NTZ '2019-01-01' AS loaded_at"), "lake"
    )
    change_counts = levelling.level_lake(
        spark,
        source,
        lake,
        "2019-03-01",
        find_changes=summaries.net_changes_from_summaries,
    )
    assert change_counts == (200, 200) and to_multiset(
        spark.table(lake).drop("loaded_at")
    ) == to_multiset(source)
    assert len(join_input_counts) == 3 and max(join_input_counts) < 400


@pytest.mark.parametrize("max_broadcast, n_uses", [(1_000, 1), (0, 2)])
def test_source_and_lake_share_each_scan_of_differing_ids(
    spark, monkeypatch, max_broadcast, n_uses
):
    materialize_spy = Mock(wraps=summaries.materialize_counted)
    monkeypatch.setattr(summaries, "materialize_counted", materialize_spy)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    assert (
        fetch_differing_rows(*make_differing_tables(spark, 2_000, 100))[2].rows_fetched
        == 40
    )
    for call in materialize_spy.call_args_list[-n_uses:]:
        plan = get_final_plan(call.args[0])
        id_scans = re.findall(r"FileScan parquet \[(?:__part#\w+,)?__id#\w+\]", plan)
        assert len(id_scans) == 1 and plan.count("ReusedExchange") == 1


@pytest.mark.parametrize(
    "in_source, in_lake",
    [
        (
            [(None, None)] * 3 + [(1, ""), (2, "a"), (2, "a"), (3, "b")],
            [(1, None), (2, "a"), (3, "b"), (None, "")],
        ),
        ([(1, None), (1, None)], []),
        ([], [(1, None)]),
        ([], []),
    ],
)
def test_stages_edge_case_rows_without_reaggregating(
    spark, frame, workspace, monkeypatch, in_source, in_lake
):
    append_spy = Mock(wraps=summaries.append_delta)
    monkeypatch.setattr(summaries, "append_delta", append_spy)
    source = frame(in_source, "k int, v string")
    lake = frame(in_lake, "id long, text string")
    staging = workspace.empty(source.schema, "staging")
    reconcile_from_summaries(
        source, lake, workspace.table("differences"), staging, workspace.table("report")
    )
    assert to_multiset(spark.table(staging)) == to_multiset(
        row for row in in_source if row not in in_lake
    )
    assert (
        "Aggregate"
        not in append_spy.call_args.args[0]._jdf.queryExecution().analyzed().toString()
    )


def test_skewed_row_counts_as_one_difference_and_equal_tables_have_none(spark):
    source = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS k")
    metrics = fetch_differing_rows(source, source.distinct())[2]
    assert (
        metrics.expected_differences,
        metrics.rows_fetched,
        metrics.parts_compared_in_full,
    ) == (1, 30_001, 0)
    assert fetch_differing_rows(source, source.repartition(3))[2].rows_fetched == 0
