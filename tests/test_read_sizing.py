"""Tests that JDBC reads are evenly partitioned regardless of lake state and read each row exactly once."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from lakelevel import Sizing, cli
from lakelevel.plans import reads
from lakelevel.sources.jdbc import scan_jdbc_where
from tests.support import parse_timestamp, to_multiset

START = parse_timestamp("2018-10-01")
HOUR = timedelta(hours=1)
SCHEMA = "k bigint, line int, t timestamp_ntz"
ROWS = [(k, [1, None, k][k % 3], START + k * HOUR) for k in range(600)]
SIX_SPLITS = Sizing(small_table=50, rows_per_split=100)


@pytest.fixture(scope="module")
def database(in_database):
    return in_database("k BIGINT, line INT, t TIMESTAMP", ROWS)


def assert_balanced_partitions(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    assert (
        to_multiset(df) == to_multiset(ROWS)
        and len(partition_sizes) >= 5
        and max(partition_sizes.values()) <= 150
    )


@pytest.mark.parametrize(
    ("n_in_lake", "probes"), [(0, True), (40, True), (380, True), (590, False)]
)
def test_source_is_probed_when_lake_is_small_or_stale(
    spark, frame, database, monkeypatch, n_in_lake, probes
):
    if not probes:
        monkeypatch.delattr(reads, "boundaries_from_probe")
    predicates = reads.plan_ranges(
        spark, database, "k", frame(ROWS[:n_in_lake], SCHEMA), 50, SIX_SPLITS
    )
    assert_balanced_partitions(scan_jdbc_where(spark, database, predicates))


def test_secondary_column_splits_hot_key_and_nulls(spark, database):
    assert_balanced_partitions(
        scan_jdbc_where(
            spark,
            database,
            reads.plan_ranges(spark, database, "line,k", None, 50, SIX_SPLITS),
        )
    )
    assert to_multiset(
        scan_jdbc_where(
            spark,
            database,
            reads.plan_ranges(spark, database, "line,k", None, 1, SIX_SPLITS),
        )
    ) == to_multiset(ROWS)


def test_window_read_is_partitioned_by_row_count_except_for_snapshots(
    spark, database, monkeypatch
):
    monkeypatch.setattr(reads, "materialize", lambda df: df)
    window = "t", START, START + 599 * HOUR
    assert_balanced_partitions(
        reads.read_window(spark, database, *window, sizing=SIX_SPLITS)
    )
    assert (
        reads.read_window(spark, database, *window, 1, SIX_SPLITS)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 1
    )


def test_cli_previews_snapshot(spark, frame, database, workspace, capsys):
    lake_table, staging_table = (
        workspace.copy_of(frame([], SCHEMA), name) for name in ("lake", "staging")
    )
    argv = [
        "window",
        "--url",
        database.url,
        "--source",
        database.table,
        "--lake",
        lake_table,
        "--staging",
        staging_table,
    ]
    argv += "--keys k --date-column t --start 2018-10-01 --end 2018-10-02 --splits 1 --preview".split()
    assert cli.run(spark, cli.build_parser().parse_args(argv)) == 25
    assert capsys.readouterr().out.count("|2018-10-0") == 5
