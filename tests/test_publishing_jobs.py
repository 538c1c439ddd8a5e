"""Tests for archiving, change feeds and table sets, including interrupted and repeated runs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from lakelevel.jobs import feed, retention, table_set
from lakelevel.jobs.sync import sync_window_snapshot
from lakelevel.jobs.table_set import TablePair
from lakelevel.operators.versions import get_state_as_of
from lakelevel.sources import publish
from tests.support import (
    parse_timestamp,
    to_multiset,
    fail_on_nth_call,
    with_read_counter,
)

EARLY, CUTOFF, LATE = (parse_timestamp(f"2019-01-{day}") for day in (12, 13, 14))
ROWS = "k int, v string, changed int"
LOADS = "k int, v string, changed int, loaded_at timestamp_ntz"


def test_state_as_of_ignores_later_loads_and_late_arriving_stale_versions(frame):
    expected_rows = [
        (1, "new", 2, EARLY),
        (2, "a", 1, CUTOFF),
        (3, "b", None, EARLY),
        (None, "x", 1, CUTOFF),
        (None, "y", 1, EARLY),
    ]
    excluded_rows = [
        (1, "old", 1, CUTOFF),
        (1, "later", 3, LATE),
        (2, "z", 1, EARLY),
        (3, "a", None, EARLY),
        (None, "x", 1, EARLY),
        (4, "", 1, None),
    ]
    assert to_multiset(
        get_state_as_of(
            frame(expected_rows + excluded_rows, LOADS),
            "k",
            "changed",
            "loaded_at",
            CUTOFF,
        )
    ) == to_multiset(expected_rows)


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_superseded_versions_are_archived_once_after_interruption(
    spark, frame, workspace, monkeypatch, partition_by
):
    archived_rows = [
        (1, "old", 1, EARLY),
        (1, "old", 1, EARLY),
        (1, "undated", None, CUTOFF),
    ]
    retained_rows = [
        (1, "still at the source", 1, EARLY),
        (1, "new", 2, CUTOFF),
        (1, "tied", 2, EARLY),
        (1, "loaded late", 0, LATE),
    ]
    retained_rows += [
        (2, "old", 1, EARLY),
        (2, "new but late", 2, LATE),
        (None, "a", 1, EARLY),
        (None, "b", 2, EARLY),
    ]
    lake_table = workspace.copy_of(
        frame(archived_rows + retained_rows, LOADS).withColumn("part", col("changed")),
        "lake",
        partition_by,
    )
    source_df = frame([retained_rows[0][:3]], "id long, text string, at int")
    archive_table = workspace.table("archive")

    def run_retention():
        return retention.expire_lake_history(
            spark, source_df, lake_table, archive_table, "k", "changed", CUTOFF
        )

    fail_on_nth_call(
        monkeypatch,
        publish,
        "replace_partitions" if partition_by else "replace_table",
        1,
    )
    with pytest.raises(InterruptedError):
        run_retention()
    assert spark.table(lake_table).count() == len(archived_rows + retained_rows)
    assert [run_retention(), run_retention()] == [3, 0]
    assert [
        to_multiset(spark.table(table).drop("part"))
        for table in (lake_table, archive_table)
    ] == [to_multiset(retained_rows), to_multiset(archived_rows)]


def test_expires_only_superseded_versions_from_current_run(spark, frame, workspace):
    table = workspace.copy_of(frame([(0,)], "k int").coalesce(1), "table")
    for version in (1, 2, 3):
        publish.replace_table(frame([(version,)], "k int").coalesce(1), table)
    expired_and_remaining = [
        (
            publish.expire_versions(spark, table, n_to_keep),
            publish.list_superseded_files(spark, table).count(),
        )
        for n_to_keep in (5, 1, 0, 0)
    ]
    assert expired_and_remaining == [(0, 3), (1, 2), (1, 1), (0, 1)] and to_multiset(
        spark.table(table)
    ) == to_multiset([(3,)])


def test_feed_labels_change_types_applies_once_and_rejects_mismatched_replica(
    spark, frame, workspace
):
    schema = "k int, v double"
    initial_rows = [(1, 1.0), (2, 1.0), (2, 1.0), (3, 1.0), (None, 1.0)]
    updated_rows = [(1, 2.0), (2, 1.0), (3, 1.0), (4, -0.0), (4, -0.0), (None, 2.0)]
    snapshots = [
        frame(rows, schema)
        for rows in (initial_rows, updated_rows, [*updated_rows, (5, None)])
    ]
    replica_table = workspace.copy_of(snapshots[0], "replica")
    feed_tables = [workspace.table(f"feed{n}") for n in range(3)]
    for feed_table, (before_df, after_df) in zip(
        feed_tables, [snapshots[:2], snapshots[1:], snapshots[:2]]
    ):
        feed.publish_changes(before_df, after_df, feed_table, "k")
    assert to_multiset(feed.read_feed(spark, feed_tables[0])) == to_multiset(
        [
            (1, 1.0, -1, "update_before"),
            (1, 2.0, 1, "update_after"),
            (2, 1.0, -1, "delete"),
            (4, -0.0, 2, "insert"),
            (None, 1.0, -1, "delete"),
            (None, 2.0, 1, "insert"),
        ]
    )
    assert [
        feed.apply_changes(spark, feed_tables[n], replica_table) for n in (0, 0, 1, 0)
    ] == [True, False, True, False]
    with pytest.raises(ValueError, match="lacks"):
        feed.apply_changes(spark, feed_tables[2], replica_table)
    assert to_multiset(spark.table(replica_table)) == to_multiset(snapshots[2])
    with pytest.raises(RuntimeError):
        feed.verify_replica_in_sync(spark.table(replica_table), snapshots[1])


def sync_sources(workspace, max_writes=None, **sources):
    """Sync each source into the workspace table with the same name."""
    pairs = [
        TablePair(name, source, workspace.table(name), "k")
        for name, source in sources.items()
    ]
    log_table = workspace.table("log")
    report_table = workspace.table("report")
    return table_set.sync_table_set(
        workspace.spark, pairs, log_table, report_table, max_writes=max_writes
    )


def test_table_is_synced_and_verified_with_single_source_read(spark, workspace):
    source_df = spark.range(100).toDF("k")
    read_counter = spark.sparkContext.accumulator(0)
    workspace.copy_of(source_df.where("k >= 10"), "first")
    assert not sync_sources(
        workspace,
        max_writes=1,
        first=with_read_counter(source_df, read_counter),
        second=source_df,
    )
    assert read_counter.value == 100


def test_snapshot_is_isolated_from_source_updates_after_preview(
    spark, frame, workspace, in_database, run_in_database
):
    rows = [(1, EARLY), (2, CUTOFF), (3, LATE)]
    schema = "k int, t timestamp_ntz"
    source = in_database("k INT, t TIMESTAMP", rows)
    previews = []
    staging_table = workspace.empty(frame([], schema).schema, "staging")

    def record_preview_and_update_source(preview_rows):
        previews.append(to_multiset(preview_rows))
        run_in_database(f"UPDATE {source.table} SET k = k + 10")

    snapshot_df = sync_window_snapshot(
        spark,
        source,
        frame(rows[:1], schema),
        staging_table,
        "k",
        "t",
        EARLY,
        CUTOFF,
        record_preview_and_update_source,
    )
    assert [to_multiset(snapshot_df)] == previews == [
        to_multiset(rows[:2])
    ] and to_multiset(spark.table(staging_table)) == to_multiset(rows[1:2])
