"""Test staging promotion, upserts, compaction, repair and column backfills, including failure recovery."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lakelevel.jobs import merge, quarantine, rewrite
from lakelevel.jobs.quarantine import ForeignKey, sync_with_quarantine
from lakelevel.sources import publish
from lakelevel.sources.dumps import LINE_SCHEMA, DumpFormat
from tests.support import (
    parse_timestamp,
    to_multiset,
    count_files_read,
    fail_on_nth_call,
)

MONDAY, TUESDAY, WEDNESDAY = (parse_timestamp(f"2018-10-0{n} 08:00") for n in (1, 2, 3))
DATED_SCHEMA = "v string, t timestamp_ntz"


def test_promotion_retry_is_idempotent(spark, frame, workspace, monkeypatch):
    lake_table = workspace.copy_of(
        frame([(1, "a", 0), (1, "a", 0)], "k int, v string, run int"), "lake"
    )
    staged_rows = [(1, "a"), (1, "b"), (None, None), (None, None)]
    staging_table = workspace.copy_of(frame(staged_rows, "k int, v string"), "staging")
    fail_on_nth_call(monkeypatch, merge, "clear_table", 1)
    with pytest.raises(InterruptedError):
        merge.promote_staging(spark, staging_table, lake_table, {"run": lit(1)})
    assert spark.table(staging_table).count() == len(staged_rows)
    assert merge.promote_staging(spark, staging_table, lake_table, {"run": lit(2)}) == 0
    assert spark.table(staging_table).isEmpty()
    assert to_multiset(spark.table(lake_table)) == to_multiset(
        [(1, "a", 0), (1, "a", 0), (1, "b", 1), (None, None, 1)]
    )


def test_staging_is_preserved_when_append_fails(spark, frame, workspace):
    lake_table, staging_table = (
        workspace.copy_of(frame([(n,)], "k int"), f"t{n}") for n in (1, 2)
    )
    with pytest.raises(ValueError):
        merge.promote_staging(spark, staging_table, lake_table, {"unexpected": lit(1)})
    assert spark.table(staging_table).count() == 1


def test_upsert_keeps_latest_record_and_is_idempotent(spark, frame, workspace):
    schema = "k int, v string, t int"
    table = workspace.table("current")
    lake_rows = [
        (1, "old", 1),
        (1, "new", 2),
        (2, "z", 1),
        (3, "alone", None),
        (None, "a", 1),
        (None, "b", 1),
    ]
    staged_rows = [
        (1, "late", 1),
        (2, "a", 1),
        (2, "b", 1),
        (4, None, None),
        (None, "a", 1),
    ]
    merge.create_current_state(frame(lake_rows, schema), table, "k", "t")
    for _ in range(2):
        merge.upsert_staging(frame(staged_rows, schema), table, "k", "t")
        expected_lake_rows = [
            (*row, "lake") for row in (lake_rows[1], lake_rows[3], lake_rows[5])
        ]
        assert to_multiset(merge.read_current_state(spark, table)) == to_multiset(
            expected_lake_rows + [(*row, "staging") for row in staged_rows[2:]]
        )


def test_upsert_io_is_proportional_to_batch_size(spark, workspace, monkeypatch):
    lake_df = spark.range(100_000).selectExpr(
        "id AS k", "date'2018-10-01' + int(id % 20) AS t", "1 AS changed"
    )
    table = workspace.table("current")
    file_counts = []
    original_materialize = merge.materialize_counted
    merge.create_current_state(lake_df, table, "k,t", "changed", grain="day")
    monkeypatch.setattr(
        merge,
        "materialize_counted",
        lambda df: file_counts.append(count_files_read(df, "current__rows"))
        or original_materialize(df),
    )
    assert merge.upsert_staging(
        lake_df.where("k % 10000 = 0").withColumn("changed", lit(2)),
        table,
        "k,t",
        "changed",
    )
    assert file_counts == [1]
    assert [
        spark.table(table + suffix).count() for suffix in ("", "__rows", "__vectors")
    ] == [100_000, 100_010, 10]


def test_promotion_and_compaction_preserve_negative_zero(spark, frame, workspace):
    schema = "x double, t timestamp_ntz"
    lake_table = workspace.copy_of(frame([], schema), "lake")
    staging_table = workspace.copy_of(frame([(-0.0, MONDAY)] * 2, schema), "staging")
    merge.promote_staging(spark, staging_table, lake_table)
    rewrite.compact_lake(
        spark.table(lake_table).withColumn("loaded", lit(1)),
        workspace.table("compact"),
        "t",
        "loaded",
    )
    assert (
        to_multiset(spark.table(lake_table).select("x"))
        == to_multiset(spark.table(workspace.table("compact")).select("x"))
        == to_multiset([(-0.0,)])
    )


def test_soft_delete_persists_until_key_reappears_in_source(spark, frame, workspace):
    table = workspace.table("mirror")
    loads_df = frame(
        [(1, "a", 1), (1, "b", 2), (2, "c", 1)], "id long, name string, loaded int"
    )
    merge.create_mirror(loads_df, table, "id", "loaded")
    steps = [
        (
            [(1, None), (3, "d")],
            [
                (1, None, "update", False),
                (2, "c", "delete", True),
                (3, "d", "insert", False),
            ],
        ),
        (
            [(1, None)],
            [
                (1, None, "keep", False),
                (2, "c", "delete", True),
                (3, "d", "delete", True),
            ],
        ),
        (
            [(2, "c")],
            [
                (1, None, "delete", True),
                (2, "c", "insert", False),
                (3, "d", "delete", True),
            ],
        ),
    ]
    for source_rows, expected in steps:
        merge.mirror_source(frame(source_rows, "k int, v string"), table, "id")
        assert to_multiset(spark.table(table)) == to_multiset(expected)


def test_compaction_with_data_loss_is_not_published(
    spark, frame, workspace, monkeypatch
):
    lake_df = frame(
        [("a", MONDAY, 1), ("a", MONDAY, 2), ("b", None, 1)],
        f"{DATED_SCHEMA}, loaded int",
    )
    table = workspace.table("compact")
    monkeypatch.setattr(publish, "clustered", lambda df, *_: df.where("v = 'a'"))
    with pytest.raises(RuntimeError, match="unchanged"):
        rewrite.compact_lake(lake_df, table, "t", "loaded")
    assert spark.table(table).isEmpty()

    monkeypatch.undo()
    rewrite.compact_lake(lake_df, table, "t", "loaded")
    assert to_multiset(spark.table(table)) == to_multiset(
        [("a", MONDAY, 1, 2, 2, MONDAY.date()), ("b", None, 1, 1, 1, None)]
    )


def test_repair_rewrites_only_mismatched_partitions_and_resumes_after_failure(
    spark, frame, workspace, monkeypatch
):
    source_df = frame(
        [("same", MONDAY), ("twice", TUESDAY), ("twice", TUESDAY), ("new", None)],
        DATED_SCHEMA,
    )
    lake_df = frame(
        [("same", MONDAY), ("twice", TUESDAY), ("gone", WEDNESDAY)], DATED_SCHEMA
    )
    lake_table = workspace.copy_of(
        lake_df.withColumn("day", col("t").cast("date")), "lake", ["day"]
    )
    monday_files = {
        path for path in spark.table(lake_table).inputFiles() if "10-01" in path
    }

    original_point_partitions = publish._point_partitions

    def fail_after_first_partition(session, table, name, locations, existing):
        original_point_partitions(
            session, table, name, dict([min(locations.items())]), existing
        )
        raise InterruptedError

    monkeypatch.setattr(publish, "_point_partitions", fail_after_first_partition)
    with pytest.raises(InterruptedError):
        rewrite.repair_days(source_df, lake_table, "t")
    monkeypatch.undo()
    assert set(rewrite.repair_days(source_df, lake_table, "t")) == {
        WEDNESDAY.date(),
        None,
    }
    assert rewrite.repair_days(source_df, lake_table, "t") == []
    assert to_multiset(spark.table(lake_table).drop("day")) == to_multiset(source_df)
    assert monday_files <= set(spark.table(lake_table).inputFiles())


def test_backfills_added_column_only_when_source_value_is_unambiguous(
    spark, frame, workspace
):
    source_values = [(1, 5), (1, 5), (1, None), (2, 6), (2, 7), (3, None), (None, 8)]
    source_df = frame(
        [(k, added, "") for k, added in source_values], "k int, added int, V string"
    )
    lake_df = frame(
        [("x", k, 0) for k in (1, 1, 2, 3, 4, None)], "v string, K int, loaded int"
    )
    target_table = workspace.table("widened")
    assert rewrite.backfill_added_columns(source_df, lake_df, target_table, "k") == [
        "added"
    ]
    assert spark.table(target_table).columns == [
        "K",
        "added",
        "v",
        "loaded",
        "fill_status",
    ]
    assert to_multiset(
        spark.table(target_table).select("K", "added", "fill_status")
    ) == to_multiset(
        [(1, 5, "filled")] * 2
        + [(2, None, "ambiguous")]
        + [(k, None, "absent") for k in (3, 4, None)]
    )
    with pytest.raises(ValueError, match="no column"):
        rewrite.backfill_added_columns(
            source_df, source_df, workspace.table("other"), "k"
        )


def test_changed_rows_are_staged_or_quarantined_with_first_violation(
    spark, frame, workspace
):
    valid_rows = [(1, "known"), (1, "known"), (2, None)]
    invalid_rows = [
        (None, "other", "null_key"),
        (3, "other", "conflicting_key"),
        (4, "Known", "unknown_stop"),
    ]
    lake_df = frame([(3, "known")], "k int, stop string")
    source_df = frame(
        valid_rows + [row[:2] for row in invalid_rows], lake_df.schema
    ).union(lake_df)
    staging_table = workspace.empty(lake_df.schema, "staging")
    quarantine_table = workspace.table("quarantine")
    codes_df = frame([("known",), ("known",), (None,)], "code string")
    stop_fk = ForeignKey("stop", codes_df, "unknown_stop", parent_column="code")
    assert sync_with_quarantine(
        source_df, lake_df, staging_table, quarantine_table, "k", [stop_fk]
    ) == (3, 3)
    assert to_multiset(spark.table(staging_table)) == to_multiset(valid_rows)
    assert to_multiset(spark.table(quarantine_table)) == to_multiset(invalid_rows)


def test_retry_after_failure_between_quarantine_and_valid_writes_adds_no_duplicates(
    spark, frame, workspace, monkeypatch
):
    source_df = frame([(1,), (None,), (None,)], "k int")
    staging_table = workspace.table("staging")
    quarantine_table = workspace.table("aside")
    workspace.empty(source_df.schema, "staging")
    # The malformed line is synthetic test data.
    lines_df = frame([("f", 1, "1"), ("f", 2, "x")], LINE_SCHEMA)
    dump_format = DumpFormat(StructType.fromDDL("a int"))
    target_table = workspace.table("loaded")
    bad_lines_table = workspace.table("bad_lines")
    jobs = {
        "sink_append": lambda: sync_with_quarantine(
            source_df, source_df.limit(0), staging_table, quarantine_table, "k"
        ),
        "sink_create": lambda: quarantine.load_dump(
            lines_df, dump_format, target_table, bad_lines_table
        ),
    }
    for final_sink, job in jobs.items():
        fail_on_nth_call(monkeypatch, quarantine, final_sink, 1)
        with pytest.raises(InterruptedError):
            job()
        job()
    assert [
        spark.table(table).count()
        for table in (staging_table, quarantine_table, target_table, bad_lines_table)
    ] == [1, 2, 1, 1]


def test_new_duplicates_of_quarantined_row_are_also_quarantined(
    spark, frame, workspace
):
    empty_df = frame([], "k int")
    quarantine_table = workspace.table("aside")
    staging_table = workspace.empty(empty_df.schema, "staging")
    results = [
        sync_with_quarantine(
            frame([(None,)] * n, "k int"),
            empty_df,
            staging_table,
            quarantine_table,
            "k",
        )
        for n in (1, 3, 2)
    ]
    assert results == [(0, 1), (0, 2), (0, 0)] and to_multiset(
        spark.table(quarantine_table)
    ) == to_multiset([(None, "null_key")] * 3)
