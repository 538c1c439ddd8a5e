"""Test that erasure of suppressed rows covers every file, resumes after interruption and is permanent."""

from __future__ import annotations

import pytest

from lakelevel.jobs import erasure
from lakelevel.jobs.erasure import (
    ErasureTarget,
    add_to_suppression_list,
    erase,
    erase_and_sync,
)
from lakelevel.sources import publish
from tests.support import to_multiset, fail_on_nth_call, get_parquet_mtimes

STOP_SCHEMA = "line int, trip int"


@pytest.fixture
def barred(frame, workspace):
    assert (
        add_to_suppression_list(
            workspace.table("barred"),
            [frame([(1,), (1,), (None,)], "line int"), frame([(10,)], "trip int")],
        )
        == 2
    )
    return workspace.table("barred")


def test_suppression_list_is_append_only(spark, frame, barred):
    assert (
        add_to_suppression_list(barred, [frame([], "line int")]) == 0
        and add_to_suppression_list(barred, [frame([(10,), (11,)], "trip int")]) == 1
    )
    assert to_multiset(spark.table(barred)) == to_multiset(
        [(1, None), (None, 10), (None, 11)]
    )


def test_rewrites_only_partitions_with_suppressed_rows(spark, frame, workspace, barred):
    retained_rows = [(2, 20, 1), (2, 20, 1), (None, None, 3)]
    df = frame(
        [*retained_rows, (1, 20, 1), (2, 10, 2), (1, None, None)],
        f"{STOP_SCHEMA}, day int",
    )
    table = workspace.copy_of(df, "stops", ["day"])
    unaffected_files = [
        path for path in spark.table(table).inputFiles() if "day=3" in path
    ]
    assert [erase(spark, ErasureTarget(table), barred) for _ in range(2)] == [3, 0]
    assert to_multiset(spark.table(table)) == to_multiset(retained_rows) and set(
        unaffected_files
    ) < set(spark.table(table).inputFiles())


def test_rerun_completes_erasure_and_sync_does_not_restore_erased_rows(
    spark, frame, workspace, barred, monkeypatch
):
    def create_target(name, rows, schema=STOP_SCHEMA, **column_mapping):
        publish.replace_table(
            frame(rows, schema), workspace.empty(frame([], schema).schema, name)
        )
        return ErasureTarget(workspace.table(name), column_mapping)

    trips = create_target(
        "trips",
        [(1, 10), (2, 10), (2, 20)],
        "route int, id int",
        line="route",
        trip="id",
    )
    lake = create_target("lake", [(1, 11), (2, 20), (None, None)])
    staging = create_target("staging", [(3, 10)])
    source = frame([(1, 11), (4, 10), (2, 20), (5, None), (5, None)], STOP_SCHEMA)
    report = workspace.table("report")

    def run():
        erase_and_sync(
            spark, barred, source, lake, staging, [trips], "trip", report, "line"
        )

    fail_on_nth_call(monkeypatch, erasure, "erase", 2)
    with pytest.raises(InterruptedError):
        run()
    run()
    assert to_multiset(spark.table(report)) == to_multiset(
        [
            ("trips", 2, 1, 0, 0, 1),
            ("lake", 1, 1, 1, 0, 0),
            ("lake", 2, 1, 0, 0, 1),
            ("lake", None, 1, 0, 0, 1),
            ("staging", 3, 1, 1, 0, 0),
            ("staging", 5, 0, 0, 2, 2),
        ]
    )
    for name, rows in {
        "trips": [(2, 20)],
        "lake": [(2, 20), (None, None)],
        "staging": [(5, None)] * 2,
    }.items():
        assert to_multiset(
            spark.read.parquet(*get_parquet_mtimes(workspace, f"tables/{name}"))
        ) == to_multiset(rows)
