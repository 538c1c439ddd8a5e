"""Tests for sync jobs with JDBC and catalog table sources, including interruptions and reruns."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from lakelevel import (
    Sizing,
    cli,
    initial_load,
    sync_day_sliced,
    sync_full_table,
    sync_window,
)
from lakelevel.jobs import incremental, resume
from lakelevel.jobs.requests import run_sync_requests
from lakelevel.jobs.sync import extract_window
from lakelevel.sources.jdbc import scan_jdbc
from lakelevel.transit.tables import SCHEMAS
from tests.support import parse_timestamp, to_multiset, fail_on_nth_call

SCHEMA = "k bigint, t timestamp_ntz, v string"
START = parse_timestamp("2018-10-01")
INSIDE = parse_timestamp("2018-10-04 12:00")
END = parse_timestamp("2018-10-06")
MANY_SPLITS = Sizing(small_table=1, rows_per_split=2, probe_rows=4)

UNCHANGED = (1, START, "held")
CHANGED = (2, INSIDE, "changed")
NEW = (3, INSIDE, "O'Brien")
NULL_KEY = (None, INSIDE, None)
IN_LAKE_AT_END = (5, INSIDE, "its lake row is dated exactly at the end")
IN_LAKE_BEFORE_START = (6, START, "its lake row is dated before the start")
NEW_AT_END = (7, END, "")
AFTER_WINDOW = (8, END + timedelta(microseconds=1), "late")
NULL_DATE = (9, None, "undated")

SOURCE = [
    UNCHANGED,
    UNCHANGED,
    CHANGED,
    NEW,
    NEW,
    NULL_KEY,
    IN_LAKE_AT_END,
    IN_LAKE_BEFORE_START,
    NEW_AT_END,
]
SOURCE += [AFTER_WINDOW, NULL_DATE]
LAKE = [
    UNCHANGED,
    (2, INSIDE, "old"),
    NULL_KEY,
    (5, END, "x"),
    (6, parse_timestamp("2018-09-30"), "x"),
    (10, START, "gone"),
]
EXPECTED_SLICED_ROWS = [NEW, NEW, IN_LAKE_BEFORE_START]
UNMATCHED = [row for row in SOURCE if row not in LAKE]


@pytest.fixture(scope="module")
def database(in_database):
    return in_database("k BIGINT, t TIMESTAMP, v VARCHAR(60)", SOURCE)


@pytest.fixture(params=["database", "table"])
def source(request, database, frame, workspace):
    return (
        database
        if request.param == "database"
        else workspace.copy_of(frame(SOURCE, SCHEMA), "source")
    )


@pytest.fixture
def lake(frame, workspace):
    return workspace.copy_of(frame(LAKE, SCHEMA), "lake")


@pytest.fixture
def staging(frame, workspace):
    return workspace.empty(frame([], SCHEMA).schema, "staging")


def test_window_sync_appends_again_on_rerun(spark, source, lake, staging):
    expected = [*EXPECTED_SLICED_ROWS, NULL_KEY, NEW_AT_END]
    for run_number in (1, 2):
        assert sync_window(spark, source, lake, staging, "K", "T", START, END) == len(
            expected
        )
        assert to_multiset(spark.table(staging)) == to_multiset(expected * run_number)


@pytest.mark.parametrize("days", [1, 2, 100])
def test_day_sliced_sync_is_independent_of_slice_length(
    spark, source, lake, staging, days
):
    sync_day_sliced(
        spark, source, lake, staging, ["k"], "t", "2018-10-01", date(2018, 10, 6), days
    )
    assert to_multiset(spark.table(staging)) == to_multiset(EXPECTED_SLICED_ROWS)


@pytest.mark.parametrize("split_column", ["k", "T", "v"])
def test_full_table_sync_is_independent_of_split_column(
    spark, source, lake, staging, split_column
):
    sync_full_table(spark, source, lake, staging, split_column, sizing=MANY_SPLITS)
    assert to_multiset(spark.table(staging)) == to_multiset(UNMATCHED)


def test_full_table_sync_is_idempotent_when_lake_is_staging_table(spark, source, lake):
    assert [sync_full_table(spark, source, lake, lake, "k") for _ in range(2)] == [
        len(UNMATCHED),
        0,
    ]


def test_timezone_aware_lake_timestamps_match_jdbc_source(
    spark, database, frame, staging
):
    tz_aware_df = frame(LAKE, SCHEMA).withColumn("t", col("t").cast("timestamp"))
    sync_full_table(spark, database, tz_aware_df, staging, "t", sizing=MANY_SPLITS)
    assert to_multiset(spark.table(staging)) == to_multiset(UNMATCHED)


@pytest.mark.parametrize("split_column", ["k", "v"])
def test_initial_load_copies_every_row_once(spark, source, workspace, split_column):
    target = workspace.table("first")
    assert initial_load(spark, source, target, split_column, sizing=MANY_SPLITS) == len(
        SOURCE
    )
    with pytest.raises(ValueError, match="already exists"):
        initial_load(spark, source, target, split_column)
    assert to_multiset(spark.table(target)) == to_multiset(SOURCE)


def test_extract_is_partitioned_by_day(spark, source, tmp_path):
    extracted_df = extract_window(
        spark, source, str(tmp_path / "out"), "t", INSIDE, END, "day"
    )
    assert to_multiset(extracted_df) == to_multiset(
        (*row, row[1].date()) for row in SOURCE if row[1] in (INSIDE, END)
    )
    assert sorted(path.name for path in tmp_path.glob("out/day=*")) == [
        "day=2018-10-04",
        "day=2018-10-06",
    ]


def test_rejects_invalid_arguments_before_writing(
    spark, source, lake, staging, workspace
):
    missing_column_df = spark.table(lake).drop("v")
    missing_table = workspace.table("absent")
    invalid_calls = [
        lambda: sync_window(spark, source, lake, staging, "k", "t", END, START),
        lambda: sync_window(spark, source, lake, staging, [], "t", START, END),
        lambda: sync_window(spark, source, lake, staging, "k,nope", "t", START, END),
        lambda: sync_window(spark, source, lake, staging, "k", "nope", START, END),
        lambda: sync_window(spark, source, lake, missing_table, "k", "t", START, END),
        lambda: sync_day_sliced(spark, source, lake, staging, "k", "t", START, END, 0),
        lambda: sync_full_table(spark, source, missing_column_df, staging, "k"),
        lambda: sync_full_table(spark, source, lake, staging, "nope"),
        lambda: sync_full_table(spark, source, lake, staging, "k", max_splits=0),
        lambda: initial_load(spark, source, missing_table, "nope"),
    ]
    for call in invalid_calls:
        with pytest.raises(ValueError):
            call()
    assert spark.table(staging).isEmpty() and not spark.catalog.tableExists(
        missing_table
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, workspace):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made to fail for the test")

    ids_df = spark.range(2_000, numPartitions=2)
    flaky_df = ids_df.mapInArrow(fail_first_attempt, "id long")
    staging = workspace.empty(ids_df.schema, "staging")
    assert sync_full_table(spark, flaky_df, spark.range(500), staging, "id") == 1_500
    assert to_multiset(spark.table(staging)) == to_multiset(
        (n,) for n in range(500, 2_000)
    )


def test_resumed_sync_stages_each_slice_once(
    spark, source, lake, workspace, monkeypatch
):
    staging = workspace.table("slices")
    checkpoint_table = workspace.table("ledger")

    def run_sync(days=1, **kwargs):
        return resume.sync_day_sliced_resumable(
            spark,
            source,
            lake,
            staging,
            checkpoint_table,
            "k",
            "t",
            START,
            END,
            days,
            slices_per_commit=2,
            **kwargs,
        )

    assert run_sync(max_slices=2) == [0, 1]
    fail_on_nth_call(monkeypatch, resume, "sink_append", 1)
    with pytest.raises(InterruptedError):
        run_sync()
    assert spark.table(staging).count() == len(EXPECTED_SLICED_ROWS)
    assert run_sync() == [2, 3, 4]
    assert run_sync() == []
    assert to_multiset(spark.table(staging)) == to_multiset(
        (*row, (row[1] - START).days) for row in EXPECTED_SLICED_ROWS
    )
    with pytest.raises(ValueError, match="another slice length"):
        run_sync(days=2)


def test_requests_write_separate_tables_and_report_rejection_reasons(
    spark, frame, source, lake, workspace
):
    dates = START.date(), END.date()
    rows = [
        (1, "Sliced", *dates, " K ", 2),
        (2, "window", *dates, "k,x", None),
        (3, "full", *[None] * 4),
    ]
    requests = frame(rows, SCHEMAS["sync_request"])
    report = workspace.table("report")
    run_sync_requests(
        spark, requests, source, lake, "t", "k", workspace.table("out_"), report
    )
    outcomes = {row.request_no: row for row in spark.table(report).collect()}
    assert to_multiset(spark.table(outcomes[1].output_table)) == to_multiset(
        EXPECTED_SLICED_ROWS
    )
    assert to_multiset(spark.table(outcomes[3].output_table)) == to_multiset(UNMATCHED)
    assert (
        outcomes[2].status == "rejected" and "unknown column 'x'" in outcomes[2].reason
    )
    assert not spark.catalog.tableExists(workspace.table("out_2"))


def test_request_failure_is_reported_before_raising(spark, frame, lake, workspace):
    requests = frame(
        [(1, "full", *[None] * 4), (2, "initial", *[None] * 4)], SCHEMAS["sync_request"]
    )
    source = frame(SOURCE, SCHEMA)
    missing_column_df = spark.table(lake).drop("v")
    report = workspace.table("report")
    with pytest.raises(ExceptionGroup):
        run_sync_requests(
            spark,
            requests,
            source,
            missing_column_df,
            "t",
            "k",
            workspace.table("out_"),
            report,
        )
    assert to_multiset(
        spark.table(report).select("request_no", "status")
    ) == to_multiset([(1, "failed"), (2, "done")])


def test_rerun_compares_only_changed_days(
    spark, frame, lake, staging, workspace, monkeypatch
):
    def run_sync(rows):
        fingerprint_table = workspace.table("fingerprints")
        return incremental.sync_changed_days(
            spark, frame(rows, SCHEMA), lake, staging, fingerprint_table, "t"
        )

    fail_on_nth_call(monkeypatch, incremental, "append_delta", 1)
    with pytest.raises(InterruptedError):
        run_sync(SOURCE)
    assert [run_sync(SOURCE), run_sync(SOURCE[::-1])] == [len(UNMATCHED), 0]
    corrected_row = (9, None, "corrected")
    assert run_sync([*SOURCE[:-1], corrected_row]) == 1
    assert to_multiset(spark.table(staging)) == to_multiset([*UNMATCHED, corrected_row])


def test_watermarks_advance_only_after_append(
    spark, frame, staging, workspace, monkeypatch
):
    new_rows = [(1, END, "later"), (None, START, "a group without a mark")]
    rows = [*new_rows, (1, INSIDE, "at the mark"), (2, None, "never")]
    watermark_table = workspace.table("marks")

    def run_sync(source_rows, lake_rows):
        dfs = frame(source_rows, SCHEMA), frame(lake_rows, SCHEMA)
        return incremental.sync_from_high_water_mark(
            spark, *dfs, staging, watermark_table, "k", "t"
        )

    fail_on_nth_call(monkeypatch, incremental, "sink_append", 1)
    with pytest.raises(InterruptedError):
        run_sync(rows, [(1, INSIDE, "")])
    assert run_sync(rows, lake_rows=[]) == 2
    assert run_sync([*rows, (None, END, "newer")], lake_rows=[]) == 1
    assert to_multiset(spark.table(staging)) == to_multiset(
        [*new_rows, (None, END, "newer")]
    )


def test_skips_old_rows_and_fully_stages_groups_without_watermark(
    spark, frame, source, staging, workspace
):
    lake_df = frame(
        [(k, INSIDE, "") for k in (1, 2, 3, 5, 7, None)] + [(8, AFTER_WINDOW[1], "")],
        SCHEMA,
    )
    staged_counts = [
        incremental.sync_from_high_water_mark(
            spark, source, lake_df, staging, workspace.table("marks"), "k", "t"
        )
        for _ in range(2)
    ]
    assert staged_counts == [2, 0] and to_multiset(spark.table(staging)) == to_multiset(
        [NEW_AT_END, IN_LAKE_BEFORE_START]
    )


def test_detects_changed_days_in_jdbc_source(spark, database, lake, staging, workspace):
    staged_counts = [
        incremental.sync_changed_days(
            spark, database, lake, staging, workspace.table("prints"), "t"
        )
        for _ in range(2)
    ]
    assert staged_counts == [len(UNMATCHED), 0] and to_multiset(
        spark.table(staging)
    ) == to_multiset(UNMATCHED)


@pytest.mark.parametrize("stopped_write", [2, 3])
def test_catch_up_resumes_from_target_state(
    spark, source, lake, workspace, monkeypatch, stopped_write
):
    log_table = workspace.table("log")
    fail_on_nth_call(monkeypatch, incremental, "sink_append", stopped_write)
    with pytest.raises(InterruptedError):
        incremental.catch_up_in_batches(
            spark, source, lake, log_table, "t", days_per_round=2
        )
    incremental.catch_up_in_batches(
        spark, source, lake, log_table, "t", days_per_round=2
    )
    assert to_multiset(spark.table(lake)) == to_multiset(LAKE + UNMATCHED)
    assert to_multiset(spark.table(log_table)) == to_multiset(
        [
            (1, 2, START.date(), INSIDE.date(), 5, 3),
            (2, 2, END.date(), END.date(), 3, 0),
        ]
    )


@pytest.mark.parametrize(
    ("job", "arguments", "expected"),
    [
        (
            "sliced",
            "--keys k --date-column T --start 2018-10-01 --end 2018-10-06 --days-per-slice 2",
            EXPECTED_SLICED_ROWS,
        ),
        (
            "window",
            "--keys k,t --date-column t --start 2018-10-06 --end 2018-10-06",
            [NEW_AT_END],
        ),
        (
            "full",
            "--split-column k --max-connections 2 --option queryTimeout=60",
            UNMATCHED,
        ),
    ],
)
def test_cli_runs_sync_jobs(spark, database, lake, staging, job, arguments, expected):
    argv = [
        job,
        "--url",
        database.url,
        "--source",
        database.table,
        "--lake",
        lake,
        "--staging",
        staging,
    ]
    assert cli.run(
        spark, cli.build_parser().parse_args(argv + arguments.split())
    ) == len(expected)
    assert to_multiset(spark.table(staging)) == to_multiset(expected)


def test_jdbc_decimals_are_downcast_only_on_request(spark, in_database, lake, staging):
    decimal_source = in_database("k DECIMAL(31,10), t TIMESTAMP, v VARCHAR(60)", SOURCE)
    argv = [
        "full",
        "--url",
        decimal_source.url,
        "--source",
        decimal_source.table,
        "--lake",
        lake,
        "--staging",
        staging,
    ]
    with pytest.raises(ValueError, match=r"K \(decimal\(31,10\)\) into k \(bigint\)"):
        cli.run(spark, cli.build_parser().parse_args([*argv, "--split-column", "k"]))
    cli.run(
        spark,
        cli.build_parser().parse_args(
            [*argv, "--split-column", "k", "--types-from-lake"]
        ),
    )
    assert to_multiset(spark.table(staging)) == to_multiset(UNMATCHED)


def test_cli_runs_initial_load_from_catalog_table(spark, lake, workspace):
    argv = [
        "initial",
        "--source",
        lake,
        "--target",
        workspace.table("copy"),
        "--split-column",
        "k",
    ]
    assert cli.run(spark, cli.build_parser().parse_args(argv)) == len(LAKE)
