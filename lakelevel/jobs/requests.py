"""Run a batch of user-submitted sync requests against one source and its lake."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from lakelevel.functions.names import resolve_keys
from lakelevel.jobs.sync import (
    initial_load,
    sync_day_sliced,
    sync_full_table,
    sync_window,
)
from lakelevel.operators.windows import DaySlices, TimeWindow
from lakelevel.plans.reads import Source, open_source
from lakelevel.scratch import create_local_dataframe
from lakelevel.sources.catalog import check_table_absent, ensure_table
from lakelevel.sources.tables import Table, sink_create

_REPORT_SCHEMA = "request_no long, status string, rows_written long, output_table string, reason string"


def run_sync_requests(
    spark: SparkSession,
    requests_df: DataFrame,
    source: Source,
    lake: Table,
    date_column: str,
    split_column: str,
    output_prefix: str,
    report: str,
    max_workers: int = 4,
) -> None:
    """Run each valid request into its own new table and create the ``report`` table.

    ``requests_df`` has ``request_no``, ``job`` (window, sliced, full or initial), ``start_date``,
    ``end_date``, ``key_cols`` and ``days_per_task``. All requests are validated before any data is read.
    An invalid request is reported as ``rejected`` with a reason, writes nothing, and does not block
    the others. Output tables are named ``<output_prefix><request_no>``. A request that fails at runtime
    is reported as ``failed``, and its error is raised after the report is written.
    """
    check_table_absent(spark, report)
    source_df = open_source(spark, source)
    rejected, accepted = [], []
    for request in requests_df.toLocalIterator():
        output_table = output_prefix + str(request.request_no).replace("-", "minus_")
        try:
            check_table_absent(spark, output_table)
            job = _plan_request(
                request,
                source_df,
                source,
                lake,
                date_column,
                split_column,
                output_table,
            )
        except ValueError as exc:
            rejected.append((request.request_no, "rejected", None, None, str(exc)))
        else:
            accepted.append((request.request_no, output_table, job))

    with ThreadPoolExecutor(max_workers) as pool:
        inherit_job_group = inheritable_thread_target(spark)
        runs = [
            (request_no, table, pool.submit(inherit_job_group(job)))
            for request_no, table, job in accepted
        ]
    report_rows = [_build_report_row(*run) for run in runs] + rejected
    sink_create(
        create_local_dataframe(spark, report_rows, _REPORT_SCHEMA).coalesce(1), report
    )
    failures = [future.exception() for _, _, future in runs if future.exception()]
    if failures:
        raise ExceptionGroup(
            f"{len(failures)} valid requests failed; see {report}", failures
        )


def _build_report_row(request_no: int, output_table: str, future: Future) -> tuple:
    if future.exception():
        return request_no, "failed", None, output_table, str(future.exception())
    return request_no, "done", future.result(), output_table, None


def _plan_request(
    request: Row,
    source_df: DataFrame,
    source: Source,
    lake: Table,
    date_column: str,
    split_column: str,
    output_table: str,
) -> Callable[[], int]:
    """Return a callable that runs the request, or raise ``ValueError`` if the request is invalid."""
    spark = source_df.sparkSession
    job_type = (request.job or "").lower()
    if job_type == "initial":
        return partial(initial_load, spark, source, output_table, split_column)
    if job_type == "full":
        sync = partial(sync_full_table, spark, source, lake, output_table, split_column)
    elif job_type in ("window", "sliced"):
        keys = resolve_keys(source_df, request.key_cols)
        date_range = (request.start_date, request.end_date)
        common_args = spark, source, lake, output_table, keys, date_column, *date_range
        if job_type == "window":
            TimeWindow.between(*date_range)
            sync = partial(sync_window, *common_args)
        else:
            DaySlices.between(*date_range, request.days_per_task)
            sync = partial(sync_day_sliced, *common_args, request.days_per_task)
    else:
        raise ValueError(
            f"unknown job {request.job!r}; expected window, sliced, full or initial"
        )

    def create_and_sync() -> int:
        ensure_table(spark, output_table, source_df.schema)
        return sync()

    return create_and_sync
