"""Tests for snapshots and deletion vectors: read visibility, written data, and state after an interruption."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from lakelevel.jobs import levelling, merge, rewrite
from lakelevel.jobs.levelling import compact_table, level_lake
from lakelevel.jobs.summaries import net_changes_from_summaries
from lakelevel.jobs.table_set import DatedPair, TablePair
from lakelevel.operators import ordering, skew
from lakelevel.sources import publish
from tests.support import (
    parse_timestamp,
    to_multiset,
    get_parquet_mtimes,
    with_read_counter,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2018, 10, day) for day in (1, 2, 3))
EARLY, LATE, FIRST_RUN, SECOND_RUN = (
    parse_timestamp(f"2019-03-0{day} 06:00") for day in (1, 2, 3, 4)
)
DATED, ROWS = "k int, day date", "k int, v string"
LAKE_SCHEMA = f"{ROWS}, loaded_at timestamp_ntz"
WEEK_ROWS = [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY), (4, None)]
EDGE_CASE_ROWS = [(1, MONDAY), (1, MONDAY), (None, MONDAY), (None, None)]


def compute_reference_sync(lake_rows, source_rows, load_time):
    unmatched_counts = Counter(source_rows)
    retained_rows = []
    for *row, loaded_at in sorted(lake_rows, key=lambda row: row[-1]):
        if unmatched_counts[tuple(row)] > 0:
            unmatched_counts[tuple(row)] -= 1
            retained_rows.append((*row, loaded_at))
    return retained_rows + [(*row, load_time) for row in unmatched_counts.elements()]


def test_bytes_written_scale_with_change_size(spark, workspace):
    source = spark.range(300_000).selectExpr("id", "md5(string(id)) AS v")
    extra_columns = {
        "loaded_at": lit(str(EARLY)).cast("timestamp_ntz"),
        "part": col("id") % 4,
    }
    lake = workspace.with_snapshots(source.withColumns(extra_columns), "lake", "part")
    mtimes_before = get_parquet_mtimes(workspace)
    updated_df = source.withColumn("v", expr("if(id % 10000 = 0, 'corrected', v)"))
    assert level_lake(
        spark, updated_df, lake, LATE, derived={"part": extra_columns["part"]}
    ) == (30, 30)
    mtimes_after = get_parquet_mtimes(workspace)
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        sum(
            Path(path).stat().st_size
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        < 20_000
    )
    assert (
        compact_table(spark, lake) == 1
        and levelling.net_changes(spark.table(lake), updated_df).isEmpty()
    )


def test_deletes_latest_duplicates_of_skewed_row(spark, workspace):
    loaded_at_expr = "timestamp_ntz'2019-01-01' + id * INTERVAL 1 SECOND AS loaded_at"
    lake = workspace.with_snapshots(
        spark.range(90_000, numPartitions=3).selectExpr("1 AS k", loaded_at_expr),
        "lake",
    )
    assert level_lake(spark, spark.range(3_601).selectExpr("1 AS k"), lake, LATE) == (
        86_399,
        0,
    )
    assert to_multiset(
        spark.table(lake).agg(count("*"), F.max("loaded_at"))
    ) == to_multiset([(3_601, parse_timestamp("2019-01-01 01:00"))])


def test_join_to_delete_counts_is_evaluated_once(spark, frame, workspace, monkeypatch):
    read_counter = spark.sparkContext.accumulator(0)

    def counting_join(*args, **kwargs):
        return with_read_counter(skew.lookup_join(*args, **kwargs), read_counter)

    monkeypatch.setattr(levelling, "lookup_join", counting_join)
    lake_rows = [
        (None, None, EARLY),
        (None, None, LATE),
        (1, "", EARLY),
        (1, "", EARLY),
        (2, "stays", EARLY),
    ]
    source_rows = [(None, None), (1, None), (1, None), (2, "stays")]
    lake = workspace.with_snapshots(frame(lake_rows, LAKE_SCHEMA), "lake")
    assert level_lake(spark, frame(source_rows, ROWS), lake, FIRST_RUN) == (3, 2)
    assert (
        to_multiset(spark.table(lake))
        == to_multiset(compute_reference_sync(lake_rows, source_rows, FIRST_RUN))
        and read_counter.value == 4
    )
    assert (
        level_lake(spark, frame([], ROWS), lake, SECOND_RUN) == (4, 0)
        and spark.table(lake).isEmpty()
    )
    assert level_lake(spark, frame([], ROWS), lake, SECOND_RUN) == (0, 0)


def test_ranks_duplicates_of_skewed_row_in_blocks(spark, workspace, monkeypatch):
    skewed_df = spark.range(150_000, numPartitions=3).selectExpr(
        "if(id % 5 = 0, NULL, id) AS k"
    )
    lake = workspace.with_snapshots(
        skewed_df.selectExpr("k", "timestamp_ntz'2019-01-01' AS loaded_at"), "lake"
    )
    into_blocks_spy = Mock(wraps=ordering.into_blocks)
    monkeypatch.setattr(ordering, "into_blocks", into_blocks_spy)
    assert (
        level_lake(spark, skewed_df.distinct(), lake, LATE) == (29_999, 0)
        and into_blocks_spy.call_count == 1
    )
