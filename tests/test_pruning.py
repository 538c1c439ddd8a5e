"""Tests that batch-to-lake comparisons prune the lake scan to candidate matches at any batch size."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from lakelevel.operators import skew, windows
from lakelevel.operators.compare import distinct_new_rows
from lakelevel.plans.reads import read_after
from lakelevel.reports.reconcile import audit_staging
from lakelevel.streaming.running import override_session_conf
from tests.support import parse_timestamp, to_multiset, get_final_plan

FIRST = parse_timestamp("2018-11-01 23:30")
DAY = timedelta(days=1)
EVENT_SCHEMA = "k bigint, t timestamp_ntz"
LAKE = [(i, FIRST + i * DAY) for i in range(100)] + [(7, None), (None, FIRST)]


@pytest.fixture
def lake(spark, frame, workspace):
    return spark.table(workspace.copy_of(frame(LAKE, EVENT_SCHEMA), "lake"))


def get_pushed_filters(df) -> str:
    return " ".join(
        re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_final_plan(df))
    )


@pytest.mark.parametrize("data_type", ["timestamp_ntz", "timestamp", "date"])
def test_day_filter_is_exact_for_many_disjoint_ranges(lake, data_type):
    days = [
        None,
        date.min,
        date.max,
        *((FIRST + i * DAY).date() for i in range(0, 100, 3)),
    ]
    typed_df = lake.withColumn("t", col("t").cast(data_type))
    assert to_multiset(
        typed_df.where(windows.is_on_days(typed_df, "t", days)).select("k")
    ) == to_multiset((k,) for k in [*range(0, 100, 3), 7, None])
    assert typed_df.where(windows.is_on_days(typed_df, "t", [])).isEmpty()


def test_day_and_watermark_filters_are_pushed_down(spark, lake):
    assert "GreaterThanOrEqual(t,2018-11-04" in get_pushed_filters(
        lake.where(windows.is_on_days(lake, "t", [date(2018, 11, 4)]))
    )
    assert "GreaterThan(t,2018-11-01" in get_pushed_filters(
        read_after(spark, lake, "t", FIRST)
    )


@pytest.mark.parametrize("broadcast_bound", [0, 100])
def test_lake_scan_is_pruned_and_null_dates_still_match(
    frame, lake, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", broadcast_bound)
    batch_df = frame([LAKE[5], (7, None), (6, FIRST + 5 * DAY)], EVENT_SCHEMA)
    candidates_df, unmatched_df = skew.split_by_keys_of(lake, batch_df, ["k", "t"])
    assert to_multiset(candidates_df) == to_multiset(
        [LAKE[5], (7, None)]
    ) and to_multiset(candidates_df) + to_multiset(unmatched_df) == to_multiset(LAKE)
    assert to_multiset(distinct_new_rows(batch_df, lake)) == to_multiset(
        [(6, FIRST + 5 * DAY)]
    )
    for result_df in (
        distinct_new_rows(batch_df, lake),
        audit_staging(batch_df, batch_df, lake),
    ):
        assert all(
            predicate in get_pushed_filters(result_df)
            for predicate in (
                "GreaterThanOrEqual(t,2018-11-06",
                "IsNull(t)",
                "LessThanOrEqual(k,7)",
            )
        )


def test_hot_key_threshold_is_relative_to_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1)
    df = spark.range(600_000, numPartitions=4).select((col("id") % 40).alias("k"))
    assert skew.find_hot_key_hashes(df, [col("k")]) == []
    with override_session_conf(spark, {"spark.sql.shuffle.partitions": 50}):
        assert len(skew.find_hot_key_hashes(df, [col("k")])) == 40
