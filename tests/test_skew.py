"""Tests that results stay correct and partitions stay balanced when one key holds a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from lakelevel import anti_join_full_row, anti_join_keys, anti_join_keys_null_safe
from lakelevel.operators import skew
from lakelevel.streaming.running import override_session_conf
from tests.support import to_multiset, get_final_plan

N = 150_000
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key -1, a third a null key and the rest unique keys."""
    bucket = col("id") % 3
    key = when(bucket == 0, -1).when(bucket == 1, col("id"))
    return spark.range(N, numPartitions=16).select(
        key.cast("int").alias("k"), col("id").alias("v")
    )


def get_largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_frequent_keys_are_detected_as_hot(spark, rows):
    assert len(skew.find_hot_key_hashes(rows, [col("k")])) == 2
    assert skew.find_hot_key_hashes(rows, [col("v")]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, frame, rows, how, null_safe):
    lookup_df = frame(
        [(-1, "hot"), (None, "null"), (4, "cold"), (2**40, "unused")],
        "k long, label string",
    )
    join_condition = (
        rows.k.eqNullSafe(lookup_df.k) if null_safe else rows.k == lookup_df.k
    )
    with override_session_conf(spark, FORCE_SHUFFLE_CONF):
        joined_df = skew.lookup_join(rows, lookup_df, ["k"], how, null_safe=null_safe)
        assert to_multiset(joined_df) == to_multiset(
            rows.join(lookup_df, join_condition, how).drop(lookup_df.k)
        )


@pytest.mark.parametrize("anti_join", [anti_join_keys, anti_join_keys_null_safe])
def test_hot_keys_are_spread_across_partitions(spark, frame, rows, anti_join):
    with override_session_conf(spark, FORCE_SHUFFLE_CONF):
        delta_df = anti_join(rows, frame([(1,)], "k int"), "k")
        assert delta_df.count() == N - 1
        assert get_largest_partition_share(delta_df) < 0.2


def test_partition_assignment_is_deterministic_on_recompute(spark, frame, rows):
    """After a lost executor the same rows are computed again, but perhaps in another order."""

    def get_partition_assignments(source_df):
        delta_df = anti_join_keys(source_df, frame([(1,)], "k int"), "k")
        return to_multiset(delta_df.select("v", spark_partition_id()))

    with override_session_conf(spark, FORCE_SHUFFLE_CONF):
        assert get_partition_assignments(rows) == get_partition_assignments(
            rows.sortWithinPartitions(desc("v"))
        )


@pytest.mark.parametrize("value_type", ["bigint", "double"])
def test_unmatched_duplicates_are_spread_across_partitions(spark, value_type):
    source_df = spark.range(4 * N, numPartitions=32).select(
        lit(7).cast(value_type).alias("v")
    )
    with override_session_conf(spark, FORCE_SHUFFLE_CONF):
        delta_df = anti_join_full_row(source_df, source_df.select(col("v") + 1))
        assert delta_df.count() == 4 * N
        assert get_largest_partition_share(delta_df) < 1 / 3


def test_full_row_anti_join_deduplicates_lake_only_when_skewed(spark, rows):
    float_keys_df = rows.select(col("k").cast("double"), "v")
    with override_session_conf(spark, FORCE_SHUFFLE_CONF):
        assert "Aggregate" not in get_final_plan(
            anti_join_full_row(float_keys_df.limit(1), float_keys_df)
        )
        skewed_lake_df = float_keys_df.select("k").where("k < 0")
        assert (
            anti_join_full_row(float_keys_df.select("k"), skewed_lake_df).count()
            == N - N // 3
        )


def test_aqe_splits_partitions_still_skewed_after_salting(
    spark, frame, rows, monkeypatch
):
    monkeypatch.setattr(skew, "SALTS", 1)
    aggressive_skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_session_conf(spark, {**FORCE_SHUFFLE_CONF, **aggressive_skew_conf}):
        assert "skew=true" in get_final_plan(
            anti_join_keys(rows, frame([(1,)], "k int"), "k")
        )


def test_only_skewed_partition_is_written_by_multiple_tasks(spark, workspace):
    day = when(col("id") % 3 == 0, 0).otherwise(col("id") % 20 + 1).alias("day")
    dated_df = spark.range(N, numPartitions=16).select(xxhash64("id").alias("v"), day)
    table = workspace.copy_of(dated_df, "dated", partition_by=["day"])
    files = spark.table(table).groupBy("day", "_metadata.file_path").count().collect()
    assert max(file["count"] for file in files) < N / 8
    assert len([file for file in files if file.day != 0]) == 20


def test_repeat_rows_produces_exact_counts(frame):
    repeat_counts = {"once": 1, "whole pieces": 20_000, "uneven pieces": 30_001}
    repeated_df = skew.repeat_rows(
        frame(list(repeat_counts.items()), "name string, n long"), "n"
    )
    assert dict(repeated_df.groupBy("name").count().collect()) == repeat_counts


def test_small_batch_prefilters_large_table(frame, rows):
    candidates_df, unmatched_df = skew.split_by_keys_of(
        rows, frame([(4,), (None,)], "k long"), ["k"]
    )
    assert (candidates_df.count(), unmatched_df.count()) == (N // 3 + 1, N - N // 3 - 1)


def test_batch_above_threshold_is_not_broadcast(frame, rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 1)
    candidates_df, unmatched_df = skew.split_by_keys_of(
        rows, frame([(4,), (7,)], "k int"), ["k"]
    )
    assert "Broadcast" not in get_final_plan(candidates_df)
    assert (sorted(row.k for row in candidates_df.collect()), unmatched_df.count()) == (
        [4, 7],
        N - 2,
    )
