"""Test KeyLocator against plain joins, covering hash collisions, incremental refresh and file pruning."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import lit

from lakelevel import anti_join_keys_null_safe
from lakelevel.jobs import locator
from lakelevel.jobs.levelling import compact_table
from lakelevel.jobs.locator import KeyLocator
from lakelevel.operators import skew
from lakelevel.sources.publish import replace_partitions
from lakelevel.sources.tables import sink_append
from tests.support import (
    to_multiset,
    count_files_read,
    get_final_plan,
    get_parquet_mtimes,
)

ROW_SCHEMA = "k int, v string"


def test_hash_collisions_are_resolved_by_key_values(
    spark, frame, workspace, monkeypatch
):
    monkeypatch.setattr(locator, "digest", lambda *_: lit(0).cast("long"))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    keys = [(k, x) for k in (None, 0, 1) for x in (None, 0.0, -0.0, math.nan, 1.0)]
    source_df = frame(keys * 2, "k int, `a.x` float")
    lake_df = frame(keys[::2], "K long, `a.x` double")
    key_locator = KeyLocator(
        spark,
        workspace.copy_of(lake_df, "lake"),
        workspace.table("index"),
        "k,a.x",
        n_buckets=3,
    )
    expected = to_multiset(anti_join_keys_null_safe(source_df, lake_df, "k,a.x"))
    assert expected and to_multiset(key_locator.missing_rows(source_df)) == expected
    assert to_multiset(key_locator.fetch(source_df.where("k IS NULL"))) == to_multiset(
        lake_df.where("k IS NULL")
    )


def test_refresh_is_incremental_and_index_is_not_shuffled(
    spark, frame, workspace, monkeypatch
):
    df = spark.range(30_000, numPartitions=20).selectExpr(
        "int(if(id % 3 = 0, -1, hash(id))) AS k", "string(id) AS v"
    )
    lake_table = workspace.with_snapshots(df, "lake")
    index_table = workspace.table("index")
    key_locator = KeyLocator(spark, lake_table, index_table, "k", n_buckets=5)
    assert key_locator.refresh() == 20_000 + 20 and key_locator.refresh() == 0

    lookup_df = df.where("v IN ('1', '29999')")
    initial_mtimes = get_parquet_mtimes(workspace)
    fetched_df = key_locator.fetch(lookup_df)
    assert count_files_read(fetched_df, "lake__rows") == 2 and to_multiset(
        fetched_df
    ) == to_multiset(lookup_df)
    assert key_locator.replace(lookup_df, frame([(7, "new")], ROW_SCHEMA)) == (2, 1)
    assert (
        key_locator.refresh() == 3
        and initial_mtimes.items() <= get_parquet_mtimes(workspace).items()
    )
    assert count_files_read(key_locator.fetch(lookup_df), "lake__rows") == 0

    captured_dfs = []
    original_materialize = locator.materialize
    monkeypatch.setattr(
        locator,
        "materialize",
        lambda keys_df: captured_dfs.append(keys_df) or original_materialize(keys_df),
    )
    assert (
        to_multiset(key_locator.missing_rows(df)) == to_multiset(lookup_df)
        and count_files_read(captured_dfs[0], "lake__rows") == 0
    )
    index_plan = get_final_plan(captured_dfs[0]).rpartition("Sort [__hash")[2]
    assert "Bucketed: true" in index_plan and "Exchange" not in index_plan

    assert key_locator.replace(frame([(-1, "hot")], ROW_SCHEMA)) == (10_000, 0)
    assert key_locator.refresh() == 3 + 20 and key_locator.expire() == 1
    assert spark.sql(f"SHOW PARTITIONS {index_table}").count() == 2
    assert to_multiset(key_locator.counts()) == to_multiset(
        spark.table(lake_table).groupBy("k").count()
    )
