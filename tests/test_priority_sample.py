"""Tests for priority sampling: sample size, partitioning independence, merging and estimation error."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rand

from lakelevel.operators.priority_sample import PrioritySample
from lakelevel.transit import estimates
from lakelevel.transit.tables import load
from tests.support import to_multiset


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(30_000).selectExpr(
        "id", "if(id % 10000 = 0, 100000, 1 + id % 50) AS weight"
    )


def test_repartitioned_and_merged_shuffle_free_samples_match_baseline(rows):
    baseline = to_multiset(PrioritySample.of(rows, col("weight"), 200).rows())
    observation = Observation()
    assert baseline.total() == 200 and sum(row[1] == 100_000 for row in baseline) == 3
    shuffled_df = rows.observe(observation, count("*").alias("rows")).repartition(
        7, rand(1)
    )
    assert (
        to_multiset(PrioritySample.of(shuffled_df, col("weight"), 200).rows())
        == baseline
        and observation.get["rows"] == 30_000
    )
    first_sample, *other_samples = (
        PrioritySample.of(
            rows.where(f"id % 3 = {n}"), col("weight"), 200 + n, has_copies=False
        )
        for n in range(3)
    )
    assert to_multiset(first_sample.merge(*other_samples).rows()) == baseline


def test_estimated_total_is_within_error_bound(rows):
    total_weight = rows.agg(F.sum("weight")).first()[0]
    sample_dfs = (
        PrioritySample.of(rows, col("weight"), 400, seed, has_copies=False).rows()
        for seed in range(8)
    )
    errors = [
        sample_df.agg(F.sum("est_bytes")).first()[0] / total_weight - 1
        for sample_df in sample_dfs
    ]
    assert math.hypot(*errors) / math.sqrt(len(errors)) < 1.5 / math.sqrt(
        400 - 1
    ) and min(errors) < 0 < max(errors)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 30 * 3 + 1 ELSE id END AS k"
    )
    sample_df = PrioritySample.of(df, lit(10), 3_000).rows()
    group_estimates = sample_df.groupBy(col("k") % 3).agg(F.sum("est_bytes")).collect()
    assert [estimate for _, estimate in group_estimates] == pytest.approx(
        [300_000] * 3, rel=0.1
    )
    assert not to_multiset(sample_df.select("k")) - to_multiset(df)


def test_small_table_is_fully_sampled(frame):
    rows = [(1, 5), (1, 5), (None, None), (2, -3)]
    sample_df = PrioritySample.of(
        frame(rows, "row int, weight int"), col("weight"), 4
    ).rows()
    assert to_multiset(sample_df) == to_multiset(
        [(1, 5, 5, 5.0), (1, 5, 5, 5.0), (None, None, 0, 0.0), (2, -3, 0, 0.0)]
    )


@pytest.mark.parametrize("data", ["large", "odd", "empty"])
def test_estimates_cumulative_bytes_by_event_number(spark, data_dirs, data):
    stops_df = load(spark, data_dirs[data], "veh_stop")
    sample_df = estimates.sample_by_row_size(spark, data_dirs[data])
    assert sample_df.count() == min(stops_df.count(), 2_000) and not to_multiset(
        sample_df.select(stops_df.columns)
    ) - to_multiset(stops_df)
    residuals = Counter()
    for event_no, *texts in stops_df.select(
        "event_no", "stop_code", "remark"
    ).collect():
        residuals[event_no is not None, event_no] += 80 + len(
            "".join(filter(None, texts)).encode()
        )
    total_bytes = residuals.total()
    for row in sample_df.collect():
        residuals[row.event_no is not None, row.event_no] -= row.est_bytes
    assert (
        max(
            map(abs, accumulate(residuals[key] for key in sorted(residuals))), default=0
        )
        <= 0.06 * total_bytes
    )
