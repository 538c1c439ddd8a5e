"""Test approximate results and model predictions against exact results and holdout data."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, when

from lakelevel.models import staleness, volume
from lakelevel.operators import key_filter, sketches
from lakelevel.transit import estimates, splits
from lakelevel.transit.fragments import ROW_IN_LAKE, STOP_JOIN_CONDITION, STOP_COLUMNS
from lakelevel.transit.tables import STOP_KEY, load_stops_and_lake
from tests.support import to_multiset, collect_rows, run_sql

DATASETS = ["large", "odd", "empty"]


@pytest.mark.parametrize("data", DATASETS)
def test_approx_hot_values_are_within_error_bounds(spark, data_dirs, data):
    columns, rows = run_sql(
        data_dirs[data], "SELECT event_no, trip_no, line_id, stop_code FROM veh_stop"
    )
    exact = Counter(
        (column, None if value is None else str(value))
        for row in rows
        for column, value in zip(columns, row)
    )
    actual = collect_rows(splits.approx_hot_values(spark, data_dirs[data]))
    estimated = {(column, value): n for column, value, n in actual}
    assert len(estimated) == len(actual)
    assert {item for item, n in exact.items() if n >= 0.005 * len(rows)} <= set(
        estimated
    )
    for item, n in estimated.items():
        assert exact[item] >= 0.004 * len(rows) and abs(n - exact[item]) <= 0.001 * len(
            rows
        )


@pytest.mark.parametrize("data", DATASETS)
def test_approx_key_counts_are_within_five_percent(spark, data_dirs, data):
    _, exact = run_sql(
        data_dirs[data],
        """SELECT opd_date::DATE, count(DISTINCT event_no) FILTER (in_source),
                  count(DISTINCT event_no) FILTER (NOT in_source), count(DISTINCT event_no)
           FROM (SELECT event_no, opd_date, true AS in_source FROM veh_stop
                 UNION ALL SELECT event_no, opd_date, false FROM veh_stop_raw)
           WHERE event_no IS NOT NULL AND opd_date IS NOT NULL
           GROUP BY ROLLUP (opd_date::DATE) HAVING count(*) > 0""",
    )
    actual = {
        row[1]: row
        for row in collect_rows(estimates.approx_key_counts(spark, data_dirs[data]))
    }
    assert len(actual) == len(exact)
    for day, *counts in exact:
        assert actual[day][0] == ("total" if day is None else "day")
        for estimate, count in zip(actual[day][2:], counts):
            assert abs(estimate - count) <= (max(3, 0.05 * count) if count else 0)


def test_saved_sketches_estimate_counts_for_subset_of_days(spark, workspace):
    df = spark.range(30).selectExpr("id div 2", "date '2018-10-01' + int(id % 3)")
    daily_df = sketches.build_daily_key_sketches(
        df.toDF("k", "d"), df.toDF("K", "D").limit(0), "k", "d"
    )
    subset_df = spark.table(workspace.copy_of(daily_df, "sketches")).where(
        "op_day < date '2018-10-03'"
    )
    assert ("total", None, 15, 0, 15) in collect_rows(
        sketches.estimate_key_counts(subset_df)
    )


@pytest.mark.parametrize("data", DATASETS)
def test_approx_missing_keys_has_perfect_precision_and_high_recall(
    spark, data_dirs, data
):
    _, exact = run_sql(
        data_dirs[data],
        """SELECT event_no, opd_date, count(*) FROM veh_stop ANTI JOIN veh_stop_raw USING (event_no, opd_date)
           WHERE event_no IS NOT NULL AND opd_date IS NOT NULL GROUP BY ALL""",
    )
    actual = to_multiset(estimates.approx_missing_keys(spark, data_dirs[data]))
    assert actual <= to_multiset(exact)
    assert len(exact) - len(actual) <= max(5, 0.01 * len(exact))


def test_saved_key_filter_uses_about_two_bytes_per_key(spark, workspace):
    n_keys = 200_000
    filter_df = spark.table(
        workspace.copy_of(
            key_filter.build_key_filter(spark.range(n_keys), "id"), "filter"
        )
    )
    assert (
        sum(os.path.getsize(urlparse(uri).path) for uri in filter_df.inputFiles())
        < 2.3 * n_keys
    )
    with pytest.raises(ValueError, match="holds keys of"):
        key_filter.find_definitely_missing_keys(
            spark.range(1).select(col("id").cast("int")), filter_df, "id"
        )


def test_empty_key_filter_reports_all_keys_missing(spark):
    filter_df = key_filter.build_key_filter(spark.range(0), "id")
    assert to_multiset(
        key_filter.find_definitely_missing_keys(spark.range(2), filter_df, "id")
    ) == to_multiset([(0, 1), (1, 1)])


@pytest.mark.parametrize("data", DATASETS)
def test_sampled_drift_is_within_error_bounds(spark, data_dirs, data):
    _, exact = run_sql(
        data_dirs[data],
        f"""SELECT date_trunc('month', opd_date)::DATE, count(*), avg((NOT {ROW_IN_LAKE})::INT)
            FROM veh_stop s GROUP BY 1""",
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(
            estimates.estimate_drift_from_sample(spark, data_dirs[data])
        )
    }
    assert len(actual) == len(exact)
    for month, n, exact_rate in exact:
        source_rows, sample_size, drift_rate = actual[month]
        assert source_rows == n and abs(sample_size - 0.05 * n) <= 3 + 5 * math.sqrt(
            0.0475 * n
        )
        assert (
            drift_rate is None
            if sample_size == 0
            else abs(drift_rate - exact_rate) <= 2.5 / math.sqrt(sample_size)
        )


@pytest.mark.parametrize("data", DATASETS)
def test_forecast_covers_every_day_and_beats_mean_baseline(spark, data_dirs, data):
    source_counts, lake_counts = (
        Counter(
            day
            for (day,) in run_sql(
                data_dirs[data], f"SELECT opd_date::DATE FROM {table}"
            )[1]
        )
        for table in ("veh_stop", "veh_stop_raw")
    )
    forecast = estimates.forecast_daily_rows(spark, data_dirs[data]).collect()
    assert len({day.op_day for day in forecast}) == len(forecast) == 47
    for day in forecast:
        assert (day.source_rows, day.lake_rows) == (
            source_counts[day.op_day],
            lake_counts[day.op_day],
        )
        assert day.expected_rows >= 0 and day.short_load == (
            day.lake_rows < day.expected_rows / 2
        )
    if data == "large":
        n_train_rows = sum(
            n
            for day, n in source_counts.items()
            if "2018-09-01" <= str(day) < "2019-01-13"
        )
        baseline_mae = mean(
            abs(day.source_rows - n_train_rows / 134) for day in forecast
        )
        assert (
            mean(abs(day.source_rows - day.expected_rows) for day in forecast)
            < 0.4 * baseline_mae
        )


def test_holdout_rows_do_not_leak_into_forecast(spark, data_dirs):
    stops_df, lake_df = load_stops_and_lake(spark, data_dirs["given"])
    date_args = (
        "opd_date",
        estimates.FIRST_DAY,
        estimates.FIRST_UNSEEN_DAY,
        estimates.END_OF_DATA,
    )
    with_holdout, without_holdout = (
        to_multiset(
            volume.forecast_daily_rows(df, lake_df, *date_args).select(
                "op_day", "expected_rows"
            )
        )
        for df in (
            stops_df,
            stops_df.where(col("opd_date") < estimates.FIRST_UNSEEN_DAY),
        )
    )
    assert with_holdout == without_holdout


@pytest.mark.parametrize("data", ["given", "odd", "empty"])
def test_stale_holdout_rows_score_higher(spark, data_dirs, data):
    _, expected = run_sql(
        data_dirs[data],
        f"""SELECT *, NOT EXISTS (SELECT 1 FROM veh_stop s WHERE {STOP_JOIN_CONDITION})
            FROM (SELECT DISTINCT {STOP_COLUMNS} FROM veh_stop_raw
                  SEMI JOIN veh_stop USING (event_no, opd_date) WHERE opd_date >= '2019-01-13') l""",
    )
    predictions = collect_rows(estimates.predict_stale_rows(spark, data_dirs[data]))
    assert to_multiset(row[:-1] for row in predictions) == to_multiset(expected)
    assert all(0 <= row[-1] <= 1 for row in predictions)
    if data == "given":
        stale, fresh = (
            sorted(row[-1] for row in predictions if row[-2] is label)
            for label in (True, False)
        )
        u_statistic = (
            sum(
                bisect_left(fresh, score) + bisect_right(fresh, score)
                for score in stale
            )
            / 2
        )
        assert u_statistic / (len(stale) * len(fresh)) > 0.85


def test_updating_holdout_source_rows_changes_labels_but_not_scores(
    spark, data_dirs, tmp_path
):
    stops_df, lake_df = load_stops_and_lake(spark, data_dirs["given"])
    is_holdout = col("opd_date") >= estimates.FIRST_UNSEEN_DAY

    def train_and_score(source_df, model_name):
        examples_df = staleness.build_labelled_examples(
            source_df, lake_df, STOP_KEY, "modified_at"
        ).persist()
        staleness.train_staleness_model(
            examples_df.where(~is_holdout), STOP_KEY, str(tmp_path / model_name)
        )
        rows = staleness.score_staleness(
            examples_df.where(is_holdout), str(tmp_path / model_name)
        ).collect()
        examples_df.unpersist()
        return {row[: len(stops_df.columns)]: row.score for row in rows}, {
            row.is_stale for row in rows
        }

    corrected_df = stops_df.withColumn(
        "remark", when(is_holdout, "corrected").otherwise(col("remark"))
    )
    (old_scores, old_labels), (new_scores, new_labels) = train_and_score(
        stops_df, "before"
    ), train_and_score(corrected_df, "after")
    assert (old_labels, new_labels) == ({True, False}, {True})
    assert new_scores == pytest.approx(old_scores, abs=1e-9)
