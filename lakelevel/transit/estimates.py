"""Approximate queries and model predictions for the transit lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    zeroifnull,
)

from lakelevel.functions.times import timestamp_ntz_literal
from lakelevel.models import staleness, volume
from lakelevel.operators import key_filter, sketches
from lakelevel.operators.priority_sample import PrioritySample
from lakelevel.operators.ranges import assign_key_ranges
from lakelevel.plans import by_size
from lakelevel.reports.estimates import estimate_drift
from lakelevel.scratch import materialize
from lakelevel.sources.workspace import Workspace
from lakelevel.transit.tables import STOP_KEY, load, load_stops_and_lake

FIRST_DAY = "2018-09-01"
FIRST_UNSEEN_DAY = "2019-01-13"
END_OF_DATA = "2019-03-01"


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys missing from the lake using only a persisted key filter; a few may go undetected."""
    stops, lake = load_stops_and_lake(spark, data_dir)
    filter_table = Workspace(spark).copy_of(
        key_filter.build_key_filter(lake, STOP_KEY), "key_filter"
    )
    return key_filter.find_definitely_missing_keys(
        stops, spark.table(filter_table), STOP_KEY
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and overall distinct counts of event numbers from persisted daily sketches."""
    daily_sketches = sketches.build_daily_key_sketches(
        *load_stops_and_lake(spark, data_dir), "event_no", "opd_date"
    )
    return sketches.estimate_key_counts(
        spark.table(Workspace(spark).copy_of(daily_sketches, "key_sketches"))
    )


def estimate_drift_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly fraction of stop events that a full-table sync would stage, using a 5% sample."""
    return estimate_drift(
        *load_stops_and_lake(spark, data_dir), "opd_date", fraction=0.05
    )


def forecast_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily stop event counts for the last 47 days and flag days with incomplete loads."""
    return volume.forecast_daily_rows(
        *load_stops_and_lake(spark, data_dir),
        "opd_date",
        FIRST_DAY,
        FIRST_UNSEEN_DAY,
        END_OF_DATA,
    )


def predict_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a staleness model on earlier lake rows, then score the later rows."""
    examples = materialize(
        staleness.build_labelled_examples(
            *load_stops_and_lake(spark, data_dir), STOP_KEY, "modified_at"
        )
    )
    model_path = Workspace(spark).path("model")
    is_train = col("opd_date") < timestamp_ntz_literal(FIRST_UNSEEN_DAY)
    staleness.train_staleness_model(examples.where(is_train), STOP_KEY, model_path)
    return staleness.score_staleness(examples.where(~is_train), model_path).drop(
        *staleness.VERSION_COLUMNS
    )


def sample_by_row_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 2,000 stop events weighted by row size, for estimating the byte size of any range."""
    string_sizes = [
        coalesce(octet_length(name), lit(0)) for name in ("stop_code", "remark")
    ]
    return PrioritySample.of(
        load(spark, data_dir, "veh_stop"), sum(string_sizes, lit(80)), 2_000
    ).rows()


def plan_ranges_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split diagnostic messages into eight time ranges of similar size and report estimated and actual bytes."""
    messages = load(spark, data_dir, "veh_diag")
    row_size = (
        60 + 8 * zeroifnull(array_size("readings")) + zeroifnull(octet_length("frame"))
    )
    message_sizes = messages.select("logged_at", row_size.alias("size"))
    sample = PrioritySample.of(message_sizes, col("size"), 2_000)
    boundaries = by_size.compute_boundaries_by_size(sample, "logged_at", 8)
    actual_sizes = (
        assign_key_ranges(message_sizes, "logged_at", boundaries)
        .groupBy("range_id")
        .agg(
            F.min("logged_at").alias("first_logged_at"),
            count("*").alias("n_rows"),
            F.sum("size").alias("n_bytes"),
        )
    )
    estimated_sizes = by_size.estimate_range_sizes(sample, "logged_at", boundaries)
    return actual_sizes.join(estimated_sizes, "range_id", "left").fillna(
        0.0, ["est_bytes", "std_error"]
    )
