"""Summary-based reconciliation and tolerance matching of stop events against the lake."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakelevel.jobs import summaries, tolerant
from lakelevel.sources.workspace import Workspace
from lakelevel.transit.fragments import ROW_OCCURRENCE_COUNTS
from lakelevel.transit.tables import load_stops_and_lake

DRIFT = {"arr_time": timedelta(seconds=60), "opd_date": timedelta(hours=24)}


def reconcile_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose source and lake occurrence counts differ, without comparing the tables directly."""
    (stops, lake), workspace = load_stops_and_lake(spark, data_dir), Workspace(spark)
    diff_table = workspace.table("differences")
    staging_table = workspace.empty(stops.schema, "staging")
    summaries.reconcile_from_summaries(
        stops, lake, diff_table, staging_table, workspace.table("report")
    )
    return spark.table(diff_table)


RECONCILE_FROM_SUMMARIES_SQL = (
    f"SELECT * FROM ({ROW_OCCURRENCE_COUNTS}) WHERE source_copies <> lake_copies"
)


def pair_keys_within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each vehicle's arrivals to the lake within one minute on ``arr_time`` and one day on ``opd_date``."""
    (stops, lake), workspace = load_stops_and_lake(spark, data_dir), Workspace(spark)
    staging_table = workspace.empty(stops.schema, "staging")
    pairs_table = workspace.table("pairs")
    tolerant.sync_within_tolerance(
        spark, stops, lake, staging_table, pairs_table, "vehicle_id", DRIFT
    )
    return spark.table(pairs_table).select(
        "vehicle_id",
        "opd_date",
        "arr_time",
        "source_rows",
        "lake_opd_date",
        "lake_arr_time",
        "status",
    )
