"""Forecast daily row counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, median, weekday, when
from pyspark.sql.types import DateType

from lakelevel.functions.times import DateTimeLike, literal, to_day
from lakelevel.plans.days import count_daily_rows

RECENT_DAYS = 56
SHORT_LOAD_SHARE = 0.5


def forecast_daily_rows(
    source: DataFrame,
    lake: DataFrame,
    date_column: str,
    train_start: DateTimeLike,
    forecast_start: DateTimeLike,
    forecast_end: DateTimeLike,
) -> DataFrame:
    """Return source and lake row counts and ``expected_rows`` per day in ``[forecast_start, forecast_end)``.

    The forecast is trained only on the source's daily counts in ``[train_start, forecast_start)``.
    ``short_load`` flags days for which the lake has less than half the expected rows.
    """
    history = count_daily_rows(date_column, train_start, forecast_start, n_rows=source)
    actuals = count_daily_rows(
        date_column, forecast_start, forecast_end, source_rows=source, lake_rows=lake
    )
    profile = _weekday_profile(history, to_day(forecast_start) - timedelta(RECENT_DAYS))
    expected = coalesce("expected_rows", lit(0.0))
    return actuals.join(profile, weekday("op_day") == col("weekday"), "left").select(
        *actuals.columns,
        expected.alias("expected_rows"),
        (col("lake_rows") < SHORT_LOAD_SHARE * expected).alias("short_load"),
    )


def _weekday_profile(history: DataFrame, recent_start: date) -> DataFrame:
    """Average the overall and recent median row counts for each weekday.

    Medians are robust to holidays and days without service; the recent median tracks table growth.
    """
    recent_count = when(
        col("op_day") >= literal(recent_start, DateType()), col("n_rows")
    )
    return history.groupBy(weekday("op_day").alias("weekday")).agg(
        ((median("n_rows") + median(recent_count)) / 2).alias("expected_rows")
    )
