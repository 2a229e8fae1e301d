"""Forecast of daily revenue."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import as_double
from marketlens.functions.regions import sql_region
from marketlens.operators.joins import attach_row
from marketlens.plans.common import sales_lines
from marketlens.sources.tables import Tables, as_tables

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 60.0
RIDGE = 1.0
# Sales this long before the last day no longer weigh anything.
HISTORY_DAYS = 3650


def daily_revenue(t: Tables) -> DataFrame:
    """Revenue of valid orders per macro-region and day with sales."""
    lines = sales_lines(t, timed=True).select(sql_region("customer_state").alias("region"), F.to_date("purchase_ts").alias("day"), "revenue")
    return lines.groupBy("region", "day").agg(as_double(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"))


def day_features(days: pd.DatetimeIndex, origin: pd.Timestamp) -> np.ndarray:
    """Level, trend in years before or after ``origin``, and weekday."""
    trend = (days - origin).days.to_numpy() / 365
    return np.column_stack([np.ones(len(days)), trend, np.eye(7)[days.weekday]])


def forecast_days(history: pd.DataFrame, days: int) -> pd.DataFrame:
    """The days after ``last_day`` by a ridge regression in which a day counts half as much as one HALF_LIFE_DAYS later."""
    last = pd.Timestamp(history["last_day"].iloc[0])
    series = history.assign(day=pd.to_datetime(history["day"])).set_index("day")["revenue"]
    series = series.reindex(pd.date_range(series.index.min(), last), fill_value=0.0)
    x = day_features(series.index, last)
    weights = 0.5 ** ((last - series.index).days.to_numpy() / HALF_LIFE_DAYS)
    penalty = RIDGE * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    fitted = np.linalg.lstsq(x.T @ (x * weights[:, None]) + penalty, x.T @ (weights * series.to_numpy()), rcond=None)[0]
    error = np.sqrt(np.average((series.to_numpy() - x @ fitted) ** 2, weights=weights))
    ahead = pd.date_range(last + pd.Timedelta(days=1), periods=days)
    revenue = np.maximum(day_features(ahead, last) @ fitted, 0)
    return pd.DataFrame({"region": history["region"].iloc[0], "day": ahead.date, "revenue": revenue, "usual_error": error})


def forecast(daily: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """``region``, ``day``, ``revenue`` and ``usual_error`` for the ``days`` after the last day of ``daily``.

    A region's history is one row per day, however many sales there are. Days that are still to come are
    mistyped and don't count.
    """
    daily = daily.where(F.col("day") <= F.current_date())
    dated = attach_row(daily, daily.agg(F.max("day").alias("last_day"))).where(F.date_diff("last_day", "day") < HISTORY_DAYS)
    return dated.groupBy("region").applyInPandas(lambda history: forecast_days(history, days), "region string, day date, revenue double, usual_error double")


def revenue_forecast(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Expected revenue per macro-region for each of the four weeks' days after the last purchase."""
    return forecast(daily_revenue(as_tables(spark, source)))
