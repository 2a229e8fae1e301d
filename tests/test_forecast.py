"""The revenue forecast against days that it has not seen."""

import datetime

import pandas as pd
from pyspark.sql import functions as F

from marketlens.plans.forecast import daily_revenue, forecast, revenue_forecast
from marketlens.sources.tables import Tables


def test_forecast_beats_the_mean_of_the_past(spark, data_dir):
    daily = daily_revenue(Tables(spark, f"{data_dir}/sf0.1")).toPandas()
    cut = daily["day"].max() - datetime.timedelta(days=28)
    past = daily[daily["day"] <= cut]
    found = forecast(spark.createDataFrame(past)).toPandas()
    real = found.merge(daily, on=["region", "day"], how="left", suffixes=("", "_real")).fillna({"revenue_real": 0.0})
    days = (cut - past["day"].min()).days + 1
    mean = real["region"].map(past.groupby("region")["revenue"].sum() / days)
    error = lambda guess: (guess - real["revenue_real"]).abs().sum()
    assert len(found) == 28 * past["region"].nunique()
    assert error(real["revenue"]) < error(mean)


def test_weekly_pattern_is_continued(spark):
    days = pd.date_range("2018-01-01", periods=140)
    history = pd.DataFrame({"region": "North", "day": days.date, "revenue": [100.0 if d.weekday() == 0 else 10.0 for d in days]})
    found = forecast(spark.createDataFrame(history), 7).toPandas()
    assert found["day"].min() == datetime.date(2018, 5, 21)
    assert found["revenue"].between(8, 102).all() and found["revenue"].idxmax() == 0


def test_every_region_is_forecast(spark, odd):
    assert revenue_forecast(spark, odd).agg(F.count_if(F.col("revenue") >= 0) == F.count("*")).first()[0]


def test_mistyped_days_change_nothing(spark):
    days = pd.date_range("2018-01-01", periods=90)
    history = pd.DataFrame({"region": "North", "day": days.date, "revenue": 10.0})
    odd_days = pd.DataFrame({"region": "North", "day": [datetime.date(2918, 1, 1), datetime.date(218, 1, 1)], "revenue": 5.0})
    expected = forecast(spark.createDataFrame(history), 3).toPandas()
    found = forecast(spark.createDataFrame(pd.concat([history, odd_days])), 3).toPandas()
    pd.testing.assert_frame_equal(found, expected)
