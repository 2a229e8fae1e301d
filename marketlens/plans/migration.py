"""How customers move between segments from one review day to the next.

All review days are worked out in one pass: orders are reduced to a row each, counted towards every later
review day, and customers are then scored within each day.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import as_double
from marketlens.functions.times import days_trunc
from marketlens.operators.stored import stored
from marketlens.plans.common import orders, sales_lines
from marketlens.plans.flat import UNSCORED
from marketlens.plans.rfm import score_customers
from marketlens.sources.tables import Tables, as_tables

REVIEW_DAYS = ["2017-04-01", "2017-07-01", "2017-10-01", "2018-01-01", "2018-04-01", "2018-07-01", "2018-10-01"]


def later_days(days: Sequence[str]) -> F.Column:
    """One row for each review day after the purchase."""
    every = F.array(*(F.lit(day) for day in days))
    return F.explode(F.filter(every, lambda day: F.col("purchase_ts") < day.cast("timestamp_ntz"))).alias("day")


def segments_on(t: Tables, paid: DataFrame, days: Sequence[str]) -> DataFrame:
    """``day``, ``customer_unique_id`` and ``segment`` as they were on each review day; ``paid`` has a row per order."""
    snapshots = orders(t).select("purchase_ts", later_days(days)).groupBy("day").agg(F.max("purchase_ts").alias("snapshot"))
    known = paid.select("*", later_days(days)).groupBy("day", "customer_unique_id").agg(
        F.max("purchase_ts").alias("last"), F.count("*").alias("frequency"), F.sum("revenue").alias("_m")
    )
    base = known.join(F.broadcast(snapshots), "day").select(  # a row for each review day
        "day", "customer_unique_id", days_trunc("last", "snapshot").cast("int").alias("recency"), "frequency", as_double(F.col("_m")).alias("monetary"), "_m"
    )
    return score_customers(stored(base), "day").select("day", "customer_unique_id", F.col("rfm_segment").alias("segment"))


def segment_migration(spark: SparkSession, source: str | Tables, days: Sequence[str] = REVIEW_DAYS) -> DataFrame:
    """Customers and their revenue in between, by segment on a review day and on the next."""
    t = as_tables(spark, source)
    paid = stored(sales_lines(t, timed=True).groupBy("customer_unique_id", "order_id", "purchase_ts").agg(F.sum("revenue").alias("revenue")))
    segments = stored(segments_on(t, paid, days))
    steps = F.broadcast(spark.createDataFrame(list(pairwise(days)), "from_day string, to_day string"))
    after = segments.toDF("to_day", "customer_unique_id", "to_segment").join(steps, "to_day")
    before = segments.toDF("from_day", "customer_unique_id", "from_segment")
    started = F.array_max(F.filter(F.array(*(F.lit(day) for day in days)), lambda day: F.col("purchase_ts") >= day.cast("timestamp_ntz")))
    spent = paid.groupBy("customer_unique_id", started.alias("from_day")).agg(F.sum("revenue").alias("revenue"))
    keys = ["from_day", "customer_unique_id"]
    moves = after.join(before, keys, "left").join(spent, keys, "left")
    found = moves.groupBy("from_day", "to_day", F.coalesce("from_segment", F.lit(UNSCORED)).alias("from_segment"), "to_segment")
    return found.agg(F.count("*").alias("customers"), as_double(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue")).select(
        F.col("from_day").cast("date"), F.col("to_day").cast("date"), "from_segment", "to_segment", "customers", "revenue"
    )
