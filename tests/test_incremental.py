"""Incrementally maintained sales views: late files, restarts, equality with batch."""

import os

import pyarrow.parquet as pq

from helpers import assert_same_rows
from marketlens.plans.common import sales_lines
from marketlens.plans.kpis import monthly_revenue_trend
from marketlens.sources.outputs import publish, read_current
from marketlens.sources.tables import Tables
from marketlens.streaming import incremental
from pyspark.sql import functions as F


def _split_copy(source: str, target: str) -> dict:
    held = {}
    for name in ("purchases", "buyers", "order_lines"):
        table = pq.read_table(f"{source}/{name}.parquet")
        os.makedirs(f"{target}/{name}.parquet")
        pq.write_table(table.take([i for i in range(table.num_rows) if i % 3]), f"{target}/{name}.parquet/part-0.parquet")
        held[name] = table.take([i for i in range(table.num_rows) if not i % 3])
    return held


def test_incremental_views_match_batch(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    dataset = f"{scratch}/incremental-source"
    ck, root = f"{scratch}/incremental-ck", f"{scratch}/incremental-out"
    held = _split_copy(source, dataset)
    assert incremental.stream_monthly_revenue(spark, dataset, ck, root).count() > 0
    # The held-back thirds arrive later: orders after their lines, buyers after their orders.
    for name in ("order_lines", "buyers", "purchases"):
        pq.write_table(held[name], f"{dataset}/{name}.parquet/part-1.parquet")
    monthly = incremental.stream_monthly_revenue(spark, dataset, ck, root).toPandas()
    assert_same_rows(monthly, monthly_revenue_trend(spark, source).toPandas())
    again = incremental.stream_monthly_revenue(spark, dataset, ck, root).toPandas()
    assert_same_rows(again, monthly_revenue_trend(spark, source).toPandas())

    daily = incremental.stream_daily_kpis(spark, dataset, ck, root).toPandas()
    expected = (
        sales_lines(Tables(spark, source), timed=True)
        .groupBy(F.to_date("purchase_ts").alias("day"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_unique_id").alias("customers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .toPandas()
    )
    assert_same_rows(daily, expected)


def test_small_results_keep_the_tasks_behind_them(spark, scratch):
    publish(spark.range(0, 8, 1, 4).select(F.spark_partition_id().alias("part")), f"{scratch}/small-out", "parts", partitions=1)
    found = read_current(spark, f"{scratch}/small-out", "parts")
    assert {row.part for row in found.collect()} == {0, 1, 2, 3} and len(found.inputFiles()) == 1
