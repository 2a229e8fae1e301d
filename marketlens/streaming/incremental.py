"""Sales views maintained incrementally by Structured Streaming state.

Two stages, each a set of streaming queries run with ``availableNow``:

1. **Joined sales lines.**  Purchases (valid, with a readable purchase time),
   buyers and order lines are read as streams, each de-duplicated with a
   stateful ``dropDuplicates`` on its key, and joined with two stream-stream
   inner joins.  The joins run without a watermark, so their state keeps
   every unmatched row: a line that arrives before its order, or an order
   whose buyer arrives a month later, is matched whenever the other side
   lands, and each (order, line) pair is emitted exactly once.  The joined
   rows (order, line, buyer, purchase time, revenue) are appended to a
   parquet file sink.
2. **Aggregates.**  Streaming aggregations over the joined rows keep per-month
   and per-day totals in state: revenue sums directly; distinct orders and
   customers are counted after a stateful ``dropDuplicates`` of the order (or
   the day and customer), so a second line of an order adds revenue but not
   another order.  Each trigger writes the complete, small result (one row per
   month or day) as a new committed run.

Each trigger touches only the new input and the state it matches, and never
re-reads rows already processed.  The checkpoints hold the state and the
consumed files, so a restart neither repeats nor drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import line_revenue
from marketlens.functions.times import month_key, parse_time
from marketlens.plans.common import is_valid
from marketlens.sources.outputs import output_root, publish, read_current
from marketlens.streaming.landing import checkpoint_root, stream_key, table_stream

JOINED = "sales_lines"


def _joined_sales(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    purchases = (
        table_stream(spark, source, "purchases", files_per_batch)
        .withColumn("purchase_ts", parse_time("order_purchase_timestamp"))
        .where(is_valid() & F.col("purchase_ts").isNotNull())
        .select("order_id", "customer_id", "purchase_ts")
        .dropDuplicates(["order_id"])
    )
    buyers = (
        table_stream(spark, source, "buyers", files_per_batch)
        .select("customer_id", "customer_unique_id")
        .dropDuplicates(["customer_id"])
    )
    lines = (
        table_stream(spark, source, "order_lines", files_per_batch)
        .dropDuplicates(["order_id", "order_item_id"])
        .select("order_id", "order_item_id", line_revenue().alias("revenue"))
    )
    return purchases.join(buyers, "customer_id", "inner").join(lines, "order_id", "inner")


def run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def result(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """The latest published result of ``name``; empty before any input matched."""
    try:
        return read_current(spark, base, name)
    except FileNotFoundError:
        return spark.createDataFrame([], schema)


def complete(df: DataFrame, name: str, ck: str, base: str) -> None:
    """Run a streaming aggregation in complete mode, publishing each result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, base, name, partitions=1)

    run(
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{ck}/{name}")
        .trigger(availableNow=True)
        .foreachBatch(write)
        .start()
    )


def _stage(spark: SparkSession, source: str, checkpoint: str | None, root: str | None, files_per_batch: int | None):
    key = stream_key(source)
    ck = f"{checkpoint_root(spark, checkpoint)}/{key}/incremental"
    base = (root or f"{output_root(spark)}/incremental/{key}").rstrip("/")
    joined_path = f"{base}/{JOINED}"
    sales = _joined_sales(spark, source, files_per_batch)
    schema = sales.schema
    run(
        sales.writeStream.format("parquet")
        .option("checkpointLocation", f"{ck}/{JOINED}")
        .option("path", joined_path)
        .trigger(availableNow=True)
        .start()
    )
    joined = spark.readStream.schema(schema).parquet(joined_path)
    return joined, ck, base


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Orders and revenue per purchase month, maintained from the streams."""
    joined, ck, base = _stage(spark, source, checkpoint, root, files_per_batch)
    month = month_key("purchase_ts").alias("order_month")
    complete(joined.groupBy(month).agg(F.sum("revenue").alias("revenue")), "monthly_revenue", ck, base)
    orders = joined.select("order_id", "purchase_ts").dropDuplicates(["order_id"])
    complete(orders.groupBy(month).agg(F.count(F.lit(1)).alias("total_orders")), "monthly_orders", ck, base)
    revenue = result(spark, base, "monthly_revenue", "order_month string, revenue decimal(28,2)")
    counts = result(spark, base, "monthly_orders", "order_month string, total_orders bigint")
    return counts.join(revenue, "order_month", "inner").select(
        "order_month", "total_orders", F.col("revenue").cast("double").alias("monthly_revenue")
    )


def stream_daily_kpis(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per purchase day: valid orders with lines, their customers and revenue,
    maintained from the streams."""
    joined, ck, base = _stage(spark, source, checkpoint, root, files_per_batch)
    day = F.to_date("purchase_ts").alias("day")
    complete(joined.groupBy(day).agg(F.sum("revenue").alias("revenue")), "daily_revenue", ck, base)
    orders = joined.select("order_id", "purchase_ts").dropDuplicates(["order_id"])
    complete(orders.groupBy(day).agg(F.count(F.lit(1)).alias("orders")), "daily_orders", ck, base)
    people = joined.select(F.to_date("purchase_ts").alias("day"), "customer_unique_id").dropDuplicates(
        ["day", "customer_unique_id"]
    )
    complete(people.groupBy("day").agg(F.count(F.lit(1)).alias("customers")), "daily_customers", ck, base)
    revenue = result(spark, base, "daily_revenue", "day date, revenue decimal(28,2)")
    orders_per_day = result(spark, base, "daily_orders", "day date, orders bigint")
    customers = result(spark, base, "daily_customers", "day date, customers bigint")
    return (
        orders_per_day.join(customers, "day", "inner")
        .join(revenue, "day", "inner")
        .select("day", "orders", "customers", F.col("revenue").cast("double").alias("revenue"))
    )
