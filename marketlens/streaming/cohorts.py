"""Cohort counts kept current while purchases and buyers arrive in any order.

Valid purchases meet their buyer in a stream-stream join without a watermark, so either may come first. The
months in which each customer bought are appended to a file sink exactly once. A streaming aggregation keeps them
per customer, each with the time of the batch that brought it, which tells a customer's new months from those known before.

A month that is new to a customer changes one cohort's count; a month before all known ones makes it the
customer's cohort, and the counts that the customer had in the old cohort are taken back. Customers with the same known
and new months change the counts alike, so these changes are worked out once for all of them and added to the stored counts.

Only customers with new purchases are touched. Checkpoints hold the state and the files taken in, and the counts name the
last batch in them, so a restart neither repeats nor drops an order, and an order that comes twice finds its month known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.times import month_index, parse_time
from marketlens.plans.cohorts import month_text
from marketlens.plans.common import is_valid
from marketlens.sources.outputs import output_root, publish
from marketlens.streaming.incremental import result, run
from marketlens.streaming.landing import checkpoint_root, stream_key, table_stream

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CUSTOMERS = "customers_by_cohort"
MONTHS = "customer_unique_id string, month int"
CHANGES = "array<struct<cohort: int, period: int, change: int>>"
COUNTS = "cohort int, period int, customers bigint, batch bigint"


def moved(months: list[int], new: set[int]) -> list[tuple[int, int, int]]:
    """Changes (cohort, period, +1 or -1) when a customer with these months, in order, also buys in the new ones."""
    after = sorted({*months, *new})
    if not months or after[0] < months[0]:
        back = [(months[0], month - months[0], -1) for month in months]
        return back + [(after[0], month - after[0], 1) for month in after]
    return [(after[0], month - after[0], 1) for month in after if month not in months]


def known_and_new(months: DataFrame) -> DataFrame:
    """For each customer in a batch of the stream ``months``, the months known before it and those that it brings."""
    arrived = F.current_timestamp()  # in a stream, the same for a whole batch, also when that is run again
    seen = months.withColumn("arrived", arrived).groupBy("customer_unique_id").agg(F.collect_set(F.struct("month", "arrived")).alias("seen"))
    part = lambda wanted: F.array_sort(F.array_distinct(F.transform(F.filter("seen", wanted), lambda x: x["month"])))
    known = seen.select(part(lambda x: x["arrived"] != arrived).alias("known"), part(lambda x: x["arrived"] == arrived).alias("latest"))
    return known.select("known", F.array_except("latest", "known").alias("new"))


def changes(customers: DataFrame) -> DataFrame:
    """What the new months of ``customers`` change in the counts of cohorts and periods."""
    change = F.udf(lambda known, new: moved(known, set(new)), CHANGES)
    alike = customers.where(F.size("new") > 0).groupBy("known", "new").count()
    each = alike.select("count", F.inline(change("known", "new")))
    return each.select("cohort", "period", (F.col("change") * F.col("count")).alias("customers"))


def add_to_counts(spark: SparkSession, base: str) -> Callable[[DataFrame, int], None]:
    """Writes the counts anew with the changes of a batch; a batch that is run again after they were written adds nothing."""

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = result(spark, base, CUSTOMERS, COUNTS) if batch_id else spark.createDataFrame([], COUNTS)
        if counts.where(F.col("batch") == batch_id).isEmpty():
            both = counts.drop("batch").union(changes(batch)).groupBy("cohort", "period").agg(F.sum("customers").alias("customers"))
            publish(both.withColumn("batch", F.lit(batch_id).cast("bigint")), base, CUSTOMERS, partitions=1)
        else:
            batch.write.format("noop").mode("overwrite").save()  # the state still has to take the batch in

    return add


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which state of one's own needs."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def counted_months(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    """``customer_unique_id`` and ``month`` of each valid purchase, as a stream."""
    purchases = table_stream(spark, source, "purchases", files_per_batch).where(is_valid())
    purchases = purchases.select("customer_id", month_index(parse_time("order_purchase_timestamp")).alias("month")).where("month IS NOT NULL")
    buyers = table_stream(spark, source, "buyers", files_per_batch).select("customer_id", "customer_unique_id")
    joined = purchases.join(buyers.dropDuplicates(["customer_id"]), "customer_id")
    return joined.select("customer_unique_id", "month")


def stream_cohort_counts(
    spark: SparkSession, source: str, checkpoint: str | None = None, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Distinct customers per cohort month and months since the first purchase, maintained from the streams."""
    key = stream_key(source)
    ck = f"{checkpoint_root(spark, checkpoint)}/{key}/cohorts"
    base = (root or f"{output_root(spark)}/cohorts/{key}").rstrip("/")
    with rocksdb_state(spark):
        written = counted_months(spark, source, files_per_batch).writeStream.format("parquet").option("path", f"{base}/months")
        run(written.option("checkpointLocation", f"{ck}/months").trigger(availableNow=True).start())
        customers = known_and_new(spark.readStream.schema(MONTHS).parquet(f"{base}/months")).writeStream.outputMode("update")
        customers = customers.foreachBatch(add_to_counts(spark, base)).option("checkpointLocation", f"{ck}/{CUSTOMERS}")
        run(customers.trigger(availableNow=True).start())
    found = result(spark, base, CUSTOMERS, COUNTS).where("customers > 0")
    return found.select(month_text(F.col("cohort")).alias("cohort_month"), F.col("period").alias("period_number"), "customers")
