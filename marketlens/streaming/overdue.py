"""Orders that pass their promised day undelivered, kept current while order and delivery events arrive in any order.

A streaming aggregation remembers what is known of each order, and each batch appends the facts of the orders
that it touches, and of no others. An order's latest facts decide: it is overdue once any event is later than its
promised day, which needs no delivery event, and it is withdrawn when a late event shows a delivery in time.
A batch that is repeated after a stop appends the same facts again, which changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.common import is_valid
from marketlens.sources.outputs import output_root
from marketlens.streaming.incremental import run
from marketlens.streaming.landing import checkpoint_root, stream_key

#: ``kind`` is 'ordered', with the order's status and promised day, or 'delivered'.
EVENTS = "order_id string, kind string, at timestamp_ntz, order_status string, promised_day date"
FACTS = "order_id string, order_status string, promised_day date, delivered_at timestamp_ntz, latest timestamp_ntz, version bigint"


def order_facts(events: DataFrame) -> DataFrame:
    """What the events so far say about each order; the promised day is null without an 'ordered' event."""
    return events.where("at IS NOT NULL").groupBy("order_id").agg(
        F.max(F.when(F.col("kind") == "ordered", F.col("order_status"))).alias("order_status"),
        F.max(F.when(F.col("kind") == "ordered", F.col("promised_day"))).alias("promised_day"),
        F.min(F.when(F.col("kind") == "delivered", F.col("at"))).alias("delivered_at"),
        F.max("at").alias("latest"),
    )


def overdue(facts: DataFrame) -> DataFrame:
    """``order_id``, ``promised_day``, ``delivered_at`` and ``days_late`` of orders not delivered by the end of their promised day."""
    today = facts.agg(F.max("latest").cast("date").alias("today"))
    known = facts.groupBy("order_id").agg(F.max_by(F.struct("*"), "version").alias("fact")).select("fact.*")
    late = known.where(is_valid() & F.coalesce(F.col("delivered_at").cast("date") > F.col("promised_day"), F.isnull("delivered_at")))
    late = late.join(F.broadcast(today), F.col("promised_day") < F.col("today"))
    days = F.date_diff(F.coalesce(F.col("delivered_at").cast("date"), "today"), "promised_day")
    return late.select("order_id", "promised_day", "delivered_at", days.alias("days_late"))


def stream_overdue_orders(spark: SparkSession, events: str, checkpoint: str | None = None, root: str | None = None) -> DataFrame:
    """Take in the event files that are new in the folder ``events`` and return the orders that are overdue now."""
    key = stream_key(events)
    facts = f"{(root or f'{output_root(spark)}/overdue/{key}').rstrip('/')}/facts"

    def write(batch: DataFrame, number: int) -> None:
        batch.withColumn("version", F.lit(number).cast("bigint")).write.mode("append").parquet(facts)

    known = order_facts(spark.readStream.schema(EVENTS).parquet(events)).writeStream.outputMode("update").foreachBatch(write)
    run(known.option("checkpointLocation", f"{checkpoint_root(spark, checkpoint)}/{key}/overdue").trigger(availableNow=True).start())
    try:
        return overdue(spark.read.schema(FACTS).parquet(facts))
    except AnalysisException as missing:  # no event has arrived yet
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return overdue(spark.createDataFrame([], FACTS))
