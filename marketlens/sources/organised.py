"""The raw tables stored for repeated analysis: without copies, in buckets by order, purchases also by month.

Purchases, order lines, payments and reviews are cut into the same number of buckets by ``order_id``, so
joining them moves no row. Purchases lie in a folder for each month, and an analysis of some years
reads those only. All analyses take the result in place of a dataset folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.tables import Tables, as_tables

BY_ORDER = ("purchases", "order_lines", "payments", "reviews")
#: 'yyyy-MM' as the purchase time is written, or 'other' if it doesn't begin like a date.
PURCHASE_MONTH = "purchase_month"


def organise_tables(spark: SparkSession, source: str | Tables, name: str, buckets: int | None = None) -> Tables:
    """Write the raw tables of ``source`` as the catalog tables ``<name>_<table>``, which must not exist yet, and return them.

    A bucket should fit into a task's memory; the default is one for each shuffle partition.
    """
    t = as_tables(spark, source)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.col("order_purchase_timestamp")
    month = F.when(text.rlike(r"^\d{4}-\d{2}-"), F.left(text, F.lit(7))).otherwise(F.lit("other"))
    for table in RAW_SCHEMAS:
        rows = t.clean(table)
        if table in BY_ORDER:
            rows = rows.repartition(buckets, "order_id")  # one file for each bucket and month
        writer = (rows.withColumn(PURCHASE_MONTH, month) if table == "purchases" else rows).write
        writer = writer.bucketBy(buckets, "order_id").sortBy("order_id") if table in BY_ORDER else writer
        (writer.partitionBy(PURCHASE_MONTH) if table == "purchases" else writer).saveAsTable(f"{name}_{table}")
    return Tables(spark, name, "table")
