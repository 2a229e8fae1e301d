"""Daily refresh of the reporting table that writes only the months whose rows changed.

The table is stored month by month. Each refresh builds today's rows and adds them up to a digest for each month:
their number and two sums of row hashes. Months whose digest is that of the stored ones are neither
read nor written. The others are compared line by line, for the report, and written to a new folder.

A list of months names the folder that holds each of them. A refresh adds its new folders to the list in one
step, after all of them are complete, and readers only open folders on the list. So a refresh that stops
half-way changes nothing for them, and the next one starts from the same months. Folders are never
changed, so a reader that has begun goes on with the months it found.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.stored import stored
from marketlens.plans.flat import flat_lines, typed
from marketlens.plans.pipeline import outputs_of
from marketlens.sources.schemas import FLAT_EXPORT
from marketlens.sources.tables import Tables, as_tables

MONTHLY = "flat_months"
MONTH = "order_month_label"
LINE = ["order_id", "order_item_id"]
FIELDS = [f for f in FLAT_EXPORT if f.name not in ("rfm_segment", "customer_cohort_month", "is_high_value_customer")]
DIGEST = ["total_rows", "digest", "other_digest"]
NO_ROWS = (0, None, None)
LISTED = "month string, path string, total_rows bigint, digest decimal(38,0), other_digest decimal(38,0), added_at timestamp"


def numbered_rows(t: Tables) -> DataFrame:
    """The reporting rows without segment and cohort, and the line number that tells an order's lines apart."""
    return flat_lines(t, numbered=True).select("order_item_id", *(F.col(f.name).cast(f.dataType) for f in FIELDS))


def month_digests(rows: DataFrame) -> DataFrame:
    """``month`` and a digest that changes if any cell of the month's rows does, in whatever order they come."""
    hashed = rows.select(F.col(MONTH).alias("month"), F.xxhash64(*rows.columns).alias("a"), F.xxhash64(F.lit(1), *rows.columns).alias("b"))
    total = lambda name: F.sum(F.col(name).cast("decimal(20,0)")).cast("decimal(38,0)")
    return hashed.groupBy("month").agg(F.count("*").alias("total_rows"), total("a").alias("digest"), total("b").alias("other_digest"))


def listed_months(spark: SparkSession, root: str) -> DataFrame:
    """The latest entry of each month; there are few months."""
    try:
        entries = spark.read.schema(LISTED).parquet(f"{root}/{MONTHLY}/list")
        latest = entries.groupBy("month").agg(F.max_by(F.struct("*"), "added_at").alias("entry"))
        return latest.select("entry.*")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], LISTED)


def stored_rows(spark: SparkSession, root: str, months: list[str | None] | None = None) -> DataFrame:
    """The stored reporting rows, all or those of some months."""
    entries = [row for row in listed_months(spark, root).where("total_rows > 0").collect() if months is None or row.month in months]
    schema = ", ".join(["order_item_id int", *(f"{f.name} {f.dataType.simpleString()}" for f in FIELDS)])
    return spark.read.schema(schema).parquet(*(row.path for row in entries)) if entries else spark.createDataFrame([], schema)


def line_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """``month``, ``new_rows`` and ``changed_rows`` of rows that ``old`` lacks or holds with another cell."""
    cells = F.xxhash64(*new.columns)
    both = new.select(*LINE, F.col(MONTH).alias("month"), cells.alias("now")).join(old.select(*LINE, cells.alias("before")), LINE, "left")
    return both.groupBy("month").agg(F.count_if(F.isnull("before")).alias("new_rows"), F.count_if(F.col("now") != F.col("before")).alias("changed_rows"))


def write_months(rows: DataFrame, digests: dict[str | None, tuple], root: str) -> None:
    """Writes whole months to a new folder and then puts them on the list, with their digests."""
    spark = rows.sparkSession
    folder = f"{root}/{MONTHLY}/data/{uuid.uuid4().hex}"
    rows.withColumn("part", F.coalesce(MONTH, F.lit("none"))).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
    entries = [(month, f"{folder}/part={month or 'none'}", *digest) for month, digest in digests.items()]
    listed = spark.createDataFrame(entries, LISTED.rsplit(",", 1)[0]).withColumn("added_at", F.current_timestamp())
    listed.coalesce(1).write.mode("append").parquet(f"{root}/{MONTHLY}/list")


def refresh_changed_months(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """Bring the stored reporting table up to the tables in ``source`` and tell what changed in each month.

    One row per ``order_month_label``: ``total_rows``, ``new_rows`` that weren't stored, ``changed_rows`` with any
    cell different, and whether the month was ``written``. The first refresh writes all months.
    """
    base = outputs_of(spark, source, root)
    rows = stored(numbered_rows(as_tables(spark, source)))  # for the digests, the comparison and the new folder
    digests = lambda df: {row.month: tuple(row[name] for name in DIGEST) for row in df.select("month", *DIGEST).collect()}
    now, before = digests(month_digests(rows)), digests(listed_months(spark, base))
    gone = {month: NO_ROWS for month in before if month not in now}
    stale = {month: digest for month, digest in {**now, **gone}.items() if digest != before.get(month)}
    changes = {}
    if stale:
        label = F.coalesce(MONTH, F.lit("none"))
        changed = rows.where(label.isin([month or "none" for month in stale]))
        changes = {row.month: (row.new_rows, row.changed_rows) for row in line_changes(changed, stored_rows(spark, base, list(stale))).collect()}
        write_months(changed, stale, base)
    report = [(month, digest[0], *changes.get(month, (0, 0)), month in stale) for month, digest in now.items()]
    return spark.createDataFrame(report, "order_month_label string, total_rows bigint, new_rows bigint, changed_rows bigint, written boolean")
