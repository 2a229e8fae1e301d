"""Reporting rows revised as input streams in, passing on only the rows that changed.

Input is landed exactly once (see ``landing``). Each call looks at the files that landed since the
last one, finds the orders that their rows can change, and builds the reporting rows of these orders
only; the first call builds all. Rows that differ from their latest revision are written as a new revision; all others stay
untouched. The latest revisions therefore don't depend on how the input was cut or ordered.

The list of files taken in is written after the revision. A run stopped between the two looks at
the same files again, finds no difference and passes on nothing twice.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.stored import stored
from marketlens.plans.flat import flat_lines
from marketlens.sources.outputs import committed_paths, output_root, publish
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.tables import Tables
from marketlens.streaming.landing import land_tables, stream_key
from marketlens.streaming.views import FLAT_TABLES

REVISIONS = "stream_flat_revisions"
SEEN = "stream_flat_revisions_seen"
ORDER_TABLES = ("purchases", "order_lines", "payments", "reviews")
LINE = ["order_id", "order_item_id"]


def new_files(landed: Tables, root: str) -> DataFrame:
    """``table_name`` and ``file`` of the landed files that no finished call has taken in."""
    spark = landed.spark
    files = [(name, unquote(file)) for name in FLAT_TABLES for file in landed.raw(name).inputFiles()]
    found = spark.createDataFrame(files, "table_name string, file string")
    seen = committed_paths(spark, root, SEEN)
    return found.join(spark.read.parquet(*seen), found.columns, "left_anti") if seen else found


def touched_orders(landed: Tables, new: dict[str, DataFrame]) -> DataFrame:
    """``order_id`` of the orders whose reporting rows the rows of ``new`` can change."""
    products = landed.raw("products").join(new["category_names"], "product_category_name", "left_semi")
    products = products.select("product_id").union(new["products"].select("product_id"))
    lines = landed.raw("order_lines")
    parts = [
        *(new[name] for name in ORDER_TABLES),
        landed.raw("purchases").join(new["buyers"], "customer_id", "left_semi"),
        lines.join(products, "product_id", "left_semi"),
        lines.join(new["sellers"], "seller_id", "left_semi"),
    ]
    return reduce(DataFrame.union, (part.select("order_id") for part in parts)).distinct()


def latest_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest revision of each reporting row, None before the first."""
    paths = committed_paths(spark, root, REVISIONS)
    if not paths:
        return None
    revisions = spark.read.parquet(*paths)
    if len(paths) == 1:  # each row has one revision
        return revisions.drop("revision")
    row = F.struct(*(c for c in revisions.columns if c not in (*LINE, "revision")))
    return revisions.groupBy(*LINE).agg(F.max_by(row, "revision").alias("row")).select(*LINE, "row.*")


def stream_flat_revisions(
    spark: SparkSession, source: str, landing: str | None = None, checkpoint: str | None = None, root: str | None = None
) -> DataFrame:
    """Take in what has arrived and return the latest revision of every reporting row.

    The rows that this call has changed are the current run of the output ``stream_flat_revisions``.
    """
    landed = land_tables(spark, source, FLAT_TABLES, landing, checkpoint)
    base = root or f"{output_root(spark)}/{stream_key(source)}"
    files = new_files(landed, base).collect()  # names only, which Spark lists here anyway
    before = latest_rows(spark, base)
    if files and before is None:
        changed = flat_lines(landed, numbered=True)
    elif files:
        paths = {name: [f.file for f in files if f.table_name == name] for name in FLAT_TABLES}
        new = {
            name: spark.read.schema(RAW_SCHEMAS[name]).parquet(*found) if found else spark.createDataFrame([], RAW_SCHEMAS[name])
            for name, found in paths.items()
        }
        touched = stored(touched_orders(landed, new))
        part = {name: landed.raw(name).join(touched, "order_id", "left_semi") for name in ORDER_TABLES}
        rows = flat_lines(Tables(spark, landed.base, _raw=part), numbered=True)
        changed = rows.subtract(before.join(touched, "order_id", "left_semi").select(rows.columns))
    if files:
        publish(changed.withColumn("revision", F.lit(len(committed_paths(spark, base, REVISIONS)))), base, REVISIONS)
        publish(spark.createDataFrame(files, "table_name string, file string"), base, SEEN, partitions=1)
    return latest_rows(spark, base)
