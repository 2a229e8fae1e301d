"""Streamed intake of the raw tables.

Each raw table is read with ``readStream`` (file source, declared schema) and
written by Spark's parquet file sink into a landing folder.  The sink commits
every micro-batch in its ``_spark_metadata`` log and the checkpoint records
which source files were consumed, so:

* a restart resumes after the last committed batch: no row is read twice and
  none is skipped;
* a batch cut short by a failure leaves files the metadata log does not list,
  and batch readers of the landing folder never see them;
* rows may arrive in any order: nothing here depends on time order, because
  the analyses run over everything landed so far.

The landing folder of a table is ``<landing>/<name>.parquet``, the same layout
as a dataset folder, so every batch analysis runs unchanged on landed data
through ``Tables(spark, landing)``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.outputs import output_root
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.tables import Tables


def checkpoint_root(spark: SparkSession, checkpoint: str | None = None) -> str:
    """Where stream progress is kept: ``checkpoint`` when given, else the
    cluster's ``spark.checkpoint.dir``, else the output area."""
    if checkpoint:
        return checkpoint.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/marketlens-streams"
    return output_root(spark) + "/_checkpoints"


def stream_key(source: str) -> str:
    name = source.rstrip("/").rsplit("/", 1)[-1] or "data"
    return f"{name}-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:10]}"


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's own file system
    (local, HDFS or object store) through the session's Hadoop configuration."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
    except Exception:  # sessions without a driver-side JVM (Spark Connect)
        return os.path.isfile(path)


def table_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw table ``name`` of dataset folder ``source`` as a stream.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its parent folder filtered to that
    file's name.  ``files_per_batch`` bounds each micro-batch, taking files
    in the order the source lists them.
    """
    path = f"{source.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    return reader.parquet(path)


def land_tables(
    spark: SparkSession,
    source: str,
    names: Iterable[str],
    landing: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> Tables:
    """Consume everything available on the streams of ``names`` into the
    landing folder and return the landed tables.

    Uses an ``availableNow`` trigger: the call processes all input present
    when it starts, in bounded micro-batches, then stops; call it again (or
    on a schedule) to take in what has arrived since.
    """
    key = stream_key(source)
    land = (landing or f"{output_root(spark)}/landed/{key}").rstrip("/")
    ck = f"{checkpoint_root(spark, checkpoint)}/{key}"
    queries = []
    for name in names:
        q = (
            table_stream(spark, source, name, files_per_batch)
            .writeStream.format("parquet")
            .queryName(f"land_{name}_{key}".replace("-", "_"))
            .option("checkpointLocation", f"{ck}/{name}")
            .option("path", f"{land}/{name}.parquet")
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    for q in queries:
        q.awaitTermination()
    return Tables(spark, land)
