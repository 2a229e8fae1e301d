"""Written outputs that a rerun replaces as a whole.

Each output ``name`` under a root folder is a series of immutable runs:
``<root>/<name>/data/run=<id>`` holds the data of one run and
``<root>/<name>/commits`` is an append-only commit log with one row per
finished run.  A run becomes current only when its commit row is written,
after all of its data; a job stopped half way leaves an uncommitted folder
that readers never see, and the rerun simply commits a newer run.  Nothing
is deleted, so a reader that already resolved a run keeps a stable view.

The default root is ``<spark.sql.warehouse.dir>/marketlens``: the warehouse
folder is the shared location a cluster already names for managed tables.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = "run_id string, path string, format string, row_count bigint, committed_at timestamp"


def output_root(spark: SparkSession, root: str | None = None, dataset: str | None = None) -> str:
    """``root`` when given, else the warehouse folder's ``marketlens`` area,
    with one subfolder per source dataset so outputs of different datasets
    never replace one another."""
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketlens"
    if dataset is None:
        return base
    name = dataset.rstrip("/").rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(dataset.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}/{name}-{digest}"


def _run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partitions: int | None = None,
) -> str:
    """Write ``df`` as a new run of output ``name`` and commit it; return its path.

    The row count recorded in the commit is read back from the written files.
    ``partitions`` is the number of files of a small result; the work that leads to it keeps its own tasks.
    """
    spark = df.sparkSession
    run = _run_id()
    path = f"{root}/{name}/data/run={run}"
    out = df.repartition(partitions) if partitions else df
    out.write.format(fmt).options(**(options or {})).mode("errorifexists").save(path)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "csv":
        reader = reader.schema(df.schema)
    rows = reader.load(path).count()
    commit = spark.createDataFrame(
        [(run, path, fmt, rows, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))], COMMIT_SCHEMA
    )
    commit.coalesce(1).write.mode("append").parquet(f"{root}/{name}/commits")
    return path


def commits(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/{name}/commits")


def current(spark: SparkSession, root: str, name: str) -> dict:
    """The latest committed run of ``name`` as a dict (run_id, path, format, row_count)."""
    try:
        log = commits(spark, root, name)
        # The commit log holds one small row per run.
        last = log.orderBy(F.col("run_id").desc()).limit(1).collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        last = []
    if not last:
        raise FileNotFoundError(f"output '{name}' has no committed run under {root}")
    return last[0].asDict()


def committed_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of all committed runs of ``name``, oldest first; the log holds one small row per run."""
    try:
        return [r["path"] for r in commits(spark, root, name).orderBy("run_id").collect()]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return []


def read_current(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None, options: dict | None = None
) -> DataFrame:
    run = current(spark, root, name)
    reader = spark.read.format(run["format"]).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(run["path"])
