"""Intermediate results that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and written to the session's checkpoint folder.

    A cluster names a shared folder in `spark.checkpoint.dir`; a session without one gets a folder in
    its warehouse, which all executors share as well.
    """
    context = df.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return df.checkpoint()
