"""Joins with intermediate results of known size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.stored import stored

__all__ = ["hint_small", "stored"]

BROADCAST_ROWS = 50_000


def hint_small(df: DataFrame, rows: int) -> DataFrame:
    """`df`, whose row count is known, marked for a broadcast join if it is small enough for one."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
