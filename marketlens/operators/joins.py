"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row frame (a global aggregate such as a
    total, a snapshot time or a threshold) to every row of ``df``.

    The one-row side is broadcast, so ``df`` is never shuffled for it.
    """
    return df.join(F.broadcast(one_row), F.lit(True), "inner")
