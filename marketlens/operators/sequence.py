"""Previous row within a group, safe for hot groups.

``lag`` over ``Window.partitionBy(group)`` sends a whole group to one task;
when one customer holds a large share of all orders that task holds it all.
Here rows are ranked within their group with the bucketed
``global_rank`` (a hot group spans many ranges) and each row is joined to the
row ranked just before it on (group, position); the positions spread a hot
group over all join tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_rank


def with_previous(
    df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the previous
    row of the same ``group`` in ``order`` (ascending, must be unique within a
    group), null on a group's first row."""
    sort = [F.col(c) for c in order]
    ranked = global_rank(df, sort, rank_col="_pos", count_col=None, group=group)
    before = ranked.select(
        F.col(group).alias("_g"),
        (F.col("_pos") + 1).alias("_p"),
        *[F.col(c).alias(prefix + c) for c in carry],
    )
    cond = [ranked[group].eqNullSafe(before["_g"]), ranked["_pos"] == before["_p"]]
    return ranked.join(before, cond, "left").drop("_pos", "_g", "_p")
