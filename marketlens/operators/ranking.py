"""Exact global ranking without collapsing the data to one partition.

A window with an ORDER BY but no PARTITION BY (ranks, NTILE, running totals
over all customers) makes Spark move every row into a single task, and a
window partitioned by a hot group (one buyer holding a third of all orders)
does the same for that group.  Here the total order is cut into buckets of
bounded size instead:

1. Spark's range partitioner deals the rows out by their sort key, and the
   number of the partition a row lands in is its bucket;
2. that result is written once before anything reads it, because a second
   partitioning could choose other boundaries;
3. positions inside a bucket come from ``row_number`` over that bucket (a
   bounded slice of the order, since the key ends with a unique tie-breaker a
   value shared by many rows still spreads over many buckets), and per-bucket
   row counts give each bucket its offset.

Order statistics (the rows at a few positions, e.g. a quantile or the
boundary of a score band) reuse the same machinery and return only those
rows, so scoring by rank never has to join a per-row rank back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.stored import stored

def _ranked(
    df: DataFrame,
    order: Sequence[Column],
    group: str | None,
    buckets: int | None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """``df`` with ``_bucket``, ``_rank`` (1-based within group), ``_total`` (rows
    of the group) and, per name in ``sums``, ``_o<name>`` = its sum over the
    group's rows in earlier buckets."""
    full = ([F.col(group)] if group else []) + list(order)
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b = stored(df.repartitionByRange(buckets, *full).withColumn("_bucket", F.spark_partition_id()))
    gkeys = [group] if group else []
    local = Window.partitionBy("_bucket", *gkeys).orderBy(*order)
    b = b.withColumn("_local", F.row_number().over(local))
    aggs = [F.count(F.lit(1)).alias("_size")] + [F.sum(c).alias(f"_s{c}") for c in sums]
    sizes = b.groupBy("_bucket", *gkeys).agg(*aggs)
    by_group = Window.partitionBy(*(gkeys or [F.lit(0)]))
    before = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_bucket").alias("_ob"),
        *[F.col(g).alias("_og") for g in gkeys],
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(by_group).alias("_total"),
        *[F.sum(f"_s{c}").over(before).alias(f"_o{c}") for c in sums],
    )
    if not group:
        # one row per bucket, of which there are as many as shuffle partitions
        offsets = F.broadcast(offsets)
    cond = [F.col("_bucket") == F.col("_ob")]
    if group:
        cond.append(F.col(group).eqNullSafe(F.col("_og")))
    joined = b.join(offsets, cond, "inner").drop("_ob", *(["_og"] if group else []))
    return joined.withColumn("_rank", (F.col("_local") + F.col("_offset")).cast("bigint"))


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    count_col: str | None = "n",
    running: dict[str, Column] | None = None,
    partitions: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in the ascending order of the key
    expressions ``order``, counted within ``group`` when given.

    ``order`` must be a total order within a group (end it with a unique
    column); nulls sort first.  A group is never sent to one task: a hot group
    spans as many buckets as its size needs.  With ``count_col`` the number of
    rows of the group is added to every row.  ``running`` maps output names to
    columns whose running sum in that order is wanted (this and all earlier
    rows).  ``partitions`` sets the number of buckets (default: the shuffle
    partition count).
    """
    running = running or {}
    src = df
    for name, col in running.items():
        src = src.withColumn(f"_v{name}", col)
    sums = [f"_v{name}" for name in running]
    out = _ranked(src, order, group, partitions, sums).withColumnRenamed("_rank", rank_col)
    if count_col:
        out = out.withColumn(count_col, F.col("_total").cast("bigint"))
    if running:
        keys = ["_bucket"] + ([group] if group else [])
        upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        for name in running:
            v = f"_v{name}"
            prior = F.coalesce(F.col(f"_o{v}"), F.lit(0).cast(src.schema[v].dataType))
            out = out.withColumn(name, F.sum(v).over(upto) + prior)
    drop = ["_bucket", "_local", "_offset", "_total"] + sums + [f"_o{v}" for v in sums]
    return out.drop(*drop)


def rows_at_positions(
    df: DataFrame,
    order: Sequence[Column],
    positions: Callable[[Column], dict[str, Column]],
    partitions: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """The rows standing at chosen 1-based positions of the total order
    (within ``group`` when given).

    ``positions(n)`` maps a name to a position expression in terms of the row
    count ``n`` of the group.  The result has one row per (name, position)
    that exists, with columns ``position_name``, ``position``, ``n`` and the
    input columns.  Only these rows leave the ranking.
    """
    ranked = _ranked(df, order, group, partitions)
    n = F.col("_total").cast("bigint")
    wanted = positions(n)
    targets = F.array(
        *[
            F.struct(F.lit(name).alias("position_name"), pos.cast("bigint").alias("position"))
            for name, pos in wanted.items()
        ]
    )
    # Keep a row only if some target names its rank, then emit one row per match.
    hit = F.exists(targets, lambda t: t["position"] == F.col("_rank"))
    picked = ranked.where(hit).withColumn("_t", F.explode(targets)).where(F.col("_t.position") == F.col("_rank"))
    return picked.select(
        F.col("_t.position_name").alias("position_name"),
        F.col("_t.position").alias("position"),
        n.alias("n"),
        *[F.col(c) for c in df.columns],
    )


def interpolated_quantiles(
    df: DataFrame,
    value: str,
    tiebreak: str,
    qs: dict[str, float],
    partitions: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """One-row frame of linearly interpolated quantiles of non-null ``value``.

    Position q*(n-1) between the sorted values, as the common statistics
    libraries define it; only the at most two rows around each position are
    read after ranking.  All columns null when there are no values.  With
    ``group`` there is one row per group (a ``group`` column first).
    """
    keep = [F.col(group)] if group else []
    vals = df.where(F.col(value).isNotNull()).select(
        *keep, F.col(value).cast("double").alias("_v"), F.col(tiebreak).alias("_id")
    )
    order = [F.col("_v"), F.col("_id")]

    def positions(n: Column) -> dict[str, Column]:
        out = {}
        for name, q in qs.items():
            pos = F.lit(q) * (n - 1).cast("double")
            out[f"{name}_lo"] = F.floor(pos) + 1
            out[f"{name}_hi"] = F.least(F.floor(pos) + 2, n)
        return out

    picked = rows_at_positions(vals, order, positions, partitions, group)

    def value_at(label: str) -> Column:
        return F.max(F.when(F.col("position_name") == label, F.col("_v")))

    aggs = []
    for name, q in qs.items():
        aggs += [
            value_at(f"{name}_lo").alias(f"_lo_{name}"),
            value_at(f"{name}_hi").alias(f"_hi_{name}"),
            F.max(F.lit(q) * (F.col("n") - 1)).alias(f"_p_{name}"),
        ]
    one = picked.groupBy(group).agg(*aggs) if group else picked.agg(*aggs)
    cols = []
    for name in qs:
        a, b = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        t = F.col(f"_p_{name}") - F.floor(F.col(f"_p_{name}"))
        lerp = F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)
        cols.append(lerp.alias(name))
    return one.select(*keep, *cols)
