"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import stored


def _towards_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Replace links (node, near), near < node, by links of the same parts to smaller nodes.

    Upwards, every node hands its smallest neighbour to its larger neighbours; otherwise to its
    smaller ones and itself. The smallest neighbour is aggregated, never a list of neighbours.
    """
    both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near"))) if upwards else links
    smallest = both.groupBy("node").agg(F.min("near").alias("root")).withColumn("root", F.least("node", "root"))
    moved = both.join(smallest, "node").where(F.col("near") > F.col("node") if upwards else F.col("near") > F.col("root"))
    moved = moved.select(F.col("near").alias("node"), F.col("root").alias("near"))
    return moved if upwards else moved.union(smallest.select("node", F.col("root").alias("near")))


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it is connected with, for each linked node.

    `links` holds two long columns; null ends, self-links, repeats and either direction are fine.
    Large-star and small-star steps alternate until every node hangs directly on its root, which
    takes few rounds also for long chains. Each round's links are written, so none is recomputed.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
    links = stored(links.where("node > near").distinct())
    size = None
    while True:
        links = stored(_towards_smallest(_towards_smallest(links, True), False).where("node > near").distinct())
        last, size = size, links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if last == size:
            return links.withColumnRenamed("near", "component")
