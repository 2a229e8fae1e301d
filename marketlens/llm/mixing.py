"""Mixing of sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 and 1, normalised: at 1
sources keep their shares, towards 0 they become equal. The exponent is bisected until the mixture
reaches a target entropy, or flattens as far as a limit on repetition allows.

Each source is then read in blocks, every block a new permutation of its documents. The source's token
budget buys whole blocks and the beginning of one more, so no document comes up more than one block
ahead of another. The place where the last block ends is found from token sums over ranges of the
permutation and one range's rows, so a source with a third of all rows is no single task's work.

Null and empty texts hold no tokens but are kept as documents of their source. Rows with a null source
form a source of their own. Equal rows are drawn together. An empty table gives an empty mixture.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.stored import hint_small, stored

MAX_REPEATS = 2.0
STEPS = 30
RANGE_BITS = 12


def token_count(text: str | Column = "text") -> Column:
    """Words between white space, the measure of a document's size."""
    return F.coalesce(F.regexp_count(text, F.lit("\\S+")), F.lit(0)).cast("long")


def bisect(reached: Callable[[float], bool], low: float = 0.0, high: float = 1.0) -> float:
    """Smallest exponent, to STEPS binary digits, at which `reached` holds; it holds at `high`."""
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return high


def mixture_repeats(totals: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> DataFrame:
    """`totals` (mix_key, tokens) with `repeats`, how often the mixture reads each source.

    The least repeated source is read once, so no document is lost. With a target entropy, in nats, the
    mixture is the flattest one that doesn't exceed it; without one, repetition sets the limit.
    """
    filled = totals.where("tokens > 0")
    tokens, smallest, largest = filled.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if tokens is None:
        return totals.withColumn("repeats", F.lit(1.0))

    def entropy(exponent: float) -> float:
        logs = F.log(F.col("tokens") / tokens)
        total, weighted = filled.agg(F.sum(F.exp(logs * exponent)), F.sum(F.exp(logs * exponent) * logs)).first()
        return math.log(total) - exponent * weighted / total

    if target_entropy is None:
        exponent = bisect(lambda x: (largest / smallest) ** (1 - x) <= max_repeats)
    else:
        exponent = bisect(lambda x: entropy(x) <= target_entropy)
    repeats = F.pow(F.lit(float(largest)) / F.col("tokens"), F.lit(1 - exponent))
    return totals.withColumn("repeats", F.when(F.col("tokens") > 0, repeats).otherwise(1.0))


def place_in(block: Column, seed: int) -> Column:
    """Order of a document within a block, a number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), block), 1)


def last_places(sizes: DataFrame, seed: int) -> DataFrame:
    """`mix_key` and `cut`, the last place that the budget of an unfinished block pays for.

    `sizes` has a row per document with its mix_key, tokens, number of whole blocks and budget for the rest.
    """
    partial = sizes.where("budget >= 1").withColumn("place", place_in(F.col("blocks"), seed))
    partial = partial.withColumn("range", F.shiftrightunsigned("place", 63 - RANGE_BITS))
    ranges = partial.groupBy("mix_key", "range", "budget").agg(F.sum("tokens").alias("tokens"))
    ranges = ranges.withColumn("until", F.sum("tokens").over(Window.partitionBy("mix_key").orderBy("range")))
    last = ranges.where("until > budget AND until - tokens <= budget").selectExpr("mix_key", "range", "until - tokens AS before")
    within = Window.partitionBy("mix_key").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = partial.join(last, ["mix_key", "range"]).withColumn("until", F.col("before") + F.sum("tokens").over(within))
    return rows.groupBy("mix_key").agg(F.coalesce(F.max(F.when(F.col("until") <= F.col("budget"), F.col("place"))), F.min("place") - 1).alias("cut"))


def mix_sources(
    documents: DataFrame, source: str = "source", max_repeats: float = MAX_REPEATS, target_entropy: float | None = None, seed: int = 0
) -> DataFrame:
    """Each row of `documents`, as the struct `document`, as often as the mixture reads it, with `block`, from 0, and `place` in the block."""
    key = F.struct(F.col(source).alias("source")).alias("mix_key")
    sizes = stored(documents.select("doc_id", key, token_count().alias("tokens")))
    totals = stored(sizes.groupBy("mix_key").agg(F.sum("tokens").alias("tokens")).coalesce(8))
    count = totals.count()
    repeats = mixture_repeats(totals, max_repeats, target_entropy)
    plan = hint_small(repeats.selectExpr("mix_key", "CAST(floor(repeats) AS INT) AS blocks", "(repeats % 1) * tokens AS budget"), count)
    plan = stored(plan.join(last_places(sizes.join(plan, "mix_key"), seed), "mix_key", "left").select("mix_key", "blocks", "cut"))
    rows = documents.select(F.struct("*").alias("document"), "doc_id", key).join(hint_small(plan, count), "mix_key")
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks")))).withColumn("place", place_in(F.col("block"), seed))
    return rows.where("block < blocks OR place <= cut").select("document", "block", "place")
