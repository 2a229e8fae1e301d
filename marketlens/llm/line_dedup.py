"""Removal of lines that many sites share.

How widely a line is spread is the number of different sites whose documents hold it. One HyperLogLog
sketch per line hash counts them; sketches merge, so a line on a third of all documents is no larger
than another. Lines whose estimate lies within the sketch's error of the limit are counted exactly.

Short lines are often ordinary sentences, which reach any number of sites by chance once the sites have
enough documents. So short lines that the sketches put at the limit are counted exactly as well, and a site
counts for one only if enough of its documents hold it: a set share of those that aren't blank, which doesn't
change as the table grows, and for the shortest lines a few documents at least (see HELD_BY).

A line at or above the limit is boilerplate: it stays in the document of smallest doc_id that holds
it and is cut from all others. A document that would lose COPIED_LINES or more lines and keep less than one
part in LEFT_ONE_IN is a near copy of another text rather than a text with boilerplate. It stays whole, so that a
search for near-duplicates finds it and no fragment is left.

Lines are compared without surrounding white space; blank lines stay. A row with null source counts
for no site but loses boilerplate as well. Rows with a null doc_id or text stay as they are. Other text
is unchanged to the last character. Only DataFrame expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import hint_small, stored

MIN_SITES = 6
SKETCH_BITS = 12
SALTS = 16
COPIED_LINES, LEFT_ONE_IN = 3, 4
#: Lines of under so many characters count for a site if so many of its documents hold it, and one in so many.
HELD_BY = [(20, 3, 50), (40, 1, 200)]
TRIMMED = "trim(BOTH ' \\t\\r' FROM line)"
#: The lowest two bits give the line's place in HELD_BY, or 2 for longer lines.
LINE_HASH = f"(xxhash64({TRIMMED}) & -4L | CASE WHEN length({TRIMMED}) < {HELD_BY[0][0]} THEN 0 WHEN length({TRIMMED}) < {HELD_BY[1][0]} THEN 1 ELSE 2 END)"
IS_LONG = "line & 3 = 2"


def line_table(documents: DataFrame, site: str = "source") -> DataFrame:
    """`doc_id`, `site` and `line`, a 64-bit hash, for each different line of a document that isn't blank.

    `opens` holds for one line of each document, so that documents can be counted.
    """
    hashes = f"array_distinct(transform(filter(split(text, '\\n'), line -> line RLIKE '\\\\S'), line -> {LINE_HASH}))"
    exploded = documents.where("doc_id IS NOT NULL").select("doc_id", F.col(site).alias("site"), F.posexplode(F.expr(hashes)).alias("place", "line"))
    return exploded.select("doc_id", "site", "line", (F.col("place") == 0).alias("opens"))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """`line` and `first`, the smallest doc_id, of lines on at least `min_sites` sites."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("first")
    )
    margin = max(1, math.ceil(3 * 1.04 / math.sqrt(1 << SKETCH_BITS) * min_sites))
    spread = stored(spread.where(F.col("sites") >= min_sites - margin))
    sure = F.expr(IS_LONG) & (F.col("sites") > min_sites + margin)
    # a line on very many documents is looked up by SALTS tasks, each of which passes on one count a site
    salted = lines.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS)))
    wanted = spread.where(~sure).select("line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    held = salted.join(wanted, ["line", "salt"]).where("site IS NOT NULL").groupBy("line", "site").agg(F.count("*").alias("holding"))
    sizes = stored(lines.where("opens AND site IS NOT NULL").groupBy("site").agg(F.count("*").alias("documents")))
    (_, few, share), (_, some, other_share) = HELD_BY
    enough = f"CASE line & 3 WHEN 0 THEN holding >= {few} AND holding * {share} >= documents WHEN 1 THEN holding >= {some} AND holding * {other_share} >= documents ELSE true END"
    counted = held.join(hint_small(sizes, sizes.count()), "site").where(enough).groupBy("line").agg(F.count("*").alias("sites"))
    exact = counted.where(F.col("sites") >= min_sites).select("line")
    return spread.where(sure).select("line", "first").union(spread.where(~sure).join(exact, "line").select("line", "first"))


def drop_widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """`documents` without repeated boilerplate in the column `text`; all rows and other columns stay."""
    lines = stored(line_table(documents, site))
    cut = lines.join(widespread_lines(lines, min_sites), "line").where(F.col("doc_id") != F.col("first"))
    name = "cut_lines" + "_" * max((len(c) for c in documents.columns), default=0)  # longer than any column's name
    cut = cut.groupBy("doc_id").agg(F.collect_set("line").alias(name))
    kept = f"array_join(filter(split(text, '\n'), line -> NOT array_contains({name}, {LINE_HASH})), '\n')"
    left = F.expr(kept)
    copied = (F.size(name) >= COPIED_LINES) & (F.length(left) * LEFT_ONE_IN < F.length("text"))
    text = F.when(F.col(name).isNull() | copied, F.col("text")).otherwise(left)
    return documents.join(cut, "doc_id", "left").withColumn("text", text).select(documents.columns)
