"""Allow and block rules for URLs, found through a blocked Bloom filter and an exact join.

A rule names a host and a path. It fits a URL of that host or a subdomain of it whose path starts
with the rule's path; the longest fitting rule gives the verdict, and URLs without one are allowed.

A URL is looked up under each of its host suffixes with each of its leading directories. Nearly all
of these keys are unlisted, so they first pass a blocked Bloom filter: a key sets and tests eight
bits of one 256-bit block, and the filter is a table of at most `blocks` such rows, whatever the
length of the list. Possible hits go on to an exact join with the rules, which removes false ones.
Everything is a DataFrame expression; each different host and path is judged once.

A null URL or one without `://` has an empty host and path and is allowed. Rules with a null field are
ignored; of equal rules the blocking one holds. Empty tables and repeated rows need no special treatment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 16_384
BLOCK_WORDS = 4


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty if there is no `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def lookup_keys(labels: int, depth: int) -> str:
    """Host suffixes of up to `labels` labels, each with the path's leading directories up to `depth`."""
    hosts = f"transform(sequence(1, least(size(split(host, '[.]')), {labels})), n -> substring_index(host, '.', -n))"
    folders = f"transform(sequence(0, least(size(split(path, '/')) - 1, {depth})), n -> if(n = 0, '', concat(substring_index(path, '/', n), '/')))"
    return f"flatten(transform({hosts}, h -> transform({folders}, d -> concat(h, d))))"


def bloom_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")


def bloom_bits() -> list[Column]:
    """Two bits in each word of the block, from a second hash of the key."""
    other = F.xxhash64("key", F.lit("bits"))
    bit = lambda i: F.shiftrightunsigned(other, 6 * i).bitwiseAND(F.lit(63)).cast("int")
    one = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), bit(i))
    return [one(2 * i).bitwiseOR(one(2 * i + 1)).alias(f"bits{i}") for i in range(BLOCK_WORDS)]


def bloom_filter(keys: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """One row for each block that has bits set, from the column `key`."""
    marked = keys.select(bloom_block(blocks), *bloom_bits())
    return marked.groupBy("block").agg(*(F.bit_or(f"bits{i}").alias(f"word{i}") for i in range(BLOCK_WORDS)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", blocks: int = BLOCKS) -> DataFrame:
    """`pages` with the columns `host`, `path`, `rule` (null if none fits) and `verdict`, which replace columns of those names.

    `rules` has the columns host, path (empty or starting with `/`) and verdict (`allow` or `block`).
    """
    rules = rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).na.drop()
    folder = F.regexp_extract("rule_path", "^.*/", 0)
    rules = rules.groupBy("rule_host", "rule_path").agg(F.max("rule_verdict").alias("rule_verdict")).withColumn("key", F.concat("rule_host", folder))
    labels, depth = rules.agg(F.max(F.size(F.split("rule_host", "[.]"))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    keys = pages.select("host", "path").distinct().withColumn("key", F.explode(F.expr(lookup_keys(labels or 1, depth or 0))))
    keys = keys.select("*", bloom_block(blocks), *bloom_bits())
    listed = F.broadcast(bloom_filter(rules, blocks))  # at most `blocks` rows of five numbers
    passed = [F.col(f"word{i}").bitwiseAND(F.col(f"bits{i}")) == F.col(f"bits{i}") for i in range(BLOCK_WORDS)]
    possible = keys.join(listed, "block")
    for test in passed:
        possible = possible.where(test)
    found = possible.select("host", "path", "key").join(rules, "key").where(F.startswith("path", "rule_path"))
    best = F.max(F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best")
    found = found.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")
    pages = pages.drop("rule", "verdict")
    return pages.join(found, ["host", "path"], "left").select(*pages.columns, "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
