"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A text's fingerprint has a bit set where more than half of its word shingles' 64-bit hashes have
it, so texts that share most shingles differ in few bits. Two fingerprints at `max_distance` bits
or fewer are linked, and linked documents form a group.

Links are found without comparing all fingerprints. The 64 bits are cut into segments, few enough
that two linked fingerprints differ in at most one bit of some segment. Every distinct fingerprint
is entered in a table under each of its segments; every fingerprint then looks up each segment and
its neighbours at one bit, and each match is verified on all 64 bits. Of two segments that differ
in a bit only the one with the bit set looks for the other, so no pair is fetched twice.

Copies of a text share one fingerprint and take part once, so a group of copies of any size costs
one entry. Only verified links leave the join, and a fingerprint has a bounded number of neighbours
at few bits, so links grow with the number of different texts and not with the square of a group.

Null and blank texts have the fingerprint zero and are linked with each other and with any
fingerprint that near. Repeated rows, ties and empty tables need no special treatment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.stored import stored

SEED = 42
BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text's shingles of `words` words; A-Z count as a-z."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i : i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprint_column(text: str | Column, words: int = 3) -> Column:
    """SimHash of a text column as a 64-bit integer, which is signed in Spark."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(x, words) for x in texts.to_pylist()), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return fingerprints(text)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """Shift and width of segments of which two linked fingerprints share one but for a single bit."""
    count = max_distance // 2 + 1
    cuts = [i * BITS // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (`a`, `b`) of different fingerprints at most `max_distance` bits apart, from a column `fingerprint` without repeats.

    A pair may be returned more than once, when several of its segments match.
    """
    entries, probes = [], []
    for i, (shift, width) in enumerate(_segments(max_distance)):
        value = f"(shiftrightunsigned(fingerprint, {shift}) & {(1 << width) - 1 if width < BITS else -1}L)"
        entries.append(f"struct({i} AS segment, {value} AS value)")
        cleared = f"filter(transform(sequence(0, {width - 1}), bit -> {value} & ~shiftleft(1L, bit)), near -> near != {value})"
        probes.append(f"transform(concat(array({value}), {cleared}), near -> struct({i} AS segment, near AS value))")
    table = fingerprints.selectExpr("fingerprint AS b", f"inline(array({', '.join(entries)}))")
    wanted = fingerprints.selectExpr("fingerprint AS a", f"inline(concat({', '.join(probes)}))")
    near = wanted.join(table, ["segment", "value"]).where(f"a != b AND bit_count(a ^ b) <= {max_distance}")
    return near.select("a", "b")


def near_duplicates(documents: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id`, the smallest doc_id of the document's group, for each row.

    Reads the columns doc_id and text; further columns are ignored.
    """
    prints = stored(documents.select("doc_id", fingerprint_column("text", words).alias("fingerprint")))
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = fingerprint_links(firsts, max_distance)
    links = links.join(firsts.toDF("a", "first_a"), "a").join(firsts.toDF("b", "first_b"), "b").select("first_a", "first_b")
    groups = firsts.join(components(links).withColumnRenamed("node", "first"), "first", "left")
    groups = groups.select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """The document of smallest doc_id of each group, with all its columns.

    Rows without a doc_id can't be told apart and stay. Rows that repeat a doc_id stay or go together.
    """
    rest = near_duplicates(documents.where("doc_id IS NOT NULL"), words, max_distance).where("doc_id != component_id")
    return documents.join(rest.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
