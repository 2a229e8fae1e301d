"""Order MinHash fingerprints, whose likeness follows edit distance.

A text's k-mers are its runs of `k` characters, each numbered by how often it has occurred before,
so that repetition counts. For each of SKETCHES hash functions the TUPLE k-mers of smallest hash are
selected and put back into text order; a hash of that tuple is one part of the fingerprint. Two texts
agree in a part only if they share those k-mers in the same order, so moving text about lowers the
likeness as it raises the edit distance, unlike plain MinHash.

Whole texts are read. Null and empty texts have a fingerprint of their own, equal for both; a text
shorter than `k` characters is a single k-mer. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KMER = 8
SKETCHES = 64
TUPLE = 2
PART_DIGITS = 4
CELLS = 1 << 16

_random = np.random.Generator(np.random.PCG64(11))
FACTORS = _random.integers(1 << 31, dtype=np.uint32, size=SKETCHES) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(1 << 32, dtype=np.uint32, size=SKETCHES)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def kmer_hashes(text: str, k: int = KMER) -> np.ndarray:
    """A 64-bit hash for each k-mer and its occurrence number, in text order; `k` is a power of two."""
    hashes = mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    hashes = np.pad(hashes, (0, max(0, k - len(hashes))))  # a shorter text is one k-mer of all its characters
    span = 1
    while span < k:
        hashes = hashes[:-span] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + hashes[span:]
        span *= 2
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    place = np.arange(len(hashes))
    seen = np.empty(len(hashes), np.uint64)
    seen[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(hashes + seen * np.uint64(0xD6E8FEB86659FD93))


def smallest(hashes: np.ndarray, count: int) -> np.ndarray:
    """Positions of the `count` smallest values under each hash function."""
    chosen = np.empty((SKETCHES, count), np.int64)
    step = max(1, CELLS // len(hashes))
    for low in range(0, SKETCHES, step):
        values = np.multiply.outer(FACTORS[low : low + step], hashes)
        values += OFFSETS[low : low + step, None]
        rows = np.arange(len(values))
        for j in range(count):
            chosen[low : low + step, j] = at = values.argmin(axis=1)
            values[rows, at] = np.uint32(0xFFFFFFFF)
    return chosen


def fingerprint(text: str | None) -> str:
    """Hexadecimal parts, PART_DIGITS digits for each hash function."""
    if not text:
        return "0" * SKETCHES * PART_DIGITS
    hashes = kmer_hashes(text)
    chosen = smallest((hashes >> np.uint64(32)).astype(np.uint32), min(TUPLE, len(hashes)))
    parts = np.zeros(SKETCHES, np.uint64)
    for column in np.sort(chosen, axis=1).T:
        parts = mix(parts * np.uint64(31) + hashes[column])
    return (parts >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint_column(text: str | Column) -> Column:
    @F.arrow_udf("string")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(map(fingerprint, texts.to_pylist()), pa.string())

    return fingerprints(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal parts of two fingerprints, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    part = lambda x, i: F.substring(x, i * PART_DIGITS + 1, F.lit(PART_DIGITS))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda i: part(a, i) == part(b, i))) / F.lit(float(SKETCHES))
